"""Maintain a table of the latest version of each figure by upserting incoming revisions."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.revisions import PAYLOAD_COLUMNS, BUSINESS_KEYS, get_latest_versions
from quayside.sinks.merge import merge_into
from quayside.sinks.tables import read_table_like
from quayside.storage import staged


def _merge_latest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return get_latest_versions(stored.unionByName(changes))


def upsert_batch(records: DataFrame, path: str) -> None:
    """Upsert a batch of records from :func:`~quayside.plans.revisions.to_versioned_records`.

    The table is partitioned by month, and only partitions present in the batch are rewritten. Each
    record's arrival time is stored, so upserts are idempotent and batches can arrive out of order.
    """
    merge_into(records, path, "trade_date", _merge_latest)


def split_by_arrival_time(records: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split ``records`` into ``num_batches`` batches covering equal arrival-time intervals."""
    arrival_micros = F.unix_micros("arrived_at")
    min_ts, max_ts = (
        records.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
    )
    interval = (max_ts - min_ts) // num_batches + 1
    for index in range(num_batches):
        start, end = (
            F.timestamp_micros(F.lit(min_ts + n * interval)) for n in (index, index + 1)
        )
        yield records.filter(
            (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
        )


def backfill(records: DataFrame, path: str, batches: int = 3) -> DataFrame:
    """Upsert a backlog of records into the table at ``path`` in batches, and return the table."""
    with staged(records) as backlog:
        for batch in split_by_arrival_time(backlog, batches):
            upsert_batch(batch, path)
    return read_table_like(records, path).select(
        *BUSINESS_KEYS, *PAYLOAD_COLUMNS, "source_file", "row_idx"
    )
