"""Crash-safe, in-place merges into a partitioned Parquet table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.series import collect_periods
from quayside.sinks.tables import (
    rebalance_by,
    read_table_like,
    replace_partitions,
    overwrite_table,
)


def _publish_pending(
    template_df: DataFrame, journal: str, path: str, period_column: str
) -> None:
    """Copy any pending partitions from the journal into the table."""
    spark = template_df.sparkSession
    if storage.is_flagged(spark, f"{journal}/pending"):
        replace_partitions(
            read_table_like(template_df, f"{journal}/rows"), path, [period_column]
        )
        storage.set_flag(spark, f"{journal}/pending", False)


def merge_into(
    updates_df: DataFrame,
    path: str,
    period_column: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

    The table at ``path`` is partitioned by ``period_column``, a month or year column. Partitions
    absent from ``updates_df`` are neither read nor written. ``merge_fn`` must keep at least one row
    per partition and be idempotent, so that replaying a batch is safe.

    Spark replaces partitions one at a time, so a crash can leave one missing. New partitions are
    therefore staged in ``<path>.journal`` first, and the next merge completes any interrupted
    overwrite before reading the table.
    """
    journal = f"{path}.journal"
    _publish_pending(updates_df, journal, path, period_column)
    with storage.cached(updates_df):
        existing_df = read_table_like(updates_df, path).filter(
            F.col(period_column).isin(collect_periods(updates_df, period_column))
        )
        merged_df = merge_fn(existing_df, updates_df).select(updates_df.columns)
        overwrite_table(rebalance_by(merged_df, period_column), f"{journal}/rows")
    storage.set_flag(updates_df.sparkSession, f"{journal}/pending", True)
    _publish_pending(updates_df, journal, path, period_column)
