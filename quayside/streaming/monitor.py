"""Daily monitoring of incoming extract records: volume, missing dates and backfills.

With no watermark, an exact distinct file count requires keeping every file name indefinitely. To
avoid unbounded streaming state, each batch writes its per-file counts to a ledger table, and the
affected years are re-aggregated from that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.periods import month_index, to_utc_date
from quayside.operators.series import collect_periods
from quayside.plans.monthly_fact import harmonize_rows, with_period
from quayside.sinks.tables import (
    rebalance_by,
    read_table_like,
    replace_partitions,
    overwrite_table,
)
from quayside.streaming.runner import process_available_batches, create_empty_batch

BACKFILL_MONTHS = 24
COUNT_COLUMNS = ("record_count", "undated_count", "backfill_count")


def _count_records_per_file(
    records: DataFrame, aliases: DataFrame, backfill_months: int
) -> DataFrame:
    """Count records per file and UTC arrival day, regardless of the session time zone."""
    age_months = month_index("arrival_day") - month_index("trade_date")
    return (
        with_period(harmonize_rows(records, aliases))
        .withColumn("arrival_day", to_utc_date("arrived_at"))
        .groupBy("arrival_day", "source_file")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("trade_date").isNull()).alias("undated_count"),
            F.count_if(age_months > backfill_months).alias("backfill_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
        .withColumn("arrival_year", F.year("arrival_day"))
    )


def _aggregate_daily_counts(file_counts: DataFrame) -> DataFrame:
    return file_counts.groupBy("arrival_day", "arrival_year").agg(
        F.count_distinct("source_file").alias("file_count"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def follow_arrivals(
    records: DataFrame,
    aliases: DataFrame,
    output: str,
    backfill_months: int = BACKFILL_MONTHS,
) -> DataFrame:
    """Update ``<output>/arrivals``, with one row per day on which ``records`` arrived.

    A backfill is a record for a month more than ``backfill_months`` before the month of arrival.
    """
    ledger_path = f"{output}/file_counts"
    arrivals_path = f"{output}/arrivals"

    def update_arrivals(batch: DataFrame, batch_id: int) -> None:
        counts = _count_records_per_file(batch, aliases, backfill_months)
        written = overwrite_table(counts, f"{ledger_path}/batch_id={batch_id}")
        in_affected_years = F.col("arrival_year").isin(
            collect_periods(written, "arrival_year")
        )
        daily_counts = _aggregate_daily_counts(
            read_table_like(counts, ledger_path).filter(in_affected_years)
        )
        replace_partitions(
            rebalance_by(daily_counts, "arrival_year"), arrivals_path, ["arrival_year"]
        )

    process_available_batches(records, output, update_arrivals)
    schema_template = _aggregate_daily_counts(
        _count_records_per_file(create_empty_batch(records), aliases, backfill_months)
    )
    return read_table_like(schema_template, arrivals_path).drop("arrival_year")
