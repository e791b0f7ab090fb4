"""Revision history of each month's figures since they were first published.

Late downloads, backfills and revised figures keep changing a month long after it has ended. Its
vintages show how reliable an initial figure is, and which update changed a total.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import percent
from quayside.schemas import TOTAL_TYPE
from quayside.store.changes import read_commit_log, read_changed_pieces
from quayside.store.versions import FactStore

MONTH_KEYS = ("trade_date", "direction")
METRIC_COLUMNS = ("rows", "value", "focus")


def _aggregate_monthly_totals(rows: DataFrame) -> DataFrame:
    value = F.zeroifnull("value_kusd")
    return rows.groupBy("segment", "trade_year", *MONTH_KEYS).agg(
        F.count("*").alias("rows"),
        F.sum(value).cast(TOTAL_TYPE).alias("value"),
        F.sum(F.when(F.col("is_focus"), value).otherwise(0))
        .cast(TOTAL_TYPE)
        .alias("focus"),
    )


def compute_month_vintages(store: FactStore) -> DataFrame:
    """Return the row count, value and focus share per month, direction and revision.

    ``revision`` numbers the versions that changed these figures, from 0. ``change_kusd`` is the
    change in value since the previous revision. ``since_first_pct`` is the change from the first
    value as a percentage of its absolute value, or null if it was 0. A month whose rows are all
    removed gets a revision with zeros.

    Totals are computed once per piece and persisted, so later runs read only the new pieces.
    """
    totals = read_changed_pieces(
        store.history(),
        partial(store.derived, "totals", derive=_aggregate_monthly_totals),
    )
    signed = {
        n: F.when(F.col("is_leaving") == 1, -F.col(n)).otherwise(F.col(n))
        for n in METRIC_COLUMNS
    }
    deltas = (
        totals.groupBy(*MONTH_KEYS, F.col("moved_in").alias("fact_version"))
        .agg(*(F.sum(metric).alias(name) for name, metric in signed.items()))
        .filter((F.col("rows") != 0) | (F.col("value") != 0) | (F.col("focus") != 0))
    )
    window = Window.partitionBy(*MONTH_KEYS).orderBy("fact_version")
    value, focus = (
        F.sum(name).over(window).cast(TOTAL_TYPE) for name in ("value", "focus")
    )
    first_value = F.first("value").over(window).cast(TOTAL_TYPE)
    return deltas.join(
        read_commit_log(store).select("fact_version", "label"), "fact_version"
    ).select(
        *MONTH_KEYS,
        (F.row_number().over(window) - 1).alias("revision"),
        "fact_version",
        "label",
        F.sum("rows").over(window).alias("row_count"),
        value.alias("value_kusd"),
        percent(focus, value).alias("focus_pct"),
        F.col("value").cast(TOTAL_TYPE).alias("change_kusd"),
        percent(value - first_value, F.abs(first_value)).alias("since_first_pct"),
    )
