"""Time series reshaping: gap filling and pivoting by year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.periods import month_index


def collect_periods(df: DataFrame, period_col: str) -> list:
    """Collect the sorted distinct months or years. The calendar bounds the result size."""
    return sorted(row[0] for row in df.select(period_col).distinct().collect())


def fill_months(totals: DataFrame, key: str, through: Column) -> DataFrame:
    """Zero-fill missing months in each series, from its first month to ``through`` inclusive.

    ``totals`` must have one row per ``key`` and ``trade_date``, with no dates after ``through``.
    """
    measures = [name for name in totals.columns if name not in (key, "trade_date")]
    month = month_index("trade_date")
    offset = F.col("offset")
    next_month = F.lead(month).over(Window.partitionBy(key).orderBy("trade_date"))
    return (
        totals.withColumn("following", next_month)
        .withColumn(
            "gap", F.coalesce(F.col("following") - 1, month_index(through)) - month
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            key,
            F.add_months("trade_date", offset).alias("trade_date"),
            *(
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def fill_years(df: DataFrame, keys: Sequence[str], years: DataFrame) -> DataFrame:
    """Reindex each series to the years in ``years``, adding that table's other columns.

    ``df`` must have one row per ``keys`` and ``trade_year``. Measures are null for added years.
    Years have four digits, which bounds the size of both the collected year list and each series.
    """
    measures = [name for name in df.columns if name not in (*keys, "trade_year")]
    entry = F.struct("trade_year", F.struct(*measures))
    return (
        df.groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("series"))
        .withColumn(
            "calendar", years.agg(F.collect_list(F.struct(*years.columns))).scalar()
        )
        .select(*keys, "series", F.inline("calendar"))
        .withColumn("found", F.try_element_at("series", "trade_year"))
        .select(*keys, *years.columns, "found.*")
    )


def pivot_years(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    years: Sequence[int],
    prefix: str = "",
) -> DataFrame:
    """Pivot to one column per year with the sum of ``measure``, or null if the year has no rows."""
    data_type = df.schema[measure].dataType
    year = F.col("trade_year")
    agg_exprs = [
        F.sum(F.when(year == y, F.col(measure))).cast(data_type).alias(f"{prefix}{y}")
        for y in years
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )
