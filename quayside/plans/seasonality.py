"""Additive seasonal decomposition of each product's monthly trade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.defaults import EXPORT, IMPORT
from quayside.functions.directions import has_direction
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import latest_month, slice_flow
from quayside.operators.series import fill_months
from quayside.storage import checkpointed

MONTHS_PER_YEAR = 12


def _monthly_series(fact: DataFrame) -> DataFrame:
    """Return monthly totals per direction and code, gap-filled to the direction's latest month."""
    totals = checkpointed(
        sum_by(fact.filter(has_direction()), "direction", "hs6", "trade_date")
    )
    last_import, last_export = (
        latest_month(slice_flow(totals, direction)) for direction in (IMPORT, EXPORT)
    )
    end_month = F.when(F.col("series.direction") == IMPORT, last_import).otherwise(
        last_export
    )
    series_key = F.struct("direction", "hs6").alias("series")
    return fill_months(
        totals.select(series_key, "trade_date", VALUE), "series", end_month
    )


def seasonal_adjustment(fact: DataFrame) -> DataFrame:
    """Return the monthly value, trend, seasonal component and adjusted value per direction and code.

    The trend is a centered 2x12 moving average, null for the first and last six months of a series.
    Each calendar month's effect is its mean detrended value. The seasonal component is that effect
    minus the mean of all twelve, so the adjustment preserves the total of any twelve consecutive
    months. Series shorter than two years lack an effect for at least one calendar month, so their
    seasonal component and adjusted value are null throughout.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    series_window = Window.partitionBy("series")
    half_year = MONTHS_PER_YEAR // 2
    date_window = series_window.orderBy("trade_date")
    month_window = Window.partitionBy("series", "month")
    earlier_sum = F.sum(VALUE).over(date_window.rowsBetween(-half_year, half_year - 1))
    later_sum = F.sum(VALUE).over(date_window.rowsBetween(1 - half_year, half_year))
    has_full_window = (
        F.count("*").over(date_window.rowsBetween(-half_year, half_year))
        > MONTHS_PER_YEAR
    )
    value = F.col(VALUE).cast("double")
    first_year_effect = F.when(F.col("position") <= MONTHS_PER_YEAR, F.col("effect"))
    seasonal = F.col("effect") - F.avg(first_year_effect).over(series_window)
    return (
        _monthly_series(fact)
        .withColumns(
            {
                "month": F.month("trade_date"),
                "position": F.row_number().over(date_window),
                "trend_kusd": F.when(
                    has_full_window,
                    (earlier_sum + later_sum).cast("double") / (2 * MONTHS_PER_YEAR),
                ),
            }
        )
        .withColumn("effect", F.avg(value - F.col("trend_kusd")).over(month_window))
        .withColumn(
            "seasonal_kusd",
            F.when(F.count("*").over(series_window) >= 2 * MONTHS_PER_YEAR, seasonal),
        )
        .withColumn("adjusted_kusd", value - F.col("seasonal_kusd"))
        .select(
            "series.*",
            "trade_date",
            VALUE,
            "trend_kusd",
            "seasonal_kusd",
            "adjusted_kusd",
        )
    )
