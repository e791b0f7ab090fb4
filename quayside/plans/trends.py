"""Monthly trade trends and period comparisons. Missing months are not gap-filled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.directions import has_direction, is_export, is_import
from quayside.functions.display import product_label
from quayside.functions.measures import difference, to_dollars, percent, total
from quayside.functions.periods import month_index
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import (
    filter_imports,
    drop_null_partners,
    since_month,
    slice_flow,
    window_start,
)
from quayside.operators.ranking import keep_top_keys
from quayside.schemas import TOTAL_TYPE

LANE_KEYS = ("direction", "hs6", "country")


def category_trend(fact: DataFrame, direction: str) -> DataFrame:
    """Return the monthly trade value per category for the given direction."""
    monthly_totals = sum_by(slice_flow(fact, direction), "trade_date", "category")
    return monthly_totals.select(
        "trade_date", "category", to_dollars(VALUE).alias("value_usd")
    )


def top_product_trend(fact: DataFrame, count: int = 8) -> DataFrame:
    """Return monthly imports for the top ``count`` products by all-time import value."""
    monthly_totals = sum_by(filter_imports(fact), "trade_date", "hs6", "en_name")
    return keep_top_keys(monthly_totals, "hs6", count).select(
        "trade_date",
        "hs6",
        "en_name",
        product_label("hs6", "en_name").alias("label"),
        to_dollars(VALUE).alias("value_usd"),
    )


def compare_periods(
    df: DataFrame, anchor_df: DataFrame, *keys: str, months: int = 3
) -> DataFrame:
    """Compare each key's total for the last ``months`` months with the preceding period.

    The latest month in ``anchor_df`` determines the period boundaries. Conditional aggregation
    avoids a full outer join of the two periods.
    """
    start_month = window_start(anchor_df, 2 * months)
    is_current = F.col("is_current")
    presence = (
        F.when(F.bool_and(is_current), "current_only")
        .when(F.bool_or(is_current), "both")
        .otherwise("previous_only")
    )
    return (
        since_month(df, start_month)
        .withColumn(
            "is_current", F.col("trade_date") >= F.add_months(start_month, months)
        )
        .groupBy(*keys)
        .agg(
            total(VALUE, ~is_current).alias("prev_kusd"),
            total(VALUE, is_current).alias("curr_kusd"),
            difference(total(VALUE, is_current), total(VALUE, ~is_current)).alias(
                "delta_kusd"
            ),
            presence.alias("presence"),
        )
    )


def lane_movements(fact: DataFrame, months: int = 3) -> DataFrame:
    """Compare the last ``months`` months with the prior period per direction, product and partner."""
    return compare_periods(
        drop_null_partners(fact.filter(has_direction())),
        fact,
        *LANE_KEYS,
        months=months,
    )


def year_over_year(fact: DataFrame) -> DataFrame:
    """Return each trade lane's monthly value, year-over-year growth and year-to-date total."""
    monthly_totals = sum_by(
        drop_null_partners(fact.filter(has_direction())), *LANE_KEYS, "trade_date"
    ).withColumns({"month": month_index("trade_date"), "year": F.year("trade_date")})
    prior_year_window = (
        Window.partitionBy(*LANE_KEYS).orderBy("month").rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy(*LANE_KEYS, "year").orderBy("month")
    prior_value = F.col("prior_kusd")
    return monthly_totals.withColumn(
        "prior_kusd", F.max(VALUE).over(prior_year_window)
    ).select(
        *LANE_KEYS,
        "trade_date",
        VALUE,
        prior_value,
        F.when(
            prior_value > 0, percent(difference(VALUE, prior_value), prior_value)
        ).alias("growth_pct"),
        F.sum(VALUE).over(ytd_window).cast(TOTAL_TYPE).alias("ytd_kusd"),
    )


def trade_balance(fact: DataFrame) -> DataFrame:
    """Return yearly imports, exports, balance and focus share by product, by category and overall."""
    group_cols = ["trade_year", "category", "hs6"]
    # Pre-aggregate, because grouping sets duplicate each input row once per grain.
    totals = sum_by(fact.filter(has_direction()), *group_cols, "direction", "is_focus")
    grain = F.when(F.grouping("category") == 1, "total").when(
        F.grouping("hs6") == 1, "category"
    )
    return (
        totals.groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            grain.otherwise("product").alias("grain"),
            total(VALUE, is_import()).alias("import_kusd"),
            total(VALUE, is_export()).alias("export_kusd"),
            total(VALUE, is_import() & F.col("is_focus")).alias("focus_kusd"),
        )
        .fillna("ALL", ["category", "hs6"])
        .select(
            "trade_year",
            "grain",
            "category",
            "hs6",
            "import_kusd",
            "export_kusd",
            difference("export_kusd", "import_kusd").alias("balance_kusd"),
            percent("focus_kusd", "import_kusd").alias("focus_pct"),
        )
    )


def heavy_hitter_lanes(fact: DataFrame, min_share_pct: float = 0.2) -> DataFrame:
    """Return the trade lanes that account for at least ``min_share_pct`` of all positive trade value.

    ``estimated_kusd`` is the exact sum. An approximate sketch would save little, because lane
    cardinality is low relative to the row count and partial aggregation runs before the shuffle.
    """
    positive_trade = drop_null_partners(
        fact.filter(has_direction() & (F.col(VALUE) > 0))
    )
    lane_totals = sum_by(positive_trade, *LANE_KEYS)
    return (
        lane_totals.withColumn("total_kusd", lane_totals.agg(total(VALUE)).scalar())
        .filter(percent(VALUE, "total_kusd") >= min_share_pct)
        .select(
            *LANE_KEYS,
            F.col(VALUE).cast("double").alias("estimated_kusd"),
            "total_kusd",
        )
    )
