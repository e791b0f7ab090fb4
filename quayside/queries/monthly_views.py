"""Simple views over the monthly fact table, intended as starting points for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.defaults import FINISHED_GOODS_CODE, IMPORT, MONTHLY_OTHERS
from quayside.fact_store import FACT_SORT_COLUMNS
from quayside.functions import display, measures
from quayside.functions.codes import format_hs6
from quayside.functions.periods import month_label
from quayside.operators import aggregates, filters, lookups, ordering, ranking
from quayside.operators.aggregates import VALUE
from quayside.queries.inputs import monthly_trade
from quayside.sources.tables import read_table


def _load_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_imports(monthly_trade(spark, data_dir))


def slice_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return import rows for materials, i.e. every code except the finished goods code."""
    return filters.slice_flow(
        monthly_trade(spark, data_dir), IMPORT, without=[FINISHED_GOODS_CODE]
    )


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from the latest twelve months of the fact table."""
    return filters.trailing_months(monthly_trade(spark, data_dir), 12)


def keep_tracked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows for products that are still in the catalog."""
    product_groups_df = read_table(spark, data_dir, "product_groups")
    return lookups.keep_tracked(monthly_trade(spark, data_dir), product_groups_df)


def sort_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the fact table by month, direction, code and partner, matching its CSV export."""
    return ordering.sort_with_tiebreakers(
        monthly_trade(spark, data_dir), FACT_SORT_COLUMNS
    )


def sum_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trade value by year, direction and partner."""
    return aggregates.sum_by(
        monthly_trade(spark, data_dir), "trade_year", "direction", "country"
    )


def scale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trade value per direction in thousands, dollars, millions and billions."""
    return aggregates.sum_by(
        monthly_trade(spark, data_dir), "trade_date", "direction"
    ).withColumns(
        {
            "value_usd": measures.to_dollars(VALUE),
            "value_usd_m": measures.to_millions(VALUE),
            "value_usd_bn": measures.to_billions(VALUE),
        }
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time value per direction and code, labeled with its earliest name and category."""
    group_keys = ("direction", "hs6")
    label_columns = ("en_name", "category")
    return (
        aggregates.sum_by(
            monthly_trade(spark, data_dir), *group_keys, *label_columns, "trade_date"
        )
        .groupBy(*group_keys)
        .agg(
            aggregates.earliest_labels(*label_columns).alias("first"),
            measures.total(VALUE).alias(VALUE),
        )
        .select(*group_keys, "first.en_name", "first.category", VALUE)
    )


def conditional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus supplier's monthly share of each category's imports."""
    return aggregates.focus_share(
        _load_imports(spark, data_dir), "trade_date", "category"
    )


def drop_undefined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly focus share, excluding months where its imports sum to 0."""
    shares_df = aggregates.focus_share(
        _load_imports(spark, data_dir), "trade_date", "hs6"
    )
    return shares_df.dropna(subset="focus_pct")


def join_part_to_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total imports and imports from the focus supplier per product and year."""
    return aggregates.focus_share(_load_imports(spark, data_dir), "hs6", "trade_year")


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and import value per year and risk band."""
    band = measures.risk_band(measures.percent_or_zero("focus_kusd", "total_kusd"))
    return (
        join_part_to_total(spark, data_dir)
        .groupBy("trade_year", band.alias("risk_band"))
        .agg(
            F.count("*").alias("product_count"),
            measures.total("total_kusd").alias("total_kusd"),
        )
    )


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product's yearly imports and focus share as display strings."""
    return join_part_to_total(spark, data_dir).select(
        "hs6",
        "trade_year",
        display.format_with_commas(measures.to_millions("total_kusd"), 1).alias(
            "millions_text"
        ),
        display.format_thousands("focus_kusd").alias("focus_text"),
        display.dash_if_null(display.format_percent("focus_pct")).alias("share_text"),
    )


def top_k_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 suppliers by all-time import value."""
    return ranking.top_k(
        aggregates.sum_by(_load_imports(spark, data_dir), "country"), "country", 15
    )


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top 5 suppliers by all-time import value."""
    totals_df = aggregates.sum_by(_load_imports(spark, data_dir), "hs6", "country")
    return ranking.top_k(totals_df, "country", 5, within=["hs6"])


def keep_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly imports per supplier for the top 8 products by import value."""
    totals_df = aggregates.sum_by(
        _load_imports(spark, data_dir), "hs6", "trade_year", "country"
    )
    return ranking.keep_top_keys(totals_df, "hs6", 8)


def argmax_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top partner by value for each month and direction."""
    group_keys = ("trade_date", "direction")
    return (
        aggregates.sum_by(
            filters.drop_null_partners(monthly_trade(spark, data_dir)),
            *group_keys,
            "country",
        )
        .groupBy(*group_keys)
        .agg(ranking.argmax("country").alias("top"))
        .select(*group_keys, "top.country", f"top.{VALUE}")
    )


def bucket_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's yearly imports from its top 5 suppliers plus an "others" bucket."""
    imports_df = _load_imports(spark, data_dir)
    return ranking.partner_mix(
        imports_df, "trade_year", 5, MONTHLY_OTHERS, within=["category"]
    )


def display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legend order for each category's supplier chart: largest first, "others" last."""
    return aggregates.sum_by(
        bucket_top_n(spark, data_dir), "category", "display_order", "partner"
    )


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month with its label and the start of its trailing 3- and 12-month windows."""
    months_df = monthly_trade(spark, data_dir).select("trade_date").distinct()
    return months_df.withColumns(
        {
            "month_label": month_label("trade_date"),
            "start_3m": F.add_months("trade_date", -2),
            "start_12m": F.add_months("trade_date", -11),
        }
    )


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display labels for each distinct combination of product code, name and category."""
    products_df = (
        monthly_trade(spark, data_dir).select("hs6", "en_name", "category").distinct()
    )
    return products_df.withColumns(
        {
            "hs_code": format_hs6("hs6"),
            "label": display.product_label("hs6", "en_name"),
            "short_category": display.short_category("category"),
        }
    )


def partner_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each partner in the fact table."""
    partners_df = (
        filters.drop_null_partners(monthly_trade(spark, data_dir))
        .select("country")
        .distinct()
    )
    return lookups.with_partner_labels(
        partners_df, read_table(spark, data_dir, "partner_flags")
    )
