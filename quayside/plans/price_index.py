"""Price and volume decomposition of import growth by HS heading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.codes import hs_heading
from quayside.functions.measures import total
from quayside.operators.aggregates import VALUE, WEIGHT
from quayside.operators.filters import has_price, drop_null_keys, filter_traded
from quayside.operators.joins import join_summary
from quayside.plans.annual_headings import MARKET_KEYS

ITEM_KEYS = ("hs_code", "country")


def _priced_items(annual: DataFrame) -> DataFrame:
    """Sum value and weight per item and full year.

    ``previous_year`` is the heading's preceding full year with price data.
    """
    items = (
        filter_traded(drop_null_keys(annual, "hs_code", "trade_year"))
        .groupBy(hs_heading("hs_code").alias("heading"), "trade_year", *ITEM_KEYS)
        .agg(
            total(VALUE, has_price()).alias(VALUE),
            total(WEIGHT, has_price()).alias(WEIGHT),
            F.min("months_covered").alias("months_covered"),
        )
    )
    previous_year = F.lag("trade_year").over(
        Window.partitionBy("heading").orderBy("trade_year")
    )
    eligible_years = (
        items.groupBy(*MARKET_KEYS)
        .agg(((F.min("months_covered") >= 12) & F.bool_or(has_price())).alias("counts"))
        .filter("counts")
        .select(*MARKET_KEYS, previous_year.alias("previous_year"))
    )
    return join_summary(items.filter(has_price()), eligible_years, MARKET_KEYS)


def price_volume_index(annual: DataFrame) -> DataFrame:
    """Compute chained Fisher price and volume indices per heading and full year, starting at 100.

    An item is a (code, supplier) pair, and only rows with positive value and weight are included.
    Each year is linked to the previous one using the items present in both. If no items match, the
    price index is carried forward unchanged.
    """
    value = F.col(VALUE).cast("double")
    weight = F.col(WEIGHT).cast("double")
    current = F.struct("trade_year", value.alias("value"), weight.alias("weight"))
    previous = F.col("before")
    is_matched = previous["trade_year"] == F.col("previous_year")

    def sum_matched(amount):
        return F.sum(F.when(is_matched, amount))

    laspeyres = sum_matched(previous["weight"] * value / weight) / sum_matched(
        previous["value"]
    )
    paasche = sum_matched(value) / sum_matched(
        weight * previous["value"] / previous["weight"]
    )
    chain_links = (
        _priced_items(annual)
        .withColumn(
            "before",
            F.lag(current).over(Window.partitionBy(*ITEM_KEYS).orderBy("trade_year")),
        )
        .groupBy(*MARKET_KEYS, "previous_year")
        .agg(
            F.count_if(is_matched).alias("matched_count"),
            total(VALUE).alias(VALUE),
            F.zeroifnull(F.log(laspeyres * paasche) / 2).alias("log_link"),
        )
    )
    cumulative_window = Window.partitionBy("heading").orderBy("trade_year")
    growth = value / F.first(value).over(cumulative_window)
    return (
        chain_links.withColumn(
            "price_index", 100 * F.exp(F.sum("log_link").over(cumulative_window))
        )
        .withColumn("volume_index", 10_000 * growth / F.col("price_index"))
        .drop("log_link")
    )
