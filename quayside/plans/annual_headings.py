"""Reports on the annual fact table across all HS headings. Rows with no trade are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.codes import hs_heading
from quayside.functions.measures import percent, total
from quayside.functions.periods import year_label
from quayside.operators.aggregates import VALUE, WEIGHT, sum_by
from quayside.operators.filters import drop_null_keys, filter_traded
from quayside.operators.joins import join_summary
from quayside.operators.ranking import with_ranks

MARKET_KEYS = ("heading", "trade_year")


def _traded_with_heading(annual_fact: DataFrame) -> DataFrame:
    return filter_traded(annual_fact).withColumn("heading", hs_heading("hs_code"))


def partial_years(annual_fact: DataFrame) -> DataFrame:
    """Report month coverage per heading and year, flagging each heading's latest full year."""
    months = F.col("months_covered")
    is_full = ~F.col("is_partial")
    last_full_year = F.max(F.when(is_full, F.col("trade_year"))).over(
        Window.partitionBy("heading")
    )
    return (
        _traded_with_heading(annual_fact)
        .groupBy(*MARKET_KEYS)
        .agg(F.min(months).alias("min_months"), F.max(months).alias("max_months"))
        .withColumn("is_partial", F.col("min_months") < 12)
        .withColumn("year_label", year_label("trade_year", "is_partial"))
        .withColumn("is_last_full", is_full & (F.col("trade_year") == last_full_year))
    )


def supplier_ranks(annual_fact: DataFrame) -> DataFrame:
    """Rank suppliers by value and by weight within each heading and year."""
    totals = sum_by(
        _traded_with_heading(annual_fact),
        *MARKET_KEYS,
        "country",
        measures=(VALUE, WEIGHT),
    )
    return with_ranks(
        totals, MARKET_KEYS, "country", value_rank=VALUE, weight_rank=WEIGHT
    )


def before_after_shift(annual_fact: DataFrame, cutoff_year: int = 2022) -> DataFrame:
    """Compute each supplier's yearly average and share before ``cutoff_year`` and from it onwards.

    Only full years are included, and a heading must have at least one in each period.
    """
    yearly_totals = sum_by(
        drop_null_keys(_traded_with_heading(annual_fact), *MARKET_KEYS),
        *MARKET_KEYS,
        "country",
        "months_covered",
    )
    is_before = F.col("trade_year") < cutoff_year
    periods = {"before": is_before, "after": ~is_before}
    heading_totals = (
        yearly_totals.groupBy(*MARKET_KEYS)
        .agg(total(VALUE).alias(VALUE), F.min("months_covered").alias("months_covered"))
        .filter(F.col("months_covered") >= 12)
        .groupBy("heading")
        .agg(
            F.collect_list("trade_year").alias("full_years"),
            *(
                F.count_if(in_period).alias(f"{period}_years")
                for period, in_period in periods.items()
            ),
            *(
                total(VALUE, in_period).alias(f"{period}_total")
                for period, in_period in periods.items()
            ),
        )
        .filter((F.col("before_years") > 0) & (F.col("after_years") > 0))
    )
    averages = [
        (total(VALUE, in_period).cast("double") / F.max(f"{period}_years")).alias(
            f"{period}_avg_kusd"
        )
        for period, in_period in periods.items()
    ]
    shares = [
        percent(total(VALUE, in_period), F.max(f"{period}_total")).alias(
            f"{period}_share_pct"
        )
        for period, in_period in periods.items()
    ]
    return (
        join_summary(yearly_totals, heading_totals, ["heading"])
        .filter(F.array_contains("full_years", F.col("trade_year")))
        .groupBy("heading", "country")
        .agg(*averages, *shares)
    )
