"""Annual supplier reports for a single HS heading.

Every report is derived from :func:`sum_by_partner_year` and needs nothing else from the annual
fact table, so that result is worth checkpointing. A year is partial if any of its rows covers fewer
than twelve months. Featured suppliers are the top suppliers in the latest full year; there are none
if the data has no full year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.defaults import ANNUAL_OTHERS, HEADING, WATCHED_PARTNER
from quayside.functions.measures import (
    clamp_for_log_scale,
    zero_if_null,
    total,
    rounded_usd_per_ton,
)
from quayside.functions.periods import year_label
from quayside.operators.aggregates import VALUE, WEIGHT, unpivot_measures, sum_by
from quayside.operators.filters import in_heading, filter_traded
from quayside.operators.ranking import (
    bucket_partners,
    top_k,
    with_ranks,
    with_stack_offsets,
)
from quayside.operators.series import fill_years, pivot_years
from quayside.schemas import TOTAL_TYPE

FEATURED_COUNT = 10


def sum_by_partner_year(annual: DataFrame, heading: str = HEADING) -> DataFrame:
    """Aggregate rows with trade into value, weight and minimum coverage per supplier and year."""
    return (
        filter_traded(annual.filter(in_heading(heading)))
        .groupBy("country", "trade_year")
        .agg(
            total(VALUE).alias(VALUE),
            total(WEIGHT).alias(WEIGHT),
            F.min("months_covered").alias("months_covered"),
        )
    )


def year_coverage(df: DataFrame) -> DataFrame:
    """Return one row per year in ``df`` with an ``is_partial`` flag."""
    return df.groupBy("trade_year").agg(
        (F.min("months_covered") < 12).alias("is_partial")
    )


def full_years(df: DataFrame) -> DataFrame:
    return year_coverage(df).filter(~F.col("is_partial")).select("trade_year")


def full_years_only(df: DataFrame) -> DataFrame:
    """Filter to rows in full years. The list of years is always small enough to broadcast."""
    return df.join(F.broadcast(full_years(df)), "trade_year", "left_semi").select(
        df.columns
    )


def country_year_grid(yearly: DataFrame) -> DataFrame:
    """Build a dense supplier-by-year grid with ranks. Gaps get zero amounts and null ranks."""
    ranked = with_ranks(
        yearly, ["trade_year"], "country", value_rank=VALUE, weight_rank=WEIGHT
    )
    return fill_years(ranked, ["country"], year_coverage(yearly)).select(
        "country",
        "trade_year",
        zero_if_null(VALUE).alias(VALUE),
        zero_if_null(WEIGHT).alias(WEIGHT),
        "value_rank",
        "weight_rank",
        "is_partial",
    )


def pivot_partner_year(yearly: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per measure and supplier, with a zero-filled ``y<year>`` column per year."""
    keys = ["measure", "country"]
    wide = pivot_years(unpivot_measures(yearly), keys, "amount", years, prefix="y")
    return wide.select(
        *keys, *(zero_if_null(name).alias(name) for name in wide.columns[len(keys) :])
    )


def ranking_table(
    yearly: DataFrame, watched_partner: str = WATCHED_PARTNER, top_n: int = 3
) -> DataFrame:
    """Return the top suppliers and the watched partner's rank and amount per measure and year.

    The watched partner's rank is computed by counting the suppliers ranked at or above it, which
    avoids sorting each year.
    """
    group_keys = ["measure", "trade_year"]
    amounts = unpivot_measures(yearly)
    country = F.col("country")
    amount = F.col("amount")
    watched_amount = F.col("own")
    top_suppliers = top_k(
        amounts, "country", top_n, within=group_keys, amount="amount"
    ).groupBy(*group_keys)
    rank_columns = [
        F.max(F.when(F.col("rank") == rank, F.col(name))).alias(f"rank{rank}_{name}")
        for rank in range(1, top_n + 1)
        for name in ("country", "amount")
    ]
    # Safe to broadcast: at most one row per measure and year.
    watched_df = amounts.filter(country == watched_partner).select(
        *group_keys, amount.alias("own")
    )
    ranks_at_or_above = (amount > watched_amount) | (
        (amount == watched_amount) & (country <= watched_partner)
    )
    watched_ranks = (
        amounts.join(F.broadcast(watched_df), group_keys, "left")
        .groupBy(*group_keys)
        .agg(
            F.nullifzero(F.count_if(ranks_at_or_above))
            .cast("int")
            .alias("watched_rank"),
            zero_if_null(F.max(watched_amount)).alias("watched_amount"),
        )
    )
    return top_suppliers.agg(*rank_columns).join(watched_ranks, group_keys)


def _amounts_with_reference_year(yearly: DataFrame) -> DataFrame:
    """Unpivot the measures and add an ``is_last_full`` flag. Return no rows if no year is full."""
    last_full_year = full_years(yearly).agg(F.max("trade_year")).scalar()
    flagged = unpivot_measures(yearly).withColumn(
        "is_last_full", F.col("trade_year") == last_full_year
    )
    return flagged.filter(F.col("is_last_full").isNotNull())


def _supplier_totals(yearly: DataFrame) -> DataFrame:
    """Sum amounts per measure and supplier, for the latest full year and across all years."""
    return (
        _amounts_with_reference_year(yearly)
        .groupBy("measure", "country")
        .agg(
            total("amount", F.col("is_last_full")).alias("reference_amount"),
            total("amount").alias("total_amount"),
            F.count("*").cast("int").alias("year_count"),
        )
    )


def featured_partners(yearly: DataFrame, count: int = FEATURED_COUNT) -> DataFrame:
    """Return the top ``count`` suppliers per measure in the latest full year.

    A supplier with no rows that year has an amount of 0, so it can still fill a remaining rank.
    """
    totals = _supplier_totals(yearly).select("measure", "country", "reference_amount")
    return top_k(
        totals, "country", count, within=["measure"], amount="reference_amount"
    )


def _featured_ranks(yearly: DataFrame, count: int) -> DataFrame:
    """Return featured supplier ranks with a broadcast hint (at most ``2 * count`` rows)."""
    return F.broadcast(featured_partners(yearly, count).drop("reference_amount"))


def non_featured_partners(yearly: DataFrame, count: int = FEATURED_COUNT) -> DataFrame:
    """Return the suppliers that :func:`featured_partner_mix` groups into the "others" bucket."""
    ranked = with_ranks(
        _supplier_totals(yearly),
        ["measure"],
        "country",
        partner_rank="reference_amount",
    )
    return ranked.filter(F.col("partner_rank") > count).select(
        "measure",
        "country",
        "partner_rank",
        "reference_amount",
        "total_amount",
        "year_count",
    )


def featured_and_others(
    yearly: DataFrame, count: int = FEATURED_COUNT, others: str = ANNUAL_OTHERS
) -> DataFrame:
    """Sum amounts per measure and year for each featured supplier and the ``others`` bucket."""
    featured = _featured_ranks(yearly, count)
    bucketed = bucket_partners(
        _amounts_with_reference_year(yearly),
        featured,
        count,
        others,
        within=["measure"],
    )
    return sum_by(
        bucketed,
        "measure",
        "trade_year",
        "partner",
        "display_order",
        measures=["amount"],
    )


def featured_partner_mix(
    yearly: DataFrame, count: int = FEATURED_COUNT, others: str = ANNUAL_OTHERS
) -> DataFrame:
    """Build stacked bar segments per year: the featured suppliers, then the ``others`` bucket."""
    series_keys = ["measure", "partner", "display_order"]
    segments = fill_years(
        featured_and_others(yearly, count, others), series_keys, year_coverage(yearly)
    )
    labelled = segments.select(
        "measure",
        "trade_year",
        year_label("trade_year", "is_partial").alias("year_label"),
        "partner",
        "display_order",
        zero_if_null("amount").alias("amount"),
    )
    return with_stack_offsets(labelled, ["measure", "trade_year"], "amount")


def featured_partner_trend(
    yearly: DataFrame,
    watched_partner: str = WATCHED_PARTNER,
    count: int = FEATURED_COUNT,
) -> DataFrame:
    """Return featured supplier amounts for all full years, with values clamped for a log scale."""
    featured = unpivot_measures(yearly).join(
        _featured_ranks(yearly, count), ["measure", "country"]
    )
    amount = zero_if_null("amount")
    plot_amount = F.when(
        F.col("measure") == "value", clamp_for_log_scale(amount)
    ).otherwise(amount)
    return fill_years(
        featured, ["measure", "country", "rank"], full_years(yearly)
    ).select(
        "measure",
        "trade_year",
        F.col("country").alias("partner"),
        F.col("rank").alias("display_order"),
        plot_amount.alias("amount"),
        (F.col("country") == watched_partner).alias("is_watched"),
    )


def unit_values(yearly: DataFrame, count: int = FEATURED_COUNT) -> DataFrame:
    """Compute USD per tonne for suppliers featured by either measure, per full year and overall."""
    featured = yearly.join(_featured_ranks(yearly, count), "country", "left_semi")
    supplier_window = Window.partitionBy("country")
    overall_totals = (
        F.sum(name).over(supplier_window).cast(TOTAL_TYPE) for name in (VALUE, WEIGHT)
    )
    return fill_years(featured, ["country"], full_years(yearly)).select(
        "country",
        "trade_year",
        rounded_usd_per_ton(VALUE, WEIGHT).alias("usd_per_ton"),
        rounded_usd_per_ton(*overall_totals).alias("overall_usd_per_ton"),
    )
