"""Detection of likely transit countries for goods that only the importer reports.

An importer records the country of origin, an exporter only the first destination. Goods routed
through a third country therefore create a reporting gap and increase exports to that country in
the same years. The results are leads for investigation, not measurements.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.defaults import IMPORTER_NAME, WATCHED_KEYWORD
from quayside.functions.codes import hs_heading
from quayside.functions.directions import is_export
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.joins import join_summary
from quayside.plans.annual_headings import MARKET_KEYS
from quayside.plans.mirror import mirror_gaps
from quayside.storage import checkpointed

LANE_KEYS = ("heading", "country")


def _reporting_gaps(mirrored: DataFrame) -> DataFrame:
    """Return the reporting gap, floored at 0, for each full year with importer data."""
    gap = F.greatest(F.col("gap_kusd").cast("double"), F.lit(0.0)).alias("gap")
    reported = mirrored.filter(
        ~F.col("is_partial") & (F.col("reported_by") != "exporter")
    )
    return reported.select(*MARKET_KEYS, gap)


def _collect_heading_years(gaps: DataFrame, exports: DataFrame) -> DataFrame:
    """Collect a ``years`` array per heading: the gap, total third-country exports and ``is_quiet``.

    ``is_quiet`` marks baseline years, whose gap-to-exports ratio is at most the heading's median.
    """
    gap_ratio = F.col("gap") / F.col("exports")
    totals = exports.groupBy(*MARKET_KEYS).agg(F.sum("exported").alias("exports"))
    return (
        gaps.join(totals, list(MARKET_KEYS))
        .withColumn(
            "is_quiet",
            gap_ratio <= F.median(gap_ratio).over(Window.partitionBy("heading")),
        )
        .groupBy("heading")
        .agg(
            F.collect_list(F.struct("trade_year", "gap", "exports", "is_quiet")).alias(
                "years"
            )
        )
    )


def _compute_surpluses(exports: DataFrame, heading_years: DataFrame) -> DataFrame:
    """Compute each country's ``surplus`` over its baseline export share, per heading and year."""
    lane_window = Window.partitionBy(*LANE_KEYS)
    is_baseline = F.col("is_quiet").cast("int")
    baseline_share = F.sum(is_baseline * F.col("exported")).over(lane_window) / F.sum(
        is_baseline * F.col("exports")
    ).over(lane_window)
    retained_exports = F.greatest(F.col("exports") - F.col("gap"), F.lit(0.0))
    lanes = exports.groupBy(*LANE_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("trade_year", "exported"))).alias(
            "series"
        )
    )
    return (
        join_summary(lanes, heading_years, ["heading"])
        .select(*LANE_KEYS, "series", "candidates", F.inline("years"))
        .withColumn(
            "exported", F.coalesce(F.try_element_at("series", "trade_year"), F.lit(0.0))
        )
        .withColumn("surplus", F.col("exported") - baseline_share * retained_exports)
        .drop("series")
    )


def _surplus_gap_correlation(counts: Column) -> Column:
    """Correlate surplus and gap over the years where ``counts`` is true; 0 if not positive."""
    lane_window = Window.partitionBy(*LANE_KEYS)
    surplus, gap = (F.when(counts, F.col(name)) for name in ("surplus", "gap"))
    # ``corr`` raises on a constant series, which should be treated as no evidence instead.
    stddev_product = F.stddev_pop(surplus).over(lane_window) * F.stddev_pop(gap).over(
        lane_window
    )
    correlation = F.try_divide(
        F.covar_pop(surplus, gap).over(lane_window), stddev_product
    )
    return F.least(F.greatest(correlation, F.lit(0.0)), F.lit(1.0))


def _with_significance(surpluses: DataFrame) -> DataFrame:
    """Add the correlation (``co_movement``) and its expected false positive count (``by_chance``).

    One year can match by chance, so the correlation must also hold without the largest-gap year.
    Over n years, the p-value of a correlation r is at most (1 - r^2)^(n/2 - 1) / 2. Years with a
    gap but no exports to the country provide no supporting evidence and are excluded from n.
    """
    lane_window = Window.partitionBy(*LANE_KEYS)
    is_non_peak = (
        F.row_number().over(lane_window.orderBy(F.desc("gap"), "trade_year")) > 1
    )
    is_eligible = (F.col("exported") > 0) | (F.col("gap") == 0)
    num_years = F.count_if(F.col("ordinary") & is_eligible).over(lane_window)
    p_value = (
        F.pow(1 - F.col("co_movement") ** 2, F.greatest(num_years / 2 - 1, F.lit(0)))
        / 2
    )
    return (
        surpluses.withColumn("ordinary", is_non_peak)
        .withColumn(
            "co_movement",
            F.least(*map(_surplus_gap_correlation, (F.lit(True), F.col("ordinary")))),
        )
        .withColumn("by_chance", F.col("candidates") * p_value)
    )


def estimate_rerouting(
    annual: DataFrame,
    monthly: DataFrame,
    keyword: str = WATCHED_KEYWORD,
    importer_name: str = IMPORTER_NAME,
    via: Sequence[str] | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Attribute the reporting gap to third countries, per heading and full year.

    With many countries and few years, some correlate with the gap by chance. A country is reported
    only if its p-value, Bonferroni-corrected per heading, is below the significance level ``alpha``,
    and it is down-weighted as it approaches that threshold. ``via`` restricts the candidate transit
    countries, which increases statistical power; by default all are considered.

    Each country is attributed its surplus, scaled by the share of that surplus's variance that the
    gap explains. The total never exceeds the gap, and no country is attributed more than was
    exported to it. ``unexplained_kusd`` is the remainder of the year's gap. A gap that no country
    explains yields one row with a null ``country``.
    """
    third_country = monthly.filter(is_export() & (F.col("country") != importer_name))
    exports = checkpointed(
        sum_by(
            third_country, hs_heading("hs6").alias("heading"), "trade_year", "country"
        )
        .filter(F.col(VALUE) > 0)
        .withColumn("exported", F.col(VALUE).cast("double"))
    )
    candidates = exports if via is None else exports.filter(F.col("country").isin(*via))
    candidate_counts = candidates.groupBy("heading").agg(
        F.count_distinct("country").alias("candidates")
    )
    gaps = checkpointed(
        _reporting_gaps(mirror_gaps(annual, monthly, keyword, importer_name))
    )
    heading_years = _collect_heading_years(gaps, exports).join(
        candidate_counts, "heading"
    )

    gap = F.col("gap")
    confidence = 1 - F.col("by_chance") / alpha
    estimate = F.col("surplus") * F.col("co_movement") ** 2 * confidence
    estimates = checkpointed(
        _with_significance(_compute_surpluses(candidates, heading_years))
        .filter((F.col("surplus") > 0) & (F.col("co_movement") > 0) & (confidence > 0))
        .select(
            *MARKET_KEYS,
            "country",
            "exported",
            "surplus",
            "co_movement",
            estimate.alias("claim"),
        )
    )
    estimate_totals = estimates.groupBy(*MARKET_KEYS).agg(
        F.sum("claim").alias("claimed")
    )
    return (
        gaps.filter(gap > 0)
        .join(estimate_totals, list(MARKET_KEYS), "left")
        .join(estimates, list(MARKET_KEYS), "left")
        .fillna(0, ["exported", "surplus", "claim", "claimed"])
        .withColumn("rerouted_kusd", F.col("claim") * gap / F.greatest("claimed", gap))
        .select(
            *MARKET_KEYS,
            "country",
            gap.alias("gap_kusd"),
            F.col("exported").alias("exported_kusd"),
            F.col("surplus").alias("surplus_kusd"),
            "co_movement",
            "rerouted_kusd",
            (F.col("rerouted_kusd") / gap * 100).alias("gap_share_pct"),
            F.greatest(gap - F.col("claimed"), F.lit(0.0)).alias("unexplained_kusd"),
        )
    )
