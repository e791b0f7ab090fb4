"""Reports updated from a stream of fact rows. Streaming state holds running sums, never rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import hs_heading
from quayside.functions.directions import has_direction
from quayside.functions.measures import to_dollars, total
from quayside.operators.aggregates import VALUE, WEIGHT, sum_by
from quayside.plans.annual_headings import MARKET_KEYS
from quayside.plans.dependency import product_scorecard
from quayside.sinks.merge import merge_into
from quayside.sinks.tables import rebalance_by, read_table_like, overwrite_table
from quayside.storage import cached
from quayside.streaming.runner import process_available_batches, create_empty_batch

RELEASE_KEYS = (*MARKET_KEYS, "months_covered")


def follow_category_totals(fact: DataFrame, output: str) -> DataFrame:
    """Update ``<output>/category_totals`` with totals per month, direction and category."""
    path = f"{output}/category_totals"
    totals = fact.groupBy("trade_date", "direction", "category").agg(
        F.count("*").alias("row_count"),
        to_dollars(total(VALUE)).alias("value_usd"),
        to_dollars(total(VALUE, F.col("is_focus"))).alias("focus_usd"),
    )
    process_available_batches(
        totals,
        output,
        lambda batch, _: overwrite_table(rebalance_by(batch), path),
        "complete",
    )
    return read_table_like(totals, path)


def follow_scorecard(fact: DataFrame, groups: DataFrame, output: str) -> DataFrame:
    """Update ``<output>/product_scorecard``.

    The state is one sum per month, product and flow. The scorecard is recomputed from it after
    each batch, so its window advances with the data and late rows count toward their own month.
    """
    path = f"{output}/product_scorecard"
    sums = sum_by(
        fact.filter(has_direction()), "trade_date", "hs6", "direction", "is_focus"
    )

    def write_scorecard(running_totals: DataFrame, _: int) -> None:
        with cached(running_totals):
            overwrite_table(product_scorecard(running_totals, groups), path)

    process_available_batches(sums, output, write_scorecard, "complete")
    return read_table_like(product_scorecard(create_empty_batch(sums), groups), path)


def _upsert_longest_release(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changed totals, keeping only the longest period for each heading and year."""
    unchanged = stored.join(changes, [*RELEASE_KEYS, "country"], "left_anti")
    max_months = F.max("months_covered").alias("months_covered")
    longest_releases = stored.unionByName(changes).groupBy(*MARKET_KEYS).agg(max_months)
    return changes.unionByName(unchanged).join(longest_releases, list(RELEASE_KEYS))


def follow_annual_totals(annual: DataFrame, output: str) -> DataFrame:
    """Update ``<output>/annual_totals`` with value and weight per heading, year and supplier.

    A release that covers more months replaces a shorter one, dropping any suppliers it no longer
    lists. Only the years affected by a batch are rewritten.
    """
    path = f"{output}/annual_totals"
    rows = annual.withColumn("heading", hs_heading("hs_code"))
    totals = sum_by(
        rows, *MARKET_KEYS, "country", "months_covered", measures=(VALUE, WEIGHT)
    )

    def upsert_batch(changes: DataFrame, _: int) -> None:
        merge_into(changes, path, "trade_year", _upsert_longest_release)

    process_available_batches(totals, output, upsert_batch, "update")
    return read_table_like(totals, path)
