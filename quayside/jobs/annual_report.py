"""Publish annual reports on all suppliers for one HS heading, as CSV for spreadsheets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.defaults import HEADING, WATCHED_KEYWORD, WATCHED_PARTNER
from quayside.jobs.annual_load import run_annual_load
from quayside.jobs.outcome import LoadResult
from quayside.operators.aggregates import MEASURES
from quayside.operators.series import collect_periods, pivot_years
from quayside.plans import annual_partners
from quayside.sinks.csv_files import write_csv
from quayside.sinks.tables import overwrite_table, write_concurrently
from quayside.storage import checkpointed

CHART_ORDER = ("measure", "trade_year", "display_order")


def _filter_by_measure(report: DataFrame, measure: str) -> DataFrame:
    return report.filter(F.col("measure") == measure).drop("measure")


def write_value_pivot(pivot: DataFrame, output: str) -> None:
    """Write ``value_by_country_year.csv`` from a :func:`~annual_partners.pivot_partner_year`."""
    write_csv(
        _filter_by_measure(pivot, "value"),
        f"{output}/value_by_country_year.csv",
        ["country"],
    )


def write_rankings(ranking: DataFrame, output: str) -> None:
    """Write ``ranking_<measure>.csv`` per measure in :func:`~annual_partners.ranking_table`."""

    def write(measure: str) -> None:
        write_csv(
            _filter_by_measure(ranking, measure),
            f"{output}/ranking_{measure}.csv",
            ["trade_year"],
        )

    write_concurrently(
        ranking.sparkSession, [partial(write, measure) for measure in MEASURES]
    )


def write_unit_values(prices: DataFrame, output: str) -> None:
    """Write ``usd_per_ton.csv``: a column per year, and the cheapest supplier overall first."""
    overall_col = "overall_usd_per_ton"
    years = collect_periods(prices, "trade_year")
    pivoted = pivot_years(
        prices, ["country", overall_col], "usd_per_ton", years, prefix="y"
    )
    columns = ["country", *pivoted.columns[2:], overall_col]
    write_csv(pivoted.select(columns), f"{output}/usd_per_ton.csv", [overall_col])


def publish_annual_reports(
    yearly: DataFrame, output: str, watched: str = WATCHED_PARTNER
) -> DataFrame:
    """Write all annual reports and return the long-format country-year table.

    ``yearly`` is the output of :func:`~annual_partners.sum_by_partner_year`.
    """
    yearly = checkpointed(yearly)

    def save_grid() -> DataFrame:
        return overwrite_table(
            annual_partners.country_year_grid(yearly), f"{output}/country_year"
        )

    def save_pivot() -> None:
        years = collect_periods(yearly, "trade_year")
        write_value_pivot(annual_partners.pivot_partner_year(yearly, years), output)

    def save_rankings() -> None:
        write_rankings(
            checkpointed(annual_partners.ranking_table(yearly, watched)), output
        )

    def save_mix() -> None:
        mix = annual_partners.featured_partner_mix(yearly)
        write_csv(mix, f"{output}/featured_partner_mix.csv", CHART_ORDER)

    def save_trend() -> None:
        trend = annual_partners.featured_partner_trend(yearly, watched)
        write_csv(trend, f"{output}/featured_partner_trend.csv", CHART_ORDER)

    def save_prices() -> None:
        write_unit_values(checkpointed(annual_partners.unit_values(yearly)), output)

    return write_concurrently(
        yearly.sparkSession,
        [save_grid, save_pivot, save_rankings, save_mix, save_trend, save_prices],
    )[0]


def run_annual_report(
    spark: SparkSession,
    workbooks: str,
    lookups: str,
    output: str,
    heading: str = HEADING,
    watched: str = WATCHED_PARTNER,
    keyword: str = WATCHED_KEYWORD,
) -> LoadResult:
    """Run the annual load into ``output`` and publish the reports to the same folder.

    Returns the value, weight and ranks for each supplier and year.
    """
    load_result = run_annual_load(spark, workbooks, lookups, output, heading, keyword)
    yearly = annual_partners.sum_by_partner_year(load_result.table, heading)
    if not load_result.published:
        return LoadResult(annual_partners.country_year_grid(yearly), published=False)
    return LoadResult(publish_annual_reports(yearly, output, watched))
