"""Reports on the stored annual fact, alone and set against the monthly one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import annual_report, report_files
from quayside.jobs.mirror_report import run_mirror_report
from quayside.operators import aggregates
from quayside.plans import (
    annual_headings,
    annual_partners,
    mirror,
    partner_names,
    price_index,
)
from quayside.queries.inputs import annual_trade, monthly_trade, load_partner_years
from quayside.sources.tables import read_table, table_path
from quayside.storage import checkpointed, new_workspace


def sum_with_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supplier's totals and list of codes, per year and period."""
    keys = ("country", "trade_year", "period_label")
    return aggregates.sum_with_code_list(annual_trade(spark, data_dir), *keys)


def partial_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which years each heading covers only in part, and which is its last full one."""
    return annual_headings.partial_years(annual_trade(spark, data_dir))


def rank_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supplier's rank by value and by weight, in each heading and year."""
    return annual_headings.supplier_ranks(annual_trade(spark, data_dir))


def before_after_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each supplier's yearly imports and share of a heading changed with 2022."""
    return annual_headings.before_after_shift(annual_trade(spark, data_dir))


def price_volume_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth of each heading's imports over its full years, split into price and volume."""
    return price_index.price_volume_index(annual_trade(spark, data_dir))


def pivot_partner_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] = range(2019, 2027)
) -> DataFrame:
    """Return the heading's supplier-by-year tables of both measures, and write that of value."""
    pivot = annual_partners.pivot_partner_year(
        load_partner_years(spark, data_dir), years
    )
    annual_report.write_value_pivot(pivot, new_workspace(spark, "country-year"))
    return pivot


def ranking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each year's three largest suppliers and the watched partner's rank."""
    ranking = checkpointed(
        annual_partners.ranking_table(load_partner_years(spark, data_dir))
    )
    annual_report.write_rankings(ranking, new_workspace(spark, "rankings"))
    return ranking


def featured_partner_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked yearly imports from the last full year's ten largest suppliers and all others."""
    return annual_partners.featured_partner_mix(load_partner_years(spark, data_dir))


def featured_partner_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last full year's ten largest suppliers, followed through all full years."""
    return annual_partners.featured_partner_trend(load_partner_years(spark, data_dir))


def non_featured_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suppliers outside the ten largest, and how much each of them contributes."""
    return annual_partners.non_featured_partners(load_partner_years(spark, data_dir))


def unit_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dollars per tonne paid to the leading suppliers."""
    prices = checkpointed(
        annual_partners.unit_values(load_partner_years(spark, data_dir))
    )
    annual_report.write_unit_values(prices, new_workspace(spark, "unit-values"))
    return prices


def mirror_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports from the watched partner beside its exports, direct and to two third countries."""
    monthly = monthly_trade(spark, data_dir)
    return mirror.mirror_comparison(annual_trade(spark, data_dir), monthly)


def mirror_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish importer's and exporter's figures from their raw files; return each year's flows."""
    files = (table_path(data_dir, name) for name in ("workbook_files", "extract_files"))
    return run_mirror_report(
        spark, *files, data_dir, new_workspace(spark, "mirror-report")
    ).table


def publish_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each annual report as one CSV file, and return the cells of the four main ones."""
    output = new_workspace(spark, "report-files")
    reports = report_files.run_report_files(spark, data_dir, data_dir, output)
    main = reports.keys() - {"usd_per_ton.csv", "comparison.csv"}
    return report_files.read_published_cells(
        spark, output, {name: reports[name] for name in main}
    )


def mirror_gap_by_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much the two offices disagree about their trade, per heading and year."""
    monthly = monthly_trade(spark, data_dir)
    return mirror.mirror_gaps(annual_trade(spark, data_dir), monthly)


def partner_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All spellings and translations of each partner, across both offices and the dictionary."""
    return partner_names.cluster_partner_names(
        monthly_trade(spark, data_dir),
        annual_trade(spark, data_dir),
        read_table(spark, data_dir, "name_translations"),
    )
