"""Export the annual analysis as one CSV file per report, with the headers its consumers expect."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, NumericType

from quayside import storage
from quayside.defaults import (
    HEADING,
    IMPORTER_NAME,
    THIRD_COUNTRIES,
    WATCHED_KEYWORD,
    WATCHED_PARTNER,
)
from quayside.fact_store import load_fact
from quayside.operators.aggregates import sum_with_code_list
from quayside.operators.filters import in_heading, matches_partner
from quayside.operators.series import collect_periods, pivot_years
from quayside.plans import annual_partners, mirror
from quayside.schemas import TEXT, TOTAL_TYPE, nullable_struct
from quayside.sinks.csv_files import BYTE_ORDER_MARK, read_csv, write_csv_file
from quayside.sinks.tables import write_concurrently
from quayside.sources.tables import create_local_table, read_table

# Display headers for the two measures, and the placeholder rank for a supplier with no shipments.
MEASURE_HEADERS = {"value": "Value (TUSD)", "weight": "Weight (t)"}
NO_RANK = "N/A"

SUMMARY_HEADERS = (
    "Year",
    "Period",
    "Import_Value_TUSD",
    "Import_NetWeight_t",
    "HS_Codes",
    "Import_Value_USD_M",
)

CELL_SCHEMA = nullable_struct(
    file_name=TEXT,
    record_idx=LongType(),
    column_idx=IntegerType(),
    header_text=TEXT,
    cell_text=TEXT,
    cell_number=TOTAL_TYPE,
)


class Report(NamedTuple):
    """A report's rows, sort columns and output column headers."""

    rows: DataFrame
    order_by: Sequence[str]
    headers: Sequence[str]


def _build_country_year_report(yearly: DataFrame) -> Report:
    years = collect_periods(yearly, "trade_year")
    pivoted = annual_partners.pivot_partner_year(yearly, years).filter(
        F.col("measure") == "value"
    )
    return Report(pivoted.drop("measure"), ["country"], ["Country", *map(str, years)])


def _build_ranking_report(ranking: DataFrame, measure: str, watched: str) -> Report:
    measure_header = MEASURE_HEADERS[measure]
    top_headers = [
        f"#{rank} {name}" for rank in (1, 2, 3) for name in ("Country", measure_header)
    ]
    rows = ranking.filter(F.col("measure") == measure).drop("measure")
    return Report(
        rows,
        ["trade_year"],
        ["Year", *top_headers, f"{watched} Rank", f"{watched} {measure_header}"],
    )


def _build_price_report(yearly: DataFrame) -> Report:
    prices = storage.checkpointed(annual_partners.unit_values(yearly))
    overall_column = "overall_usd_per_ton"
    years = collect_periods(prices, "trade_year")
    pivoted = pivot_years(prices, ["country", overall_column], "usd_per_ton", years)
    rows = pivoted.select("country", *map(str, years), overall_column)
    return Report(
        rows, [overall_column, "country"], ["Country", *map(str, years), "Overall"]
    )


def _build_comparison_report(
    annual: DataFrame,
    monthly: DataFrame,
    keyword: str,
    heading: str,
    countries: Sequence[str],
) -> Report:
    flows = {
        f"flow{index}": country
        for index, country in enumerate(dict.fromkeys(countries))
    }
    flow_labels = ["Import", *(f"Export to {country}" for country in flows.values())]
    headers = [
        f"{label} {measure}"
        for label in flow_labels
        for measure in MEASURE_HEADERS.values()
    ]
    rows = mirror.mirror_comparison(annual, monthly, keyword, heading, flows)
    return Report(rows, ["trade_year"], ["Year", *headers])


def _publish(report: Report, path: str) -> bool:
    """Write a report as CSV and return whether it has rows.

    An empty report creates no new file, but truncates an existing one to the header row.
    """
    rows = storage.checkpointed(report.rows)
    if "watched_rank" in rows.columns:
        rank = F.col("watched_rank").cast("string")
        rows = rows.withColumn("watched_rank", F.coalesce(rank, F.lit(NO_RANK)))
    has_rows = not rows.isEmpty()
    if has_rows or storage.exists(rows.sparkSession, path):
        write_csv_file(rows, path, report.order_by, report.headers)
    return has_rows


def run_report_files(
    spark: SparkSession,
    annual_folder: str,
    fact_folder: str,
    output: str,
    heading: str = HEADING,
    watched: str = WATCHED_PARTNER,
    keyword: str = WATCHED_KEYWORD,
    direct: str = IMPORTER_NAME,
    via: Sequence[str] = THIRD_COUNTRIES,
) -> dict[str, Report]:
    """Publish each report on the stored fact tables as a single spreadsheet-compatible CSV file.

    The files in ``output`` are ``by_country_year``, ``ranking_value``, ``ranking_weight``,
    ``summary``, ``usd_per_ton`` and ``comparison``. Each has one row per supplier, year or period,
    and atomically replaces any existing file. Returns the non-empty reports, keyed by file name.
    """
    annual = read_table(spark, annual_folder, "annual_trade")
    monthly = load_fact(spark, fact_folder)
    yearly = storage.checkpointed(annual_partners.sum_by_partner_year(annual, heading))
    ranking = storage.checkpointed(annual_partners.ranking_table(yearly, watched))
    supplier_rows = annual.filter(in_heading(heading) & matches_partner(keyword))
    period_keys = ("trade_year", "period_label")
    reports = {
        "by_country_year.csv": _build_country_year_report(yearly),
        "ranking_value.csv": _build_ranking_report(ranking, "value", watched),
        "ranking_weight.csv": _build_ranking_report(ranking, "weight", watched),
        "summary.csv": Report(
            sum_with_code_list(supplier_rows, *period_keys),
            period_keys,
            SUMMARY_HEADERS,
        ),
        "usd_per_ton.csv": _build_price_report(yearly),
        "comparison.csv": _build_comparison_report(
            annual, monthly, keyword, heading, [direct, *via]
        ),
    }
    writes = [
        partial(_publish, report, f"{output}/{name}")
        for name, report in reports.items()
    ]
    return dict(compress(reports.items(), write_concurrently(spark, writes)))


def _cells(report: Report, output: str, file_name: str) -> DataFrame:
    """Read a published report and return one row per data cell.

    A multiline CSV file is read by a single task, so record order is preserved.
    """
    fields = report.rows.schema.fields
    string_schema = nullable_struct(**{field.name: TEXT for field in fields})
    records = read_csv(
        report.rows.sparkSession, f"{output}/{file_name}", string_schema, header=False
    )
    headers = F.lit(
        [header.removeprefix(BYTE_ORDER_MARK) for header in records.first()]
    )
    is_numeric = F.lit([isinstance(field.dataType, NumericType) for field in fields])
    column_idx = F.col("column_idx")
    cell = F.col("cell")
    numeric_value = F.when(is_numeric[column_idx], cell.try_cast(TOTAL_TYPE))
    return (
        records.select(
            F.array("*").alias("cells"), F.monotonically_increasing_id().alias("line")
        )
        .filter(F.col("line") > 0)
        .select("line", F.posexplode("cells").alias("column_idx", "cell"))
        .withColumns(
            {"text": F.when(numeric_value.isNull(), cell), "number": numeric_value}
        )
        .select(
            F.lit(file_name),
            F.col("line") - 1,
            column_idx,
            headers[column_idx],
            "text",
            "number",
        )
    )


def read_published_cells(
    spark: SparkSession, output: str, reports: Mapping[str, Report]
) -> DataFrame:
    """Read every data cell of the published ``reports``, parsed as either text or a number."""
    cell_dfs = (_cells(report, output, name) for name, report in reports.items())
    return reduce(DataFrame.union, cell_dfs, create_local_table(spark, [], CELL_SCHEMA))
