"""Transform annual workbook rows into typed, translated fact rows for one HS heading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.defaults import HEADING, UNKNOWN, WATCHED_KEYWORD
from quayside.functions.measures import (
    all_partner_amount,
    monthly_amount,
    single_partner_amount,
)
from quayside.functions.periods import file_months, file_period_label, file_year
from quayside.functions.text import strip
from quayside.operators.aggregates import unpivot_columns
from quayside.operators.fill_down import fill_down
from quayside.operators.filters import in_heading, matches_partner, filter_traded
from quayside.operators.lookups import dictionary, translate
from quayside.schemas import ANNUAL_FACT_SCHEMA

DETAIL_COLUMNS = (
    "trade_year",
    "period_label",
    "country",
    "hs_code",
    "description",
    "value_kusd",
    "net_weight_mt",
)


def select_heading_rows(sheets: DataFrame, heading: str = HEADING) -> DataFrame:
    """Select rows under ``heading`` from files with a year in their name, forward-filling suppliers.

    The supplier name often appears on a row of another heading, so those rows must be kept for
    the forward fill. All other rows are dropped before the shuffle.
    """
    candidates = sheets.filter(in_heading(heading) | F.col("country_raw").isNotNull())
    dated_rows = candidates.filter(file_year("source_file").isNotNull())
    return fill_down(dated_rows, "country_raw").filter(in_heading(heading))


def to_untranslated_fact(
    heading_rows: DataFrame,
    parse_amount: Callable[[str], Column] = single_partner_amount,
) -> DataFrame:
    """Add the untranslated fact columns to the output of :func:`select_heading_rows`."""
    supplier = F.coalesce(strip("country_raw"), F.lit(UNKNOWN))
    return heading_rows.withColumns(
        {
            "trade_year": file_year("source_file"),
            "months_covered": file_months("source_file"),
            "period_label": file_period_label("source_file"),
            "country_raw": supplier,
            "country": supplier,
            "hs_code": strip("hs_code"),
            "value_kusd": parse_amount("value_raw"),
            "net_weight_mt": parse_amount("weight_raw"),
        }
    )


def _cast_and_translate(
    df: DataFrame, translations: DataFrame, parse_amount: Callable[[str], Column]
) -> DataFrame:
    typed = to_untranslated_fact(df, parse_amount)
    return translate(
        translate(typed, translations, "country"), translations, "description"
    )


def build_fact_rows(heading_rows: DataFrame, translations: DataFrame) -> DataFrame:
    """Build unaggregated fact rows from :func:`select_heading_rows`, dropping rows with no trade."""
    return filter_traded(
        _cast_and_translate(heading_rows, translations, all_partner_amount)
    ).select(ANNUAL_FACT_SCHEMA.names)


def partner_detail(
    heading_rows: DataFrame, translations: DataFrame, keyword: str = WATCHED_KEYWORD
) -> DataFrame:
    """Return one supplier's rows from the output of :func:`select_heading_rows`.

    Zero amounts are kept, and unparseable amounts become null.
    """
    typed = _cast_and_translate(
        heading_rows.filter(matches_partner(keyword)),
        translations,
        single_partner_amount,
    )
    return typed.select("source_file", "row_idx", *DETAIL_COLUMNS)


def workbook_audit(
    contents: DataFrame, heading_rows: DataFrame, keyword: str = WATCHED_KEYWORD
) -> DataFrame:
    """Report each workbook's load status and how many of its rows are in ``heading_rows``.

    ``mixed_coverage`` flags years whose workbooks cover different numbers of months, since the
    reports sum them together.
    """
    match_counts = heading_rows.groupBy("source_file").agg(
        F.count("*").alias("heading_rows"),
        F.count_if(matches_partner(keyword)).alias("watched_rows"),
    )
    year = file_year("source_file")
    status = (
        F.when(year.isNull(), "no_year")
        .when(~F.col("is_readable"), "unreadable")
        .when(F.col("heading_rows").isNull(), "no_heading_rows")
        .otherwise("ok")
    )
    file_stats = (
        contents.groupBy("source_file", "is_readable")
        .agg(F.count("row_idx").alias("data_rows"))
        .join(match_counts, "source_file", "left")
        .select(
            "source_file",
            year.alias("trade_year"),
            file_months("source_file").alias("months_covered"),
            status.alias("status"),
            F.when(year.isNotNull(), F.col("data_rows")).alias("data_rows"),
            "heading_rows",
            "watched_rows",
        )
        .fillna(0, ["data_rows", "heading_rows", "watched_rows"])
    )
    months = file_months("source_file")
    is_mixed = (F.min(months) != F.max(months)).alias("is_mixed")
    # Safe to broadcast: at most one row per four-digit year.
    year_coverage = F.broadcast(
        match_counts.groupBy(year.alias("trade_year")).agg(is_mixed)
    )
    has_mixed_coverage = (F.col("status") == "ok") & F.coalesce(
        "is_mixed", F.lit(False)
    )
    return file_stats.join(year_coverage, "trade_year", "left").select(
        *file_stats.columns, has_mixed_coverage.alias("mixed_coverage")
    )


def compare_amount_parsers(sheets: DataFrame) -> DataFrame:
    """Parse every value and weight cell with each of the three amount parsers."""
    cells = unpivot_columns({"value": "value_raw", "weight": "weight_raw"}).alias(
        "measure", "text"
    )
    return sheets.select("*", cells).select(
        "source_file",
        "row_idx",
        "measure",
        monthly_amount("text").alias("monthly_amount"),
        all_partner_amount("text").alias("all_partner_amount"),
        single_partner_amount("text").alias("single_partner_amount"),
    )


def translation_coverage(sheets: DataFrame, translations: DataFrame) -> DataFrame:
    """List each country name and description with its translation, if any, and occurrence count."""
    cells = unpivot_columns(
        {"country": strip("country_raw"), "description": strip("description")}
    )
    return (
        sheets.select(cells.alias("name_kind", "source_name"))
        .filter(F.col("source_name").isNotNull())
        .groupBy("name_kind", "source_name")
        .agg(F.count("*").alias("cell_count"))
        .join(dictionary(translations), ["name_kind", "source_name"], "left")
        .select(
            "name_kind",
            "source_name",
            F.coalesce("target_name", "source_name").alias("target_name"),
            F.col("target_name").isNotNull().alias("is_translated"),
            "cell_count",
        )
    )
