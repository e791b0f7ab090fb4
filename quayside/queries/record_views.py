"""Profiling views of raw values and how they are parsed, for checking new layouts and formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import codes, periods
from quayside.plans import monthly_fact
from quayside.queries.inputs import (
    load_harmonized_records,
    screened_files,
    load_validated_records,
)
from quayside.sources.tables import read_table


def _count_records_by(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count("*").alias("record_count"))


def _load_by_period_source(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    records_df = monthly_fact.with_period(load_harmonized_records(spark, data_dir))
    return records_df.filter(F.col("period_source") == source)


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw product code with its record count and normalized codes."""
    raw_codes_df = load_harmonized_records(spark, data_dir).select(
        F.col("hs6").alias("code_raw")
    )
    return (
        _count_records_by(raw_codes_df, "code_raw")
        .withColumn("tariff_code", codes.normalize_tariff_code("code_raw"))
        .withColumn("hs6", codes.hs_subheading("tariff_code"))
    )


def normalize_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its parsed month and record count."""
    return _count_records_by(
        _load_by_period_source(spark, data_dir, "date_raw"), "date_raw", "trade_date"
    )


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year/month pair read from separate columns, with its date if valid."""
    return _count_records_by(
        _load_by_period_source(spark, data_dir, "year_month"),
        "year",
        "month",
        "trade_date",
    )


def flag_focus_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct partner name and whether it matches the focus supplier."""
    partner_counts_df = _count_records_by(
        load_harmonized_records(spark, data_dir), "country"
    )
    return partner_counts_df.withColumn("is_focus", monthly_fact.is_focus())


def file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook in ``sheet_rows`` with the year and period parsed from its file name."""
    return _count_records_by(
        read_table(spark, data_dir, "sheet_rows"), "source_file"
    ).withColumns(
        {
            "trade_year": periods.file_year("source_file"),
            "months_covered": periods.file_months("source_file"),
            "period_label": periods.file_period_label("source_file"),
        }
    )


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the accepted records of all layouts from both file-based and row-based extracts."""
    file_records_df = monthly_fact.conform_records(screened_files(spark, data_dir))
    return file_records_df.unionByName(
        monthly_fact.conform_records(load_validated_records(spark, data_dir))
    )
