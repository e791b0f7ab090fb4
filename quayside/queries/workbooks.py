"""Ingestion and cleaning of the annual workbooks, as individual steps and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.annual_load import opened_workbooks, run_annual_load
from quayside.jobs.annual_report import run_annual_report
from quayside.jobs.outcome import write_audit
from quayside.jobs.watched_report import run_watched_report
from quayside.operators import fill_down as blocks
from quayside.plans import annual_fact
from quayside.sources.tables import read_table, table_path
from quayside.sources.workbooks import sheet_rows, read_workbook_contents
from quayside.storage import new_workspace


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each readable workbook's first sheet as strings."""
    return sheet_rows(
        read_workbook_contents(read_table(spark, data_dir, "workbook_files"))
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit of each workbook's load status and matched row count."""
    with opened_workbooks(read_table(spark, data_dir, "workbook_files")) as (
        contents_df,
        matched_df,
    ):
        audit_df = annual_fact.workbook_audit(contents_df, matched_df)
        return write_audit(audit_df, new_workspace(spark, "workbook-audit"))


def fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each block's supplier, along with the index of the row it came from."""
    filled_df = blocks.fill_down(
        read_table(spark, data_dir, "sheet_rows"), "country_raw"
    )
    return filled_df.select(
        "source_file", "row_idx", "country_raw", "block_row_idx", "hs_code"
    )


def clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how each load's numeric parser reads every value and weight cell."""
    return annual_fact.compare_amount_parsers(read_table(spark, data_dir, "sheet_rows"))


def translate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names and descriptions in the workbooks, showing which have no translation."""
    return annual_fact.translation_coverage(
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "name_translations"),
    )


def partner_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched partner's translated rows for the HS heading, including zero amounts."""
    matched_df = annual_fact.select_heading_rows(
        read_table(spark, data_dir, "sheet_rows")
    )
    return annual_fact.partner_detail(
        matched_df, read_table(spark, data_dir, "name_translations")
    )


def build_annual_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annual load on the stored workbooks and return the resulting fact table."""
    input_path = table_path(data_dir, "workbook_files")
    output_dir = new_workspace(spark, "annual-load")
    return run_annual_load(spark, input_path, data_dir, output_dir).table


def annual_partner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report on all suppliers and return each supplier's yearly metrics and ranks."""
    input_path = table_path(data_dir, "workbook_files")
    output_dir = new_workspace(spark, "annual-report")
    return run_annual_report(spark, input_path, data_dir, output_dir).table


def watched_partner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the watched partner report and return its yearly summary."""
    input_path = table_path(data_dir, "workbook_files")
    output_dir = new_workspace(spark, "watched-report")
    return run_watched_report(spark, input_path, data_dir, output_dir).table
