"""Queries that ingest and clean the monthly extracts, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.current_figures import backfill
from quayside.jobs.monthly_load import run_monthly_load
from quayside.jobs.outcome import write_audit
from quayside.operators import headers, lookups
from quayside.plans import coverage, monthly_fact, revisions
from quayside.plans.monthly_fact import LINEAGE_COLUMNS
from quayside.queries.inputs import (
    load_harmonized_records,
    screened_files,
    load_validated_records,
)
from quayside.sinks.tables import overwrite_table
from quayside.sources import extracts
from quayside.sources.tables import read_table, table_path
from quayside.storage import new_workspace


def ingest_file_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input files of both load jobs, with the direction or period parsed from each name."""
    return coverage.file_inventory(
        read_table(spark, data_dir, "extract_files"),
        read_table(spark, data_dir, "workbook_files"),
    )


def ingest_mixed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded lines of every extract, with each file's detected encoding."""
    return extracts.read_decoded_lines(read_table(spark, data_dir, "extract_files"))


def ingest_preamble_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells below the header row of each well-formed extract."""
    return extracts.extract_cells(read_table(spark, data_dir, "extract_files"))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each extract's load status and accepted record count."""
    audit = monthly_fact.audit_files(screened_files(spark, data_dir))
    return write_audit(audit, new_workspace(spark, "extract-audit"))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tracked code, in declared order."""
    return lookups.product_catalog(read_table(spark, data_dir, "product_groups"))


def harmonize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's standard fields, those present in its file, and a header collision flag."""
    return load_harmonized_records(spark, data_dir).select(
        *LINEAGE_COLUMNS,
        *headers.FIELD_CODES,
        headers.present_fields().alias("present_fields"),
        headers.is_ambiguous().alias("is_ambiguous"),
    )


def resolve_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's trade month and the kind of column it was parsed from."""
    records = monthly_fact.with_period(load_harmonized_records(spark, data_dir))
    return records.select(*LINEAGE_COLUMNS, "period_source", "trade_date")


def resolve_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's direction (import or export) and the source it was derived from."""
    records = monthly_fact.with_direction(load_harmonized_records(spark, data_dir))
    return records.select(*LINEAGE_COLUMNS, "direction", "decided_by")


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized product code, with its category and names from the catalog."""
    product_groups = read_table(spark, data_dir, "product_groups")
    return monthly_fact.with_product(
        load_harmonized_records(spark, data_dir), product_groups
    ).select(
        *LINEAGE_COLUMNS,
        "tariff_code",
        "hs6",
        "is_tracked",
        "category",
        "tw_name",
        "en_name",
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted records conformed to the fact schema, with their lineage columns."""
    return monthly_fact.conform_records(load_validated_records(spark, data_dir))


def quarantine_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records with their raw cells, and return each one's rejection reason."""
    rejected = monthly_fact.filter_rejected(load_validated_records(spark, data_dir))
    quarantine = overwrite_table(rejected, new_workspace(spark, "quarantine"))
    return quarantine.select(*LINEAGE_COLUMNS, "reason", "code_raw")


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records revised between downloads, which appear more than once in the fact table."""
    return revisions.revision_report(
        revisions.to_versioned_records(load_validated_records(spark, data_dir))
    )


def upsert_revised_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records batch by batch into a table that holds the latest revision of each."""
    records = revisions.to_versioned_records(load_validated_records(spark, data_dir))
    return backfill(records, f"{new_workspace(spark, 'revisions')}/current_figures")


def build_monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load on the stored extracts and return the resulting fact table."""
    input_path = table_path(data_dir, "extract_files")
    output_dir = new_workspace(spark, "monthly-load")
    return run_monthly_load(spark, input_path, data_dir, output_dir).table
