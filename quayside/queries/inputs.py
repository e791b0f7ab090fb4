"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from quayside.fact_store import load_fact
from quayside.plans import annual_partners, monthly_fact
from quayside.sources.tables import read_table
from quayside.storage import checkpointed


def monthly_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_fact(spark, data_dir)


def annual_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annual_trade")


def load_partner_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default heading's yearly supplier totals, checkpointed because reports reuse them."""
    return checkpointed(
        annual_partners.sum_by_partner_year(annual_trade(spark, data_dir))
    )


def load_harmonized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored extract records with their standard fields, as input to each cleaning step."""
    extract_rows = read_table(spark, data_dir, "extract_rows")
    return monthly_fact.harmonize_rows(
        extract_rows, read_table(spark, data_dir, "header_aliases")
    )


def load_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored extract records, typed and marked as accepted or rejected."""
    product_groups = read_table(spark, data_dir, "product_groups")
    return monthly_fact.validate_records(
        load_harmonized_records(spark, data_dir), product_groups
    )


def screened_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw extract files into typed records, each marked as accepted or rejected."""
    return monthly_fact.validate_files(
        read_table(spark, data_dir, "extract_files"),
        read_table(spark, data_dir, "header_aliases"),
        read_table(spark, data_dir, "product_groups"),
    )
