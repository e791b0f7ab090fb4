"""Streaming jobs, each run over a stored table until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from quayside.fact_store import load_fact
from quayside.schemas import TABLE_SCHEMAS
from quayside.sources.tables import read_table, table_path
from quayside.storage import new_workspace
from quayside.streaming import extracts, monitor, totals
from quayside.streaming.runner import stream_table


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each extract exactly once and return all accepted records."""
    files_stream = _read_stream(spark, data_dir, "extract_files")
    return extracts.ingest_extracts(
        files_stream, data_dir, new_workspace(spark, "ingest")
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge extracts into the stored history, refresh the dashboard, and return the fact table."""
    files_stream = _read_stream(spark, data_dir, "extract_files")
    history_df = load_fact(spark, data_dir)
    return extracts.refresh_fact(
        files_stream, history_df, data_dir, new_workspace(spark, "refresh")
    )


def stream_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly totals per direction and category as fact rows arrive."""
    fact_stream = _read_stream(spark, data_dir, "monthly_trade")
    return totals.follow_category_totals(
        fact_stream, new_workspace(spark, "category-totals")
    )


def stream_product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the product scorecard as fact rows arrive."""
    fact_stream = _read_stream(spark, data_dir, "monthly_trade")
    product_groups_df = read_table(spark, data_dir, "product_groups")
    return totals.follow_scorecard(
        fact_stream, product_groups_df, new_workspace(spark, "scorecard")
    )


def stream_annual_supersede(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain annual totals, where a release covering more months supersedes a shorter one."""
    annual_stream = _read_stream(spark, data_dir, "annual_trade")
    return totals.follow_annual_totals(
        annual_stream, new_workspace(spark, "annual-totals")
    )


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records, missing dates and backfills per arrival date."""
    records_stream = _read_stream(spark, data_dir, "extract_rows")
    aliases_df = read_table(spark, data_dir, "header_aliases")
    return monitor.follow_arrivals(
        records_stream, aliases_df, new_workspace(spark, "arrivals")
    )
