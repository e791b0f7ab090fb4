"""Queries for individual dashboard reports and the end-to-end dashboard jobs."""

from pyspark.sql import DataFrame, SparkSession

from quayside.defaults import EXPORT, IMPORT
from quayside.jobs.dashboard import (
    read_labelled_points,
    union_chart_points,
    run_dashboard,
)
from quayside.jobs.monthly_update import run_monthly_update
from quayside.plans import dependency, destinations, kpis, suppliers, trends
from quayside.queries.inputs import monthly_trade
from quayside.sinks.csv_files import read_csv, write_csv
from quayside.sources.tables import read_table, table_path
from quayside.storage import new_workspace


def _load_battery_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return destinations.battery_exports(monthly_trade(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked product's trailing twelve-month trade, focus share and risk band."""
    product_groups = read_table(spark, data_dir, "product_groups")
    return dependency.product_scorecard(monthly_trade(spark, data_dir), product_groups)


def scorecard_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scorecard as display strings, in catalog order."""
    formatted = dependency.scorecard_display(product_scorecard(spark, data_dir))
    path = f"{new_workspace(spark, 'scorecard')}/scorecard.csv"
    write_csv(formatted, path, ["ord"])
    return read_csv(spark, path, formatted.schema)


def import_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly imports per product category."""
    return trends.category_trend(monthly_trade(spark, data_dir), IMPORT)


def export_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly exports per product category."""
    return trends.category_trend(monthly_trade(spark, data_dir), EXPORT)


def top_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly imports for the top eight products by import value."""
    return trends.top_product_trend(monthly_trade(spark, data_dir))


def dependency_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus supplier's all-time share of each product's imports."""
    return dependency.dependency_by_product(monthly_trade(spark, data_dir))


def dependency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus supplier's monthly share of the top four imported products."""
    return dependency.dependency_trend(monthly_trade(spark, data_dir))


def product_partner_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly imports per tracked product from its top five suppliers and all others."""
    product_groups = read_table(spark, data_dir, "product_groups")
    return suppliers.product_partner_mix(monthly_trade(spark, data_dir), product_groups)


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top fifteen battery export destinations."""
    flags = read_table(spark, data_dir, "partner_flags")
    return destinations.top_destinations(_load_battery_exports(spark, data_dir), flags)


def top_destinations_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen destinations over the last twelve months of battery exports."""
    flags = read_table(spark, data_dir, "partner_flags")
    return destinations.recent_top_destinations(
        _load_battery_exports(spark, data_dir), flags
    )


def destination_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly battery exports to the top six destinations and all others."""
    return destinations.monthly_mix(_load_battery_exports(spark, data_dir))


def destination_mix_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly battery exports to the top six destinations and all others."""
    return destinations.annual_mix(_load_battery_exports(spark, data_dir))


def destination_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly battery exports to each of the top six destinations."""
    return destinations.destination_trend(_load_battery_exports(spark, data_dir))


def kpi_top_mover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the battery export destination that grew most between the last two quarters."""
    return kpis.top_mover(monthly_trade(spark, data_dir))


def kpi_top_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top battery export destination over the fact table's last twelve months."""
    return kpis.top_destination(monthly_trade(spark, data_dir))


def kpi_material_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month material imports and the focus supplier's share."""
    return kpis.material_imports(monthly_trade(spark, data_dir))


def kpi_finished_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month imports and exports of finished batteries."""
    return kpis.finished_goods(monthly_trade(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all headline KPIs and the date range as one row of display strings."""
    return kpis.headline_kpis(monthly_trade(spark, data_dir))


def build_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables from the fact table, and return every chart's data points."""
    output_dir = new_workspace(spark, "dashboard")
    return union_chart_points(run_dashboard(spark, data_dir, data_dir, output_dir))


def dashboard_display_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard, and return the partner charts' data points with country flag labels."""
    output_dir = new_workspace(spark, "dashboard")
    run_dashboard(spark, data_dir, data_dir, output_dir)
    return read_labelled_points(spark, output_dir)


def monthly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table and dashboard from the stored extracts, and return the new scorecard."""
    input_path = table_path(data_dir, "extract_files")
    output_dir = new_workspace(spark, "monthly-update")
    return run_monthly_update(spark, input_path, data_dir, output_dir).table
