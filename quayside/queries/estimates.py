"""Queries that fit models to the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.models import (
    forecast,
    net_weight,
    price_levels,
    product_codes,
    rerouting,
    sourcing_clusters,
    transit,
)
from quayside.plans.monthly_fact import with_product
from quayside.queries.inputs import annual_trade, load_harmonized_records, monthly_trade
from quayside.sinks.tables import overwrite_table
from quayside.sources.tables import read_table
from quayside.storage import checkpointed, new_workspace


def forecast_product_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a six-month import forecast per product, and return a backtest on the last six months."""
    monthly_imports = checkpointed(
        forecast.monthly_imports(monthly_trade(spark, data_dir))
    )
    overwrite_table(
        forecast.forecast_ahead(monthly_imports), new_workspace(spark, "forecast")
    )
    return forecast.backtest(monthly_imports)


def impute_net_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing net weights, and predict weights for the last six months as a test set."""
    return net_weight.impute_net_weight(monthly_trade(spark, data_dir))


def cluster_sourcing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five groups with similar exposure to supply disruptions."""
    return sourcing_clusters.cluster_by_sourcing(monthly_trade(spark, data_dir))


def suggest_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product codes from descriptions for uncoded records and an out-of-time test set."""
    product_groups = read_table(spark, data_dir, "product_groups")
    return product_codes.suggest_codes(
        with_product(load_harmonized_records(spark, data_dir), product_groups)
    )


def partner_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's price level per tonne, controlling for product mix."""
    return price_levels.estimate_price_levels(annual_trade(spark, data_dir))


def annual_rerouting_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the mirror gap may be rerouted through each third country."""
    return rerouting.estimate_rerouting(
        annual_trade(spark, data_dir), monthly_trade(spark, data_dir)
    )


def _load_mirror_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("mirror_exports", "mirror_imports")
    ]


def transit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share each third country re-exports to the importer, per exporter and heading."""
    return transit.estimate_transit_shares(*_load_mirror_tables(spark, data_dir))


def rerouting_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the mirror gap transits each country, per exporter, heading and year."""
    return transit.estimate_yearly_rerouting(*_load_mirror_tables(spark, data_dir))
