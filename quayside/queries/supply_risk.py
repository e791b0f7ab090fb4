"""Supply risk queries on the monthly fact table: trends, concentration, alternatives and prices."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    dependency,
    level_shifts,
    prices,
    seasonality,
    suppliers,
    supply_stress,
    trends,
)
from quayside.queries.inputs import monthly_trade


def align_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last three months with the previous three, per direction, product and partner."""
    return trends.lane_movements(monthly_trade(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and year-to-date trade with the prior year, per product and partner."""
    return trends.year_over_year(monthly_trade(spark, data_dir))


def trade_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the timing and strength of level shifts in trade, per product and partner."""
    return level_shifts.detect_level_shifts(monthly_trade(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's monthly imports and exports into trend and seasonal components."""
    return seasonality.seasonal_adjustment(monthly_trade(spark, data_dir))


def trade_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly imports, exports and balance per product, with category and year subtotals."""
    return trends.trade_balance(monthly_trade(spark, data_dir))


def approx_heavy_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter lanes (direction, product, partner) with at least 0.2% of total trade."""
    return trends.heavy_hitter_lanes(monthly_trade(spark, data_dir))


def rolling_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 12-month focus share and risk band per product and month."""
    return dependency.rolling_dependency(monthly_trade(spark, data_dir))


def alternative_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 alternative suppliers for each medium- or high-risk product."""
    return dependency.alternative_suppliers(monthly_trade(spark, data_dir))


def supplier_loss_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's shortfall if one supplier is lost and the rest supply at capacity."""
    return supply_stress.supplier_loss_stress(monthly_trade(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top supplier and supplier concentration per product and year."""
    return suppliers.supplier_concentration(monthly_trade(spark, data_dir))


def supplier_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's retained, gained and lost suppliers, year over year."""
    return suppliers.supplier_turnover(monthly_trade(spark, data_dir))


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price-per-tonne quantiles by product, direction and year."""
    return prices.price_quantiles(monthly_trade(spark, data_dir))


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect prices per tonne that are 10x off the typical price, e.g. from weights given in kg."""
    return prices.detect_price_outliers(monthly_trade(spark, data_dir))
