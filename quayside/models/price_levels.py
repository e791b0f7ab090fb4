"""Supplier price levels, relative to other suppliers of the same goods in the same year.

A supplier's log price in a market (a heading in a year) is modelled as the sum of a market effect
and a supplier effect. These two-way fixed effects are fitted by alternating least squares.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.codes import hs_heading
from quayside.operators.aggregates import VALUE, WEIGHT, sum_by
from quayside.operators.filters import filter_priced
from quayside.operators.joins import fits_broadcast, join_summary
from quayside.storage import cached, checkpointed

NUM_ITERATIONS = 20
CHECKPOINT_INTERVAL = 4


def _cells(annual: DataFrame) -> DataFrame:
    """Compute ``log_price`` for each cell (a supplier in a market)."""
    market = F.concat_ws("/", "trade_year", hs_heading("hs_code")).alias("market")
    sums = sum_by(filter_priced(annual), market, "country", measures=(VALUE, WEIGHT))
    return sums.select(
        "market", "country", (F.log(VALUE) - F.log(WEIGHT)).alias("log_price")
    )


def _fit_supplier_effects(cells: DataFrame, sweeps: int) -> DataFrame:
    """Fit each supplier's ``effect`` in ``sweeps`` iterations, starting from an effect of 0."""
    log_price = F.col("log_price")
    supplier_effect = F.avg(log_price - F.col("market_effect"))
    row_supplier_effect = supplier_effect.over(Window.partitionBy("country"))
    market_effect = F.avg(log_price - F.col("effect")).alias("market_effect")

    markets = checkpointed(
        cells.groupBy("market").agg(F.avg(log_price).alias("market_effect"))
    )
    can_broadcast = fits_broadcast(markets)

    def join_market_effects(effects: DataFrame) -> DataFrame:
        if can_broadcast:
            return cells.join(F.broadcast(effects), "market")
        return join_summary(cells, effects, ["market"])

    for iteration in range(2, sweeps + 1):
        cell_effects = join_market_effects(markets).withColumn(
            "effect", row_supplier_effect
        )
        markets = cell_effects.groupBy("market").agg(market_effect)
        if iteration % CHECKPOINT_INTERVAL == 0:
            markets = checkpointed(markets)
    return checkpointed(
        join_market_effects(markets)
        .groupBy("country")
        .agg(F.count("*").alias("cell_count"), supplier_effect.alias("effect"))
    )


def estimate_price_levels(annual: DataFrame, sweeps: int = NUM_ITERATIONS) -> DataFrame:
    """Return each supplier's cell count and ``price_index``, scaled to a geometric mean of 1.

    Cells are partitioned once by supplier, which has at most one per market, and market effects are
    joined to them. An iteration shuffles only partial means, however many suppliers a market has.
    """
    cells = checkpointed(_cells(annual))
    by_supplier = cells.repartition(max(cells.rdd.getNumPartitions(), 1), "country")
    with cached(by_supplier.sortWithinPartitions("country")) as partitioned_cells:
        suppliers = _fit_supplier_effects(partitioned_cells, sweeps)
    price_index = F.exp(F.col("effect") - suppliers.agg(F.avg("effect")).scalar())
    return suppliers.select("country", "cell_count", price_index.alias("price_index"))
