"""Price-per-tonne quantiles and outliers in the monthly fact, by direction, product and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import usd_per_ton
from quayside.operators.filters import filter_priced
from quayside.operators.joins import materialize_for_join
from quayside.operators.median import exact_median

PEER_GROUP_KEYS = ("direction", "hs6", "trade_year")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _with_unit_price(fact: DataFrame) -> DataFrame:
    return filter_priced(fact).withColumn("usd_per_ton", usd_per_ton())


def price_quantiles(fact: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p10, p50 and p90 prices with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx("usd_per_ton", list(QUANTILES.values()), accuracy)
    return (
        _with_unit_price(fact)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def detect_price_outliers(fact: DataFrame, factor: float = 10) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below the exact peer group median."""
    priced = _with_unit_price(fact)
    price = F.col("usd_per_ton")
    median = F.col("median")
    return (
        priced.join(
            materialize_for_join(exact_median(priced, PEER_GROUP_KEYS, "usd_per_ton")),
            list(PEER_GROUP_KEYS),
        )
        .filter((price > median * factor) | (price < median / factor))
        .select(
            "trade_date",
            "direction",
            "hs6",
            "country",
            "value_kusd",
            "net_weight_mt",
            price,
            median.alias("median_usd_per_ton"),
        )
    )
