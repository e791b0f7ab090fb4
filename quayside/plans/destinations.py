"""Export destination reports. Each takes pre-filtered rows, such as :func:`battery_exports`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import BATTERY_CODES, EXPORT, MONTHLY_OTHERS
from quayside.functions.measures import to_billions, to_dollars, to_millions
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import slice_flow, trailing_months
from quayside.operators.lookups import with_partner_labels
from quayside.operators.ranking import partner_mix, top_k


def battery_exports(fact: DataFrame, codes: Sequence[str] = BATTERY_CODES) -> DataFrame:
    return slice_flow(fact, EXPORT, codes)


def top_destinations(
    exports: DataFrame, flags: DataFrame, count: int = 15
) -> DataFrame:
    """Return the top ``count`` destinations by export value, with display labels."""
    top_countries = top_k(sum_by(exports, "country"), "country", count)
    return with_partner_labels(top_countries, flags).select(
        "country",
        "country_display",
        F.col("rank").alias("display_order"),
        VALUE,
        to_billions(VALUE).alias("value_usd_bn"),
    )


def recent_top_destinations(
    exports: DataFrame, flags: DataFrame, count: int = 15, months: int = 12
) -> DataFrame:
    """Return the top destinations, ranked over only the last ``months`` months of ``exports``."""
    return top_destinations(trailing_months(exports, months), flags, count)


def _destination_mix(
    exports: DataFrame, period_column: str, count: int, others: str
) -> DataFrame:
    return partner_mix(exports, period_column, count, others).withColumn(
        "value_usd", to_dollars(VALUE)
    )


def monthly_mix(
    exports: DataFrame, count: int = 6, others: str = MONTHLY_OTHERS
) -> DataFrame:
    """Sum monthly exports for the all-time top ``count`` destinations and the ``others`` bucket."""
    mix = _destination_mix(exports, "trade_date", count, others)
    return mix.withColumn("value_usd_m", to_millions(VALUE)).drop(VALUE)


def annual_mix(
    exports: DataFrame, count: int = 6, others: str = MONTHLY_OTHERS
) -> DataFrame:
    """Sum yearly exports for the all-time top ``count`` destinations and the ``others`` bucket."""
    return _destination_mix(exports, "trade_year", count, others).drop(VALUE)


def destination_trend(
    exports: DataFrame, count: int = 6, others: str = MONTHLY_OTHERS
) -> DataFrame:
    """Sum monthly exports for each of the all-time top ``count`` destinations."""
    return (
        _destination_mix(exports, "trade_date", count, others)
        .filter(F.col("partner") != others)
        .drop(VALUE)
    )
