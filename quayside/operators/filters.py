"""Row filters, written as simple predicates that Spark can push down to the Parquet scan."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.defaults import IMPORT

# Metadata key for the latest year. Set on ``trade_year`` only if it always matches ``trade_date``.
MAX_PARTITION_YEAR_KEY = "filed_until"

# Widening lookback periods used to find the latest month in a subset of a year-partitioned fact.
LOOKBACK_YEARS = (1, 2, 4)

# Latest month per direction, keyed by DataFrame instance. Unlike column metadata, this does not
# propagate to filtered DataFrames, whose data may end earlier.
_last_months: WeakKeyDictionary[DataFrame, Mapping[str | None, date]] = (
    WeakKeyDictionary()
)

# Readers that return each product's traded months without a fact scan, also keyed by instance.
TRADED_MONTH_KEYS = ("trade_date", "direction", "hs6")
_traded_months: WeakKeyDictionary[DataFrame, Callable[[], DataFrame]] = (
    WeakKeyDictionary()
)


def register_last_months(
    fact: DataFrame, by_direction: Mapping[str | None, date]
) -> DataFrame:
    """Register the latest month per direction of ``fact`` to avoid scanning for it."""
    _last_months[fact] = by_direction
    return fact


def register_traded_months(
    fact: DataFrame, reader: Callable[[], DataFrame]
) -> DataFrame:
    """Register ``reader`` as the source of :func:`traded_months` for ``fact``."""
    _traded_months[fact] = reader
    return fact


def traded_months(fact: DataFrame) -> DataFrame:
    """Return the (month, direction, code) combinations in ``fact``, possibly with duplicates.

    A stored fact keeps these in a small table, so full-history queries read no fact files.
    """
    return _traded_months.get(fact, lambda: fact)().select(*TRADED_MONTH_KEYS)


def filter_imports(fact: DataFrame) -> DataFrame:
    return slice_flow(fact, IMPORT)


def slice_flow(
    fact: DataFrame,
    direction: str,
    codes: Sequence[str] | None = None,
    without: Sequence[str] = (),
) -> DataFrame:
    """Filter the monthly fact by direction and optional ``codes``, excluding those in ``without``."""
    df = fact.filter(F.col("direction") == direction)
    if codes is None and direction in _last_months.get(fact, ()):
        register_last_months(df, {direction: _last_months[fact][direction]})
    if codes is not None:
        df = df.filter(F.col("hs6").isin(*codes))
    return df.filter(~F.col("hs6").isin(*without)) if without else df


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of ``keys``.

    Spark infers this filter for a join, but often on one side only. Applying it before an
    aggregation that both sides read lets them reuse a single scan and shuffle.
    """
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def drop_null_partners(df: DataFrame) -> DataFrame:
    return drop_null_keys(df, "country")


def in_heading(heading: str) -> Column:
    """Return whether an annual row's HS code starts with ``heading``."""
    return F.col("hs_code").startswith(heading)


def matches_partner(keyword: str) -> Column:
    """Return whether an annual row's untranslated supplier contains ``keyword`` (case-sensitive)."""
    return F.col("country_raw").contains(keyword)


def filter_traded(df: DataFrame) -> DataFrame:
    """Keep rows with a positive value or a positive weight."""
    return df.filter((F.col("value_kusd") > 0) | (F.col("net_weight_mt") > 0))


def has_price() -> Column:
    """Return whether a row has a price per tonne, i.e. both value and weight are positive."""
    return (F.col("value_kusd") > 0) & (F.col("net_weight_mt") > 0)


def filter_priced(df: DataFrame) -> DataFrame:
    return df.filter(has_price())


def mark_partitioned_by_year(fact: DataFrame, last_year: int) -> DataFrame:
    """Mark ``trade_year`` as the year of ``trade_date`` so date filters can prune partitions."""
    return fact.withMetadata("trade_year", {MAX_PARTITION_YEAR_KEY: last_year})


def _max_partition_year(fact: DataFrame) -> int | None:
    has_year = "trade_year" in fact.columns
    return (
        fact.schema["trade_year"].metadata.get(MAX_PARTITION_YEAR_KEY)
        if has_year
        else None
    )


def _prune_year_partitions(fact: DataFrame, year_filter: Column) -> DataFrame:
    """Apply ``year_filter`` only if ``fact`` was marked by :func:`mark_partitioned_by_year`."""
    return fact.filter(year_filter) if _max_partition_year(fact) else fact


def window_start(anchor: DataFrame, months: int) -> Column:
    """Return the first month of a ``months``-month window ending at ``anchor``'s latest month.

    A stored fact has its latest month registered, overall and per direction. Other subsets of it
    are searched backwards from its latest year. Any other input uses a scalar subquery, which Spark
    evaluates once, before the dependent scans, so they can use the result to skip row groups.
    """
    if last_months := _last_months.get(anchor):
        return F.add_months(F.lit(max(last_months.values())), 1 - months)
    if last_year := _max_partition_year(anchor):
        for years in LOOKBACK_YEARS:
            recent = anchor.filter(F.col("trade_year") > last_year - years)
            if max_date := recent.agg(F.max("trade_date")).first()[0]:
                return F.add_months(F.lit(max_date), 1 - months)
    return anchor.agg(F.add_months(F.max("trade_date"), 1 - months)).scalar()


def latest_month(anchor: DataFrame) -> Column:
    return window_start(anchor, 1)


def since_month(fact: DataFrame, start: Column) -> DataFrame:
    """Keep rows in or after the month ``start``."""
    pruned = _prune_year_partitions(fact, F.col("trade_year") >= F.year(start))
    return pruned.filter(F.col("trade_date") >= start)


def trailing_months(
    fact: DataFrame, months: int, anchor: DataFrame | None = None
) -> DataFrame:
    """Keep the last ``months`` months, counted back from the end of ``anchor`` (default ``fact``).

    There is no upper bound: rows after the anchor's latest month are kept.
    """
    return since_month(fact, window_start(fact if anchor is None else anchor, months))


def between_months(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Keep rows between the months ``start`` and ``end``, inclusive."""
    pruned = _prune_year_partitions(
        fact, F.col("trade_year").between(start.year, end.year)
    )
    return pruned.filter(F.col("trade_date").between(start, end))
