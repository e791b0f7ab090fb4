"""Joins between a large, possibly skewed table and DataFrames derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.storage import checkpointed

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether the estimated hash table size of ``df`` is at most ``limit`` bytes."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a checkpointed ``df`` if it fits within ``limit`` bytes.

    Spark estimates an aggregate of a large table to be large, and has already shuffled the other
    side of the join by the time runtime statistics are available. Measuring first avoids that
    shuffle. A larger ``df`` falls back to a regular join, with skewed partitions split.
    """
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it is small enough."""
    return broadcast_if_small(checkpointed(df))


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` grouped by ``keys``, using null-safe equality.

    Joining directly on the keys would reuse the partitioning of the summary's aggregation, but
    Spark only splits skewed partitions when it shuffles both sides of the join. Wrapping the join
    keys in a struct forces that shuffle.
    """
    join_key = F.struct(*keys).alias("key")
    return (
        rows.select("*", join_key)
        .join(summary.select("*", join_key).drop(*keys), "key", how)
        .drop("key")
    )


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match on ``keys`` in ``existing``, using null-safe equality.

    A plain anti-join would shuffle all of ``existing``. A semi-join first reduces it to the
    matching rows, which for a small batch happens during the scan.
    """
    matched_keys = join_summary(
        existing.select(*keys), materialize_for_join(rows.select(*keys)), keys, "semi"
    )
    return join_summary(rows, materialize_for_join(matched_keys), keys, "anti")
