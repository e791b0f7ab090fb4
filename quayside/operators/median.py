"""Exact medians for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import broadcast_if_small
from quayside.operators.ordering import MAX_SINGLE_TASK_SORT_ROWS
from quayside.storage import checkpointed

# Buckets per natural-log unit for each refinement pass. Prices derived from decimal(20,3) amounts
# span fewer than 100 such units, so each pass has at most 2**17 buckets per group, and a bucket in
# the final pass holds at most that many distinct doubles.
HISTOGRAM_RESOLUTIONS = (2**4, 2**20, 2**36)


def _find_median_buckets(
    histogram: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Keep the one or two buckets that hold each group's middle values, ordered by ``bucket_col``.

    ``size`` is the group's total row count, and ``below`` counts the rows excluded as too small.
    """
    window = Window.partitionBy(*keys).orderBy(bucket_col)
    below = F.col("below")
    count = F.col("count")
    size = F.col("size")
    preceding_count = F.min(below).over(window) + F.sum(count).over(window) - count
    return histogram.withColumn("below", preceding_count).filter(
        size.between(below * 2, (below + count) * 2)
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_sort_rows: int = MAX_SINGLE_TASK_SORT_ROWS,
) -> DataFrame:
    """Compute the exact ``median`` of the positive doubles in ``value_col``, grouped by ``keys``.

    Spark's built-in exact percentile holds an entire group in one task's memory. This instead
    builds a histogram, keeps the median buckets and refines them at higher resolutions until few
    enough rows remain to sort. Only counts are shuffled.
    """
    candidates = df.select(*keys, value_col)
    search_cols = [*keys, "size", "below"]
    for resolution in HISTOGRAM_RESOLUTIONS:
        bucket = F.floor(F.log(value_col) * resolution).alias("bucket")
        if resolution == HISTOGRAM_RESOLUTIONS[0]:
            initial_state = {
                "size": F.sum("count").over(Window.partitionBy(*keys)),
                "below": F.lit(0),
            }
            histogram = (
                candidates.groupBy(*keys, bucket).count().withColumns(initial_state)
            )
        else:
            candidates = checkpointed(candidates)
            histogram = candidates.groupBy(*search_cols, bucket).count()
        median_buckets = checkpointed(_find_median_buckets(histogram, keys, "bucket"))
        candidates = (
            candidates.select(*keys, bucket, value_col)
            .join(broadcast_if_small(median_buckets), [*keys, "bucket"])
            .select(*search_cols, value_col)
        )
        if median_buckets.filter(F.col("count") > max_sort_rows).isEmpty():
            break
    middle_values = _find_median_buckets(
        candidates.groupBy(*search_cols, value_col).count(), keys, value_col
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
