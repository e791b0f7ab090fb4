"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import join_summary, materialize_for_join
from quayside.storage import checkpointed

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20


def use_small_batches(df: DataFrame) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    The default batch is 10,000 texts, and both the JVM and the Python worker hold off-heap copies.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(
    df: DataFrame, key: str, limit: int, row_count: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, taking the lowest ``key`` hashes.

    A pre-filter reduces the input to about twice the limit, so the data sent to the final task does
    not grow with the number of tasks. Sizing that filter triggers a count unless ``row_count`` is
    provided.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= limit:
        return df
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / 2**53
    return (
        df.filter(uniform_hash < (2 * limit + 64) / row_count)
        .orderBy(uniform_hash)
        .limit(limit)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows of the same group.

    Groups may be of any size. Each is range-partitioned by ``order_cols``, the partitions are
    summed in parallel, and only the partition totals are combined in a single task.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    partitioned = checkpointed(partitioned.withColumn("range", F.spark_partition_id()))
    totals = partitioned.groupBy(*group_cols, "range").agg(
        F.sum(value_col).alias("total")
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    offsets = totals.select(
        *group_cols, "range", (cumulative_total - F.col("total")).alias("offset")
    )

    range_window = Window.partitionBy(*group_cols, "range").orderBy(*order_cols)
    running_sum = F.sum(value_col).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("offset") + running_sum - F.col(value_col)
    with_offsets = join_summary(
        partitioned, materialize_for_join(offsets), [*group_cols, "range"]
    )
    return with_offsets.select(*df.columns, prefix_sum.alias(output_col))
