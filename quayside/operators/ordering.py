"""Sorting and row numbering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import materialize_for_join, join_summary
from quayside.storage import checkpointed

# Maximum number of rows to sort in a single task.
MAX_SINGLE_TASK_SORT_ROWS = 2**16


def sort_with_tiebreakers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` in ascending order, nulls last.

    Ties are broken by the remaining columns, then by input partition ID for duplicate rows.
    This lets Spark split a skewed key across tasks, regardless of its row count.
    """
    tiebreakers = [name for name in df.columns if name not in keys]
    return (
        df.withColumn("read_by", F.spark_partition_id())
        .orderBy(*map(F.asc_nulls_last, [*keys, *tiebreakers, "read_by"]))
        .drop("read_by")
    )


def with_row_number(
    df: DataFrame, sort_keys: Sequence[Column], output_col: str
) -> DataFrame:
    """Number rows from 1 by ascending ``sort_keys``. Runs in one task, so ``df`` must be small."""
    entry = F.struct(*sort_keys, F.struct(*df.columns).alias("row"))
    return (
        df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries.row").alias("position", "row"))
        .select("row.*", (F.col("position") + 1).alias(output_col))
    )


def _with_distributed_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Number each group's rows using a global sort and cumulative per-partition offsets."""
    sorted_df = checkpointed(
        df.orderBy(*group_keys, *sort_keys).withColumns(
            {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum("length").over(
        Window.partitionBy(*group_keys).orderBy("task")
    )
    offsets = (
        sorted_df.groupBy(*group_keys, "task")
        .agg(F.count("*").alias("length"), F.max("serial").alias("last"))
        .select(*group_keys, "task", (running_count - F.col("last")).alias("offset"))
    )
    row_number = (F.col("serial") + F.col("offset")).cast("int").alias(output_col)
    joined = join_summary(
        sorted_df, materialize_for_join(offsets), [*group_keys, "task"]
    )
    return joined.select(*df.columns, row_number)


def with_group_row_numbers(
    df: DataFrame,
    group_keys: Sequence[str],
    orderings: Mapping[str, Sequence[Column]],
    max_sort_rows: int = MAX_SINGLE_TASK_SORT_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group for every column name in ``orderings``.

    Each ordering must be ascending and have no ties. Group sizes are checked first: a window
    function is used only if every group fits in a single task.
    """
    df = checkpointed(df)
    all_groups_fit = (
        df.groupBy(*group_keys).count().filter(F.col("count") > max_sort_rows).isEmpty()
    )
    for output_col, sort_keys in orderings.items():
        if not all_groups_fit:
            df = _with_distributed_row_number(df, group_keys, sort_keys, output_col)
        elif group_keys:
            window = Window.partitionBy(*group_keys).orderBy(*sort_keys)
            df = df.withColumn(output_col, F.row_number().over(window))
        else:
            df = with_row_number(df, sort_keys, output_col)
    return df
