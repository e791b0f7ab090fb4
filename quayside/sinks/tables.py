"""Parquet table helpers for full overwrites, dynamic partition overwrites and appends."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import storage

CONCURRENT_WRITES = 8


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table at ``path`` with ``schema``; return an empty DataFrame if missing."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_table_like(template_df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema of ``template_df``."""
    return read_table_or_empty(template_df.sparkSession, path, template_df.schema)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table_like(df, path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def append_missing_rows(df: DataFrame, path: str) -> None:
    """Append rows of ``df`` missing from the table at ``path``, respecting duplicate counts."""
    df.exceptAll(read_table_like(df, path)).write.mode("append").parquet(path)


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by key before writing. Spark coalesces small partitions and splits skewed ones."""
    return df.hint("rebalance", *columns)


def write_concurrently(
    spark: SparkSession, write_fns: Iterable[Callable[[], object]]
) -> list:
    """Run independent writes concurrently, since one small report cannot saturate a cluster."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
        return [future.result() for future in futures]
