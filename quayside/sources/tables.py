"""Read stored tables with their declared schemas."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import storage
from quayside.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to scan."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.names)
    )


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a manually maintained lookup from ``<name>.parquet``, ``.json`` (an array) or ``.csv``."""
    reader = spark.read.schema(TABLE_SCHEMAS[name]).options(
        mode="FAILFAST", multiLine=True
    )
    if storage.exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name)
    if storage.exists(spark, f"{folder}/{name}.json"):
        return reader.json(f"{folder}/{name}.json")
    if storage.exists(spark, f"{folder}/{name}.csv"):
        return reader.csv(
            f"{folder}/{name}.csv", header=True, escape='"', enforceSchema=False
        )
    raise FileNotFoundError(
        f"{folder} holds no {name}.parquet, {name}.json or {name}.csv."
    )
