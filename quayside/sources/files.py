"""Load raw downloads as DataFrames with ``file_name`` and ``arrived_at`` columns.

A file table stores each file's content in ``file_bytes``. A directory listing has ``length`` and
``path`` instead, and tasks open the files on demand.
"""

import io
import os
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import storage
from quayside.schemas import FILE_LISTING_SCHEMA, RAW_FILES_SCHEMA

EXTRACT_SUFFIX = ".csv"
WORKBOOK_SUFFIX = ".xlsx"

# Tasks emit each file as blocks of lines or records, which are buffered into Arrow batches.
BLOCK_ITEMS = 1_000
BATCH_BYTES = 2**20

# Number of files per page of a directory listing.
PAGE_FILES = 50_000

READ_BYTES = 2**20
TASK_BYTES = 2**27

# Opening a file takes about as long as parsing this many bytes.
OPEN_COST_BYTES = 2**17


def is_file_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet file table rather than a directory of raw files."""
    return location.rstrip("/").endswith(".parquet")


def _entries(file_system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield directory entries, lazily for local paths. PyArrow can only list other paths eagerly."""
    if (path_info := file_system.get_file_info(folder)).is_file:
        yield path_info
    elif file_system.type_name == "local":
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(FileSelector(folder))


def iter_listing_pages(folder_uri: str) -> Iterator[pa.RecordBatch]:
    """Yield a directory listing in pages of up to ``PAGE_FILES`` files.

    Spark's built-in listing would skip empty files and names that start with ``_`` or ``.``.
    """
    files = (
        entry for entry in _entries(*FileSystem.from_uri(folder_uri)) if entry.is_file
    )
    for page in batched(files, PAGE_FILES):
        rows = [
            (file.base_name, file.mtime, file.size, folder_uri, file.path)
            for file in page
        ]
        yield pa.record_batch(
            list(zip(*rows)), schema=to_arrow_schema(FILE_LISTING_SCHEMA)
        )


def _list_folder(spark: SparkSession, location: str) -> DataFrame:
    """List a directory in one task and checkpoint it, so the listing is stable and never collected."""
    folder_uri = storage.to_qualified_uri(spark, location)
    single_partition_df = spark.range(1, numPartitions=1)
    listing_df = single_partition_df.mapInArrow(
        lambda _: iter_listing_pages(folder_uri), FILE_LISTING_SCHEMA
    )
    listing_df = storage.checkpointed(listing_df)
    [total_cost_bytes] = listing_df.agg(
        F.zeroifnull(F.sum(F.col("length") + OPEN_COST_BYTES))
    ).first()
    return listing_df.repartition(total_cost_bytes // TASK_BYTES + 1)


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file in a directory or a ``.parquet`` file table."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"There are no downloads at {location}.")
    if is_file_table(location):
        return spark.read.schema(RAW_FILES_SCHEMA).parquet(location)
    return _list_folder(spark, location)


def filter_by_suffix(files_df: DataFrame, suffix: str) -> DataFrame:
    """Return the files whose name ends with ``suffix`` (case-sensitive)."""
    return files_df.where(F.col("file_name").endswith(suffix))


def get_file_size(files_df: DataFrame) -> Column:
    """Return a column of file sizes in bytes, using listing metadata when available."""
    return (
        F.col("length")
        if "length" in files_df.columns
        else F.length("file_bytes").cast("long")
    )


def spread(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores if there are too few partitions to balance the load.

    Input with more than one partition per core is not shuffled.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() > parallelism
        else files_df.repartition(parallelism, "file_name")
    )


def _open_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each file's row and binary stream. Listed files are read incrementally at any size."""
    resolve_uri = cache(FileSystem.from_uri)
    for batch in batches:
        for row_idx in range(len(batch)):
            [row] = batch.slice(row_idx, 1).to_pylist()
            if "file_bytes" in row:
                yield row, io.BytesIO(row["file_bytes"])
                continue
            file_system, _ = resolve_uri(row["folder_uri"])
            with io.BufferedReader(
                file_system.open_input_file(row["path"]), READ_BYTES
            ) as file:
                yield row, file


def parse_files(
    files_df: DataFrame,
    read_blocks: Callable[..., Iterable[tuple]],
    schema: StructType,
    keep: Sequence[str] = ("file_name",),
    given: Sequence[str] = (),
) -> DataFrame:
    """Call ``read_blocks`` on executors with each file and its values for the ``given`` columns.

    Each yielded tuple is prefixed with the ``keep`` columns to form a row of ``schema``.
    """
    row_type = pa.struct(to_arrow_schema(schema))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row, file in _open_files(batches):
            for block in read_blocks(file, *map(row.get, given)):
                buffer.append(pa.array([(*map(row.get, keep), *block)], row_type))
                buffered_bytes += buffer[-1].get_total_buffer_size()
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))

    return files_df.drop("arrived_at").mapInArrow(read_partition, schema)


def materialize_files(files_df: DataFrame) -> DataFrame:
    """Return a file listing, copying file table contents to shared storage for any task to open."""
    if "path" in files_df.columns:
        return files_df
    folder_uri = storage.to_qualified_uri(
        files_df.sparkSession, storage.new_workspace(files_df.sparkSession, "files")
    )

    def copy_to_workspace(file: BinaryIO) -> Iterator[tuple]:
        file_system, folder = FileSystem.from_uri(folder_uri)
        file_system.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(path) as output_stream:
            shutil.copyfileobj(file, output_stream)
        yield file.tell(), folder_uri, path

    listing_schema = StructType(
        [field for field in FILE_LISTING_SCHEMA if field.name != "arrived_at"]
    )
    return storage.checkpointed(
        parse_files(files_df, copy_to_workspace, listing_schema)
    )
