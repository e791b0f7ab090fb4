"""Utilities for the shared file system and for intermediate results that survive executor loss."""

import atexit
import os
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that PyArrow resolves to the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_uri = file_system.makeQualified(hadoop_path).toUri().toString()
    return re.sub("^s3a:", "s3:", quote(qualified_uri, safe="/:@%"))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path in ``folder`` matches the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return bool(file_system.globStatus(hadoop_path))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file at ``path``, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _make_staging_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


def _rename_if_absent(spark: SparkSession, staging_path: str, path: str) -> bool:
    """Rename ``staging_path`` to ``path`` unless the target exists, returning True on success.

    On a local file system, a rename would overwrite a concurrently created file. A hard link fails
    instead, so it is used wherever supported.
    """
    file_system, target_path = _resolve_hadoop_path(spark, path)
    source_path = _resolve_hadoop_path(spark, staging_path)[1]
    if file_system.getUri().getScheme() == "file" and is_file(spark, staging_path):
        with suppress(OSError):
            os.link(
                *(
                    file_system.makeQualified(p).toUri().getPath()
                    for p in (source_path, target_path)
                )
            )
            file_system.delete(source_path, False)
            return True
    return not file_system.exists(target_path) and file_system.rename(
        source_path, target_path
    )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` on success, without overwriting."""
    staging_path = _make_staging_path(path)
    yield staging_path
    if not _rename_if_absent(spark, staging_path, path):
        raise FileExistsError(
            f"Another job has written {path} in the meantime. Run this again."
        )


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. If jobs write concurrently, only one succeeds."""
    with publishing(spark, path) as staging_path:
        write_text_file(spark, staging_path, text)


def replace_file(
    spark: SparkSession, path: str, write_output: Callable[[str], None]
) -> None:
    """Replace the file at ``path`` with the single part file produced by ``write_output``.

    The output is staged next to ``path`` and then renamed, so readers never see a partial file.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) and not is_file(spark, path):
        raise FileExistsError(f"{path} is a folder. Choose another output.")
    staging_dir = _make_staging_path(path)
    try:
        write_output(staging_dir)
        file_statuses = file_system.listStatus(hadoop.Path(staging_dir))
        [part_file] = (
            f.getPath()
            for f in file_statuses
            if f.getPath().getName().startswith("part-")
        )
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(part_file, file_system.makeQualified(hadoop_path), options)
    finally:
        file_system.delete(hadoop.Path(staging_dir), True)


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Write a boolean flag to the file at ``path``. A missing or empty file means False."""
    write_text_file(spark, path, "yes" if value else "")


def is_flagged(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() > 0
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    return is_file(spark, path) or exists(spark, f"{path}/_SUCCESS")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a temporary folder, which no other
    machine could read.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as a temporary Parquet table for the duration of a ``with`` block.

    Use this for expensive results shared by several outputs, such as parsed files: each reader can
    prune columns, and losing an executor does not trigger reparsing.
    """
    spark = rows.sparkSession
    staging_dir = new_workspace(spark, "staged")
    try:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache an aggregate for the duration of a ``with`` block, preserving its lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
