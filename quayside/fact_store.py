"""Read and write the monthly fact table: versioned or plain Parquet, with a fallback CSV copy.

Jobs write versions (:mod:`quayside.store.versions`). The CSV copy is overwritten in place, guarded
by an in-progress flag, and only after the corresponding version is published. Readers therefore
see a complete table, old or new, regardless of where a run is interrupted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.schemas import MONTHLY_FACT_SCHEMA
from quayside.sinks.csv_files import read_csv, write_csv
from quayside.sources.tables import read_table, table_path
from quayside.store.versions import FACT_NAME, FACT_SORT_COLUMNS, FactStore

# Marker file inside the CSV copy that records which version it contains.
CSV_VERSION_MARKER = "_VERSION"


def _csv_path(folder: str) -> str:
    return f"{folder}/{FACT_NAME}.csv"


@contextmanager
def _mark_write_in_progress(spark: SparkSession, path: str) -> Iterator[None]:
    """Flag a write to ``path`` as in progress. A failure or concurrent write leaves it flagged."""
    flag_path = f"{path}.unfinished"
    writer_id = uuid.uuid4().hex
    is_finished = False
    storage.write_text_file(spark, flag_path, writer_id)
    try:
        yield
        is_finished = storage.read_text_file(spark, flag_path) == writer_id
    finally:
        storage.set_flag(spark, flag_path, not is_finished)
    if not is_finished:
        raise FileExistsError(
            f"Another job was writing {path} as well. Run this again."
        )


def _is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is marked complete or is a plain Parquet folder from another tool."""
    if storage.is_flagged(spark, f"{path}.unfinished"):
        return False
    if storage.is_complete(spark, path):
        return True
    return storage.has_glob_match(
        spark, path, "*.parquet"
    ) and not storage.has_glob_match(spark, path, "_temporary")


def write_fact_table(fact: DataFrame, folder: str) -> DataFrame:
    """Publish ``fact`` as a full replacement of the table in ``folder`` and read it back."""
    store = FactStore(fact.sparkSession, folder)
    return store.read(store.load(fact))


def write_csv_copy(fact: DataFrame, folder: str, *, ordered: bool = True) -> None:
    """Overwrite the CSV copy in ``folder``. Backups can pass ``ordered=False`` to skip the sort."""
    with _mark_write_in_progress(fact.sparkSession, _csv_path(folder)):
        write_csv(
            fact.select(MONTHLY_FACT_SCHEMA.names),
            _csv_path(folder),
            FACT_SORT_COLUMNS if ordered else (),
        )


def has_csv_copy(store: FactStore) -> bool:
    spark, path = store.spark, _csv_path(store.folder)
    return storage.exists(spark, path) or storage.is_flagged(
        spark, f"{path}.unfinished"
    )


def update_csv_copy(store: FactStore) -> None:
    """Sync the CSV copy with the latest version.

    If all versions since the last sync are refreshes, their rows are appended as new files, sorted
    independently of the existing ones.
    """
    spark = store.spark
    path = _csv_path(store.folder)
    latest = store.latest()
    marker_path = f"{path}/{CSV_VERSION_MARKER}"
    name = (
        storage.read_text_file(spark, marker_path)
        if _is_write_complete(spark, path)
        else ""
    )
    candidate_versions = map(
        store.version, range(latest.number, latest.rewritten_in - 1, -1)
    )
    exported = next(
        (version for version in candidate_versions if version.name == name), None
    )
    if exported is None:
        write_csv_copy(store.read(latest), store.folder)
        storage.write_text_file(spark, marker_path, latest.name)
    elif exported != latest:
        with _mark_write_in_progress(spark, path):
            write_csv(
                store.added_between(exported, latest),
                path,
                FACT_SORT_COLUMNS,
                mode="append",
            )
            storage.write_text_file(spark, marker_path, latest.name)


def load_fact(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Load the given ``version`` of the fact table in ``folder``, defaulting to the latest.

    If the folder has no versions, fall back to a plain ``monthly_trade.parquet``. If that is
    missing or incomplete, read the CSV copy.
    """
    store = FactStore(spark, folder)
    resolved_version = store.latest() if version is None else store.version(version)
    if resolved_version.number:
        return store.read(resolved_version)
    if _is_write_complete(spark, table_path(folder, FACT_NAME)):
        return read_table(spark, folder, FACT_NAME)
    if _is_write_complete(spark, _csv_path(folder)):
        return read_csv(spark, _csv_path(folder), MONTHLY_FACT_SCHEMA)
    raise FileNotFoundError(
        f"{folder} holds no version of the fact, no whole {FACT_NAME}.parquet and no whole "
        f"{FACT_NAME}.csv. Run the monthly load first."
    )
