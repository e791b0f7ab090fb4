"""Incremental ingestion of monthly extracts.

Each batch of ingested records is written to its own partition. A replayed batch reads only earlier
batches and overwrites its own partition. A refresh commits a batch as a version of the fact, and on
replay skips the rows already stored. No data is lost or duplicated, wherever a run is interrupted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside import storage
from quayside.defaults import FOCUS_LABELS
from quayside.jobs.dashboard import Goods
from quayside.jobs.outcome import write_audit
from quayside.jobs.upkeep import merge_records, publish_latest, validate_extracts
from quayside.operators.joins import null_safe_anti_join
from quayside.plans import monthly_fact
from quayside.schemas import MONTHLY_FACT_SCHEMA, TEXT, nullable_struct
from quayside.sinks.tables import (
    read_table_or_empty,
    overwrite_table,
    write_concurrently,
)
from quayside.store.versions import FactStore, deduplicate_fact
from quayside.streaming.runner import process_available_batches

BATCH_ID_FIELD = StructField("batch_id", LongType())
LINEAGE_SCHEMA = nullable_struct(source_file=TEXT, row_idx=LongType())
RECORDS_SCHEMA = StructType([*LINEAGE_SCHEMA, *MONTHLY_FACT_SCHEMA, BATCH_ID_FIELD])
INGESTED_FILES_SCHEMA = StructType([LINEAGE_SCHEMA["source_file"], BATCH_ID_FIELD])


def _read_previous_batches(
    spark: SparkSession, path: str, schema: StructType, batch_id: int
) -> DataFrame:
    return (
        read_table_or_empty(spark, path, schema)
        .filter(F.col("batch_id") < batch_id)
        .drop("batch_id")
    )


def _has_duplicate_files(validated: DataFrame) -> bool:
    delivery_counts = (
        validated.filter(F.zeroifnull("row_idx") == 0).groupBy("source_file").count()
    )
    return not delivery_counts.filter(F.col("count") > 1).isEmpty()


def _deduplicate_files(files: DataFrame) -> DataFrame:
    by_arrival = Window.partitionBy("file_name").orderBy(
        "arrived_at", F.xxhash64(*files.columns)
    )
    ranked = files.withColumn("delivery", F.row_number().over(by_arrival))
    return ranked.filter(F.col("delivery") == 1).drop("delivery")


def ingest_extracts(
    files: DataFrame,
    lookups: str,
    output: str,
    focus_labels: Sequence[str] = FOCUS_LABELS,
) -> DataFrame:
    """Append accepted records from a stream of ``files`` to ``<output>/records`` and return it.

    ``<output>/extract_audit`` lists every ingested file with its status. If a file is delivered
    more than once, within or across batches, only the first delivery is kept.
    """
    records_path = f"{output}/records"
    audit_path = f"{output}/extract_audit"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partition = f"batch_id={batch_id}"
        ingested = _read_previous_batches(
            spark, audit_path, INGESTED_FILES_SCHEMA, batch_id
        ).toDF("file_name")
        new_files = (
            null_safe_anti_join(batch, ingested, ["file_name"]) if batch_id else batch
        )
        with storage.staged(
            validate_extracts(new_files, lookups, focus_labels)
        ) as validated:
            # Deduplication shuffles the raw files, so run it only when there are duplicates.
            if _has_duplicate_files(validated):
                ingest_batch(_deduplicate_files(batch), batch_id)
                return
            records = monthly_fact.conform_records(validated)
            audit = monthly_fact.audit_files(validated)
            write_concurrently(
                spark,
                [
                    lambda: overwrite_table(records, f"{records_path}/{partition}"),
                    lambda: write_audit(audit, f"{audit_path}/{partition}"),
                ],
            )

    process_available_batches(files, output, ingest_batch, until_quiet=True)
    return read_table_or_empty(files.sparkSession, records_path, RECORDS_SCHEMA).drop(
        "batch_id"
    )


def refresh_fact(
    files: DataFrame,
    history: DataFrame,
    lookups: str,
    output: str,
    focus_labels: Sequence[str] = FOCUS_LABELS,
    goods: Goods = Goods(),
) -> DataFrame:
    """Merge a stream of ``files`` into the fact in ``output``, then refresh its dashboard tables.

    If ``output`` has no version of the fact yet, it is initialized from the distinct rows of
    ``history``. The merge is insert-only and skips rows that are already stored. Loads and
    restatements of the same folder may happen between runs. ``<output>/refresh_audit`` lists the
    files in every batch. Returns the fact, with ``is_new`` flagging the figures added since its
    last load.
    """
    store = FactStore(files.sparkSession, output)
    if not store.latest().number:
        store.load(deduplicate_fact(history))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_extracts(batch, lookups, focus_labels)
        audit_path = f"{output}/refresh_audit/batch_id={batch_id}"
        merge_records(FactStore(batch.sparkSession, output), validated, audit_path)

    process_available_batches(files, output, merge_batch, until_quiet=True)
    publish_latest(store, lookups, goods)
    version = store.latest()
    is_new = (F.col("added_in") > version.loaded_in).alias("is_new")
    return store.rows_of(version.pieces).select(*MONTHLY_FACT_SCHEMA.names, is_new)
