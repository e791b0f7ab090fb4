"""Helpers for creating streaming sources and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quayside import storage
from quayside.schemas import MONTHLY_FACT_SCHEMA, RAW_FILES_SCHEMA
from quayside.sources.arrivals import ArrivalsDataSource
from quayside.sources.files import is_file_table
from quayside.sources.tables import table_path
from quayside.store.versions import FACT_NAME, FactStore, Version

# A large backlog is split into batches of this size, so a failure loses at most one batch of work.
BATCH_BYTES = 2**40

# By default, Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

POLL_INTERVAL = "500 milliseconds"

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )


def stream_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream rows from existing and newly added Parquet files in ``path``."""
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return _create_stream_reader(spark, batch_bytes).schema(schema).parquet(path)


def stream_files(
    spark: SparkSession, location: str, output: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the files that arrive in a folder or in a ``.parquet`` table of files.

    Files from a folder are logged in ``<output>/arrivals``. A file must be complete when it gets
    its final name, so write it with a different extension first.
    """
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"There are no downloads at {location}.")
    if is_file_table(location):
        return stream_table(spark, location, RAW_FILES_SCHEMA, batch_bytes)
    spark.dataSource.register(ArrivalsDataSource)
    folder, journal = (
        storage.to_qualified_uri(spark, path)
        for path in (location, f"{output}/arrivals")
    )
    reader = spark.readStream.format(ArrivalsDataSource.name())
    return reader.load(folder=folder, journal=journal, batch_bytes=batch_bytes)


def stream_fact(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Stream the rows of the monthly fact in ``folder``, which must be append-only from now on.

    Versions share and rewrite files, so rows added since the last run are copied to
    ``<output>/followed_rows`` and streamed from there.
    """
    store = FactStore(spark, folder)
    path = f"{output}/followed_rows"
    if not (latest := store.latest()).number:
        return stream_table(spark, table_path(folder, FACT_NAME), MONTHLY_FACT_SCHEMA)
    copied = (
        n for n in range(latest.number, 0, -1) if storage.exists(spark, f"{path}/v{n}")
    )
    last_copied = next(map(store.version, copied), Version())
    if last_copied != latest:
        with storage.publishing(spark, f"{path}/v{latest.number}") as staging_path:
            store.added_between(last_copied, latest).write.parquet(staging_path)
    return stream_table(spark, f"{path}/v*", MONTHLY_FACT_SCHEMA)


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch with the schema of ``stream``, for deriving output schemas."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


def process_available_batches(
    stream: DataFrame,
    output: str,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    until_quiet: bool = False,
) -> None:
    """Process all available data with ``handle_batch``, resuming from the last checkpoint.

    With ``until_quiet``, also process data that arrives mid-run, until a poll finds nothing new.

    Spark disables adaptive query execution (AQE) for stateful streams. The handler's own queries
    are stateless and need AQE to split skewed keys, so they run with the caller's setting.
    """
    caller_aqe = stream.sparkSession.conf.get(AQE_ENABLED_KEY)

    def handle_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        stream_aqe = conf.get(AQE_ENABLED_KEY)
        conf.set(AQE_ENABLED_KEY, caller_aqe)
        try:
            handle_batch(batch, batch_id)
        finally:
            conf.set(AQE_ENABLED_KEY, stream_aqe)

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_batch_with_aqe)
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    if not until_quiet:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime=POLL_INTERVAL).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
