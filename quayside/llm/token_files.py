"""Store a corpus as binary files of token ids, with random access to any token.

Each task writes one file, a sequence of frames as defined in :mod:`quayside.llm.addressable_codes`.
The Parquet table ``manifest`` is written last, next to the files, and has one row per frame: its
``file``, byte ``position``, ``first_doc_id``, ``n_docs``, ``n_tokens`` and global token offset
``start``. Only frames listed in the manifest belong to the corpus, so orphan files left by a lost
executor are harmless.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside import storage
from quayside.llm.addressable_codes import FrameReader, encode_frame
from quayside.llm.columns import utf8_bytes
from quayside.llm.tables import (
    shuffle_partitions,
    use_small_batches,
    with_exclusive_prefix_sum,
)
from quayside.llm.tokens import EOS_TOKEN_ID, TOKEN, Encoder, pack_token_ids

FRAME_INT_FIELDS = ("position", "first_doc_id", "n_docs", "n_tokens")
FRAME_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(FRAME_INT_FIELDS, pa.int64())}
)
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "tokens": pa.binary()}
)


def _batch_into_frames(
    documents: Iterable[tuple], frame_tokens: int
) -> Iterator[list[tuple]]:
    """Batch ``(doc_id, ids)`` pairs, yielding each batch once it reaches ``frame_tokens`` tokens."""
    frame, n_tokens = [], 0
    for document in documents:
        frame.append(document)
        n_tokens += len(document[1]) // TOKEN.itemsize
        if n_tokens >= frame_tokens:
            yield frame
            frame, n_tokens = [], 0
    if frame:
        yield frame


def _write_file(
    folder_uri: str, frames: Iterator[list[tuple]]
) -> Iterator[pa.RecordBatch]:
    """Write frames to a file unique to this task attempt and yield their metadata."""
    if (first_frame := next(frames, None)) is None:
        return
    task, (file_system, folder) = TaskContext.get(), FileSystem.from_uri(folder_uri)
    file_name = f"part-{task.partitionId():08d}-{task.taskAttemptId()}.dac"
    manifest_rows = []
    file_system.create_dir(folder)
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for frame in chain([first_frame], frames):
            doc_ids, documents = zip(*frame)
            n_tokens = sum(map(len, documents)) // TOKEN.itemsize
            manifest_rows.append(
                (file_name, file.tell(), doc_ids[0], len(doc_ids), n_tokens)
            )
            file.write(encode_frame(doc_ids, documents))
    yield pa.record_batch(list(zip(*manifest_rows)), schema=FRAME_SCHEMA)


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    tokenizer: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    frame_tokens: int = 2**20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write to ``path`` in ``doc_id`` order.

    The folder must not already contain a corpus and must be accessible to PyArrow on the executors.
    A null text is treated as empty, so its document contains only ``end_id``. Every row is written.
    Rows with duplicate ids are ordered by text hash, and null ids sort last. A document is never
    split across frames, regardless of length. Other columns are ignored, and empty input gives an
    empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files.")
    folder_uri = storage.to_qualified_uri(spark, path)
    use_small_batches(docs)
    encode = Encoder(spark, tokenizer)
    eos_bytes = pack_token_ids([end_id])

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["doc_id"], encode(batch["text"]))
        )
        documents = ((doc_id.as_py(), ids + eos_bytes) for doc_id, ids in rows)
        return _write_file(folder_uri, _batch_into_frames(documents, frame_tokens))

    # Salt with the source partition id so that duplicate rows can be spread over several files.
    source_partition = F.spark_partition_id().alias("read_by")
    texts = docs.select(
        F.col("doc_id").cast("long"), utf8_bytes().alias("text"), source_partition
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "read_by"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    frames = storage.checkpointed(
        sorted_texts.mapInArrow(write_partition, from_arrow_schema(FRAME_SCHEMA))
    )
    manifest = with_exclusive_prefix_sum(
        frames, [], ["file", "position"], "n_tokens", "start"
    )
    manifest.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/manifest")


@contextmanager
def open_frame(folder_uri: str, file: str, position: int) -> Iterator[FrameReader]:
    """Open the frame for a manifest row. Spark is not required, so training code can use this."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    with file_system.open_input_file(f"{folder}/{file}") as input_file:
        yield FrameReader(input_file, position)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents at ``path`` as ``doc_id``, ``start`` (token offset) and ``tokens``."""
    folder_uri = storage.to_qualified_uri(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_frame(folder_uri, entry["file"], entry["position"]) as frame:
                ids = frame.tokens(0, len(frame))
            starts = [entry["start"] + bound for bound in frame.bounds[:-1]]
            documents = [
                ids[start:stop].tobytes() for start, stop in pairwise(frame.bounds)
            ]
            yield pa.record_batch(
                [frame.doc_ids, starts, documents], schema=DOCUMENT_SCHEMA
            )

    manifest = read_manifest(spark, path)
    n_partitions = max(1, min(manifest.count(), shuffle_partitions(manifest)))
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, from_arrow_schema(DOCUMENT_SCHEMA)
    )
