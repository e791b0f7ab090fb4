"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that could collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "doc key position positions part size draw score rank count rows root node fingerprint label "
    "weight copies shard slot secrets tokens start cell digest terms removed_lines Range a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "el",
        "fa",
        "in",
        "lo",
        "mar",
        "ne",
        "or",
        "sta",
        "the",
    ]
    parts = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, parts))


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "b"),
    (4, "one", "b"),
    (5, "Ünï ΟΔΟΣ 漢字 😀 é ́x y\x00z <|endoftext|> it's", ""),
    (6, generate_text(6, 60_000), "a"),
    (7, "x" * 5_000, "c"),
    (8, generate_text(8, 40), "c"),
    (8, generate_text(8, 40), "c"),
    (9, generate_text(9, 30), "a"),
    (9, generate_text(10, 30), "b"),
    (None, generate_text(11, 30), "a"),
    (None, None, None),
    (-(2**63), generate_text(8, 40), "b"),
    (2**63 - 1, generate_text(12, 5), "b"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` tuples; ``source`` is optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table)


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list, but: Iterable[str] = ()) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in {*CONFLICTING_COLUMNS} - {*but}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()
