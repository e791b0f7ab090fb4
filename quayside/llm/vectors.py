"""Helpers for validating ``vec_id, embedding`` tables and converting their vectors to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_id_and_vector(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(F.col("vec_id").cast("long"), "embedding")


def has_unique_ids(df: DataFrame) -> bool:
    """Check that every ``vec_id`` is unique and non-null, without shuffling the vectors."""
    counts = df.groupBy("vec_id").count()
    return counts.filter((F.col("count") > 1) | F.isnull("vec_id")).count() == 0


def is_finite(vector_col: str = "embedding") -> Column:
    """Check that the vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert non-zero vectors to L2-normalized float64 rows, zero-padding short vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
