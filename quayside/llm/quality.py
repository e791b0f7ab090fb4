"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
Tasks train on disjoint shards of the labelled documents, and their weights are averaged.
"""

import math
import re
import string
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.chunks import WHOLE_BYTES, word_chunks
from quayside.llm.columns import utf8_bytes, unique_column_name
from quayside.llm.tables import bounded_sample, use_small_batches
from quayside.operators.joins import materialize_for_join

THRESHOLD = 0.7
DOCUMENTS_PER_LEARNER = 2_000

# Punctuation runs count as words: separators and exclamation marks are strong quality signals.
TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")

# Maps bytes to word shape classes: uppercase, lowercase or non-ASCII, digit. Others are unchanged.
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)

# 2**64 divided by the golden ratio, the usual multiplier for hashing integers.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramHasher(NamedTuple):
    """Hashes n-grams of up to ``order`` words into ``2**bits`` buckets."""

    order: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        """The number of weights: one per bucket, plus the intercept."""
        return 2**self.bits + 1

    def _buckets(self, words: list[bytes], overlap: int = 0) -> np.ndarray:
        """Return the bucket of each n-gram that ends after the first ``overlap`` words."""
        word_hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        char_classes = np.frombuffer(
            b"".join(words).translate(WORD_SHAPE_TABLE), np.uint8
        )
        ends = lengths.cumsum()
        shapes = (
            char_classes[ends - lengths].astype(np.uint64) << 40
            | char_classes[ends - 1]
        )
        shapes[1:][word_hashes[1:] == word_hashes[:-1]] += 1 << 48

        hashes = []
        for unigrams in (word_hashes, shapes):
            ngrams = unigrams * HASH_MULTIPLIER
            hashes.append(ngrams[overlap:])
            for offset in range(1, self.order):
                ngrams = (
                    (ngrams ^ ngrams >> 29)[:-1] + unigrams[offset:]
                ) * HASH_MULTIPLIER
                hashes.append(ngrams[max(overlap - offset, 0) :])
        return (np.concatenate(hashes) >> 64 - self.bits).astype(np.int32)

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse feature vector: indices and square roots of their relative frequencies.

        N-grams are built from both words and word shapes, so low-quality patterns generalize to
        unseen words. A shape encodes the class of the first and last character, and whether the
        word repeats the previous one.
        """
        if len(text) <= WHOLE_BYTES:
            indices, counts = np.unique(
                self._buckets(TOKEN_PATTERN.findall(text)), return_counts=True
            )
        else:
            totals = np.zeros(self.size, np.int64)
            for chunk in word_chunks(TOKEN_PATTERN, text, self.order):
                np.add.at(totals, self._buckets(*chunk), 1)
            indices = np.flatnonzero(totals)
            counts = totals[totals > 0]
        return np.append(indices, self.size - 1), np.append(
            np.sqrt(counts / counts.sum()), 1.0
        )


class Ftrl(NamedTuple):
    """FTRL with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 8

    def weights(self, linear: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. Most are zero."""
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sum_squares)) / self.alpha + self.l2
        )

    def fit(self, vectors: list[tuple], labels: np.ndarray, size: int) -> np.ndarray:
        linear = np.zeros(size)
        sum_squares = np.zeros(size)
        for epoch in range(self.epochs):
            for example_index in np.random.default_rng(epoch).permutation(len(vectors)):
                indices, values = vectors[example_index]
                old_sum_squares = sum_squares[indices]
                weights = self.weights(linear[indices], old_sum_squares)
                gradient = (_sigmoid(weights @ values) - labels[example_index]) * values
                sum_squares[indices] = new_sum_squares = old_sum_squares + gradient**2
                sigma = (
                    np.sqrt(new_sum_squares) - np.sqrt(old_sum_squares)
                ) / self.alpha
                linear[indices] += gradient - sigma * weights
        return self.weights(linear, sum_squares)


class QualityModel(NamedTuple):
    features: NgramHasher
    weights: np.ndarray


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 12_000,
    features: NgramHasher = NgramHasher(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on ``labels.quality`` (0 or 1) using the full texts of at most ``max_examples`` ids.

    Null labels, null ids and labels without a matching document are ignored. Multiple labels for an
    id are averaged, and duplicate rows count once. With no examples, all weights are zero. The same
    rows produce the same model regardless of partitioning.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    sampled_labels = materialize_for_join(
        bounded_sample(valid_labels, "doc_id", max_examples)
    )
    num_shards = math.ceil(sampled_labels.count() / DOCUMENTS_PER_LEARNER)
    weights = np.zeros(features.size, np.float32)
    if not num_shards:
        return QualityModel(features, weights)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        vectors = [features.of(text.as_py()) for text in shard["text"]]
        shard_weights = learner.fit(vectors, shard["label"].to_numpy(), features.size)
        return pa.table(
            {
                "index": np.flatnonzero(shard_weights),
                "weight": shard_weights[shard_weights != 0],
            }
        )

    averaged = (
        docs.select("doc_id", utf8_bytes().alias("text"))
        .join(sampled_labels, "doc_id")
        .distinct()
        .groupBy(F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)))
        .applyInArrow(fit_shard, "index long, weight double")
        .groupBy("index")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
    )
    weights[averaged["index"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(features, weights)


def with_scores(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the predicted probability of label 1, computed only from the full text.

    Null or empty text is scored using only the intercept. All rows are scored, including
    duplicates. An existing ``name`` column is overwritten, other columns pass through, and empty
    input produces empty output.
    """
    use_small_batches(docs)
    features = model.features
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors = (features.of(text.as_py()) for text in texts)
        return pa.array(
            [
                _sigmoid(broadcast_weights.value[indices] @ values)
                for indices, values in vectors
            ],
            "float64",
        )

    return docs.withColumn(name, score(utf8_bytes()))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``. A model with all-zero weights keeps every row.

    Rows are scored by :func:`with_scores`, and all columns pass through regardless of name.
    """
    if not model.weights.any():
        return docs
    score_col = unique_column_name(docs, "score")
    return (
        with_scores(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
