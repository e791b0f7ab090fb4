import math
import re
import tracemalloc
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import chunks, quality, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.quality_model(spark, data_dir)


def test_single_ftrl_update_matches_hand_computed_weights():
    # The initial prediction is 0.5, so the gradients are -0.5 and -0.05; L1 zeroes the latter's weight.
    learner = quality.Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1)
    weights = learner.fit(
        [(np.array([0, 2]), np.array([1.0, 0.1]))], np.array([1.0]), 3
    )
    assert weights.tolist() == pytest.approx([(0.5 - 0.1) / (1.5 + 0.5), 0, 0])


def compute_reference_features(text: str) -> dict:
    """Compute unigram and bigram features of words and word shapes, without the library's feature hashing."""

    def char_class(character: str) -> str:
        return re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-zé]", "a", character))
        )

    words = re.findall(r"\w+|[^\w\s]+", text)
    shapes = [
        (char_class(word[0]), char_class(word[-1]), word == prev)
        for prev, word in pairwise(["", *words])
    ]
    counts = Counter([*words, *pairwise(words), *shapes, *pairwise(shapes)])
    return {ngram: math.sqrt(n / counts.total()) for ngram, n in counts.items()} | {
        None: 1.0
    }


def test_training_and_scoring_match_reference_ftrl(spark):
    # The "BUY ..." texts are synthetic spam.
    texts = [
        (
            generate_text(n, 9) + "."
            if n % 2
            else f"BUY {n} now now!!! {generate_text(n, 2)}"
        )
        for n in range(16)
    ]
    alpha, beta, l1, l2, epochs = quality.Ftrl()
    linear, squared_grad_sums = Counter(), Counter()

    def weight(ngram) -> float:
        thresholded = math.copysign(max(abs(linear[ngram]) - l1, 0), linear[ngram])
        return -thresholded / (
            (beta + math.sqrt(squared_grad_sums[ngram])) / alpha + l2
        )

    def score(text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(weight(g) * x for g, x in compute_reference_features(text).items())
            )
        )

    for epoch in range(epochs):
        for n in np.random.default_rng(epoch).permutation(12):
            error = score(texts[n]) - n % 2
            for ngram, x in compute_reference_features(texts[n]).items():
                updated_sum = squared_grad_sums[ngram] + (error * x) ** 2
                sigma = (
                    math.sqrt(updated_sum) - math.sqrt(squared_grad_sums[ngram])
                ) / alpha
                linear[ngram] += error * x - sigma * weight(ngram)
                squared_grad_sums[ngram] = updated_sum

    docs = make_documents_df(spark, enumerate(texts))
    trained_model = quality.train(
        docs, spark.createDataFrame([(n, n % 2) for n in range(12)], LABELS_SCHEMA)
    )
    actual = [
        row.score for row in sorted(quality.with_scores(docs, trained_model).collect())
    ]
    assert actual == pytest.approx(list(map(score, texts)), abs=1e-5)


def test_chunking_long_text_preserves_features_with_bounded_memory(monkeypatch):
    hasher = quality.NgramHasher(order=3, bits=12)
    text = f"{generate_text(0, 20_000)} x x, x".encode() * 3
    unchunked = hasher.of(text)
    monkeypatch.setattr(quality, "WHOLE_BYTES", 0)
    monkeypatch.setattr(chunks, "CHUNK_WORDS", 100)
    tracemalloc.start()
    chunked = hasher.of(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, unchunked, chunked)) and peak < len(text)
    assert hasher.of(b" ")[1].tolist() == [1.0]


def test_bigrams_capture_word_order_and_unigrams_do_not():
    def is_order_invariant(hasher):
        return np.array_equal(
            hasher.of(b"red green blue")[0], hasher.of(b"blue green red")[0]
        )

    assert is_order_invariant(quality.NgramHasher(order=1)) and not is_order_invariant(
        quality.NgramHasher(order=2)
    )


@pytest.mark.parametrize("scale, accuracy", [("sf0.001", 0.9), ("sf0.01", 0.98)])
def test_held_out_accuracy(spark, data_root, scale, accuracy):
    dataset_dir = str(data_root / scale)
    rows = queries.quality_scores(spark, dataset_dir).collect()
    labels = dict(
        spark.read.parquet(f"{dataset_dir}/labels.parquet").drop("toxic").collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= accuracy
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, data_dir, model, tmp_path
):
    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_documents(spark, data_dir).withColumn("source", F.lit("other"))
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert np.array_equal(
        queries.quality_model(spark, str(tmp_path)).weights, model.weights
    )


def test_trains_multiple_learners_on_sampled_data(spark):
    texts = [
        (n, generate_text(n, 8) + (" buy now" if n % 2 else " now buy"))
        for n in range(6_000)
    ]
    docs = make_documents_df(spark, texts)
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    filtered_df = quality.filter_by_quality(
        docs, quality.train(docs, labels, max_examples=2_500), 0.5
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(0, 6_000, 2)
    )


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rows = quality.with_scores(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    scores = {((row.text or "").strip(), row.score) for row in rows}
    assert len(scores) == len(dict(scores))
    assert_conflicting_columns_preserved(
        quality.filter_by_quality(docs, model).collect()
    )


def test_edge_case_labels(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rows = [
        (1, 1),
        (6, 1),
        (7, 0),
        (7, 0),
        (8, 0),
        (8, 1),
        (9, None),
        (None, 0),
        (404, 0),
    ]
    model = quality.train(
        docs, with_conflicting_columns(spark.createDataFrame(rows, LABELS_SCHEMA))
    )
    scores = {
        row.doc_id: row.score for row in quality.with_scores(docs, model).collect()
    }
    assert scores[7] < scores[8] < scores[6]


def test_model_trained_without_labels_retains_all_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    untrained_model = quality.train(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert {
        row.score for row in quality.with_scores(docs, untrained_model).collect()
    } == {0.5}
    assert quality.filter_by_quality(docs, untrained_model).count() == len(
        EDGE_CASE_ROWS
    )
    assert quality.with_scores(make_documents_df(spark, []), untrained_model).isEmpty()
