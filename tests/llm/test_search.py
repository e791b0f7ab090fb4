import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from quayside.llm import queries, search, sql
from tests.llm.support import with_conflicting_columns, make_embeddings_df
from tests.support.compare import assert_same_rows


def to_arrow_table(vectors):
    return pa.table(
        {
            "vec_id": pa.array(list(vectors), pa.int64()),
            "terms": pa.array(
                [list(v) for v in vectors.values()], pa.list_(pa.int64())
            ),
            "weights": pa.array(
                [list(v.values()) for v in vectors.values()], pa.list_(pa.int64())
            ),
        }
    )


def brute_force_top_k(query_vectors, vectors, k):
    results = []
    for query_id, query in query_vectors.items():
        ranked = sorted(
            (
                -sum(weight * candidate.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def generate_sparse_vectors(seed, count, min_weight):
    """Generate sparse vectors with a few frequent terms, many rare terms and many tied scores."""
    rng = random.Random(seed)
    return {
        vec_id: {
            int(rng.paretovariate(0.5)): rng.randint(min_weight, 4)
            for _ in range(rng.randrange(12))
        }
        for vec_id in rng.sample(range(10_000), count)
    }


@settings(deadline=None, max_examples=40)
@given(st.integers(), st.integers(0, 700), st.sampled_from([-4, 1]), st.integers(1, 80))
def test_shard_search_matches_brute_force(seed, count, min_weight, k):
    vectors = generate_sparse_vectors(seed, count, min_weight)
    query_vectors = dict(list(vectors.items())[:10]) | {-1: {1: -3, 2: -1}, -2: {}}
    actual = (
        search.ShardIndex(to_arrow_table(vectors))
        .search(to_arrow_table(query_vectors), k, True)
        .to_pylist()
    )
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in brute_force_top_k(query_vectors, vectors, k)
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_low_impact_term_is_not_traversed_and_is_probed_only_for_candidates(
    monkeypatch,
):
    segment = search.IndexSegment(
        to_arrow_table({n: {0: 1, 1: 100 * (n == 7)} for n in range(1_000)})
    )
    postings, probed_rows = segment.postings[0], []
    monkeypatch.setattr(postings, "traverse", None)
    monkeypatch.setattr(
        postings,
        "probe",
        lambda rows: probed_rows.extend(rows) or postings.weights[rows],
    )
    ids, scores = segment.reaching({0: 1, 1: 1}, 50)
    assert (ids.tolist(), scores.tolist(), probed_rows) == ([7], [101], [7])


def test_score_threshold_prunes_lower_scores_and_keeps_ties():
    shard = search.ShardIndex(to_arrow_table({n: {0: n // 2} for n in range(200)}))
    ids, scores = shard.best({0: 1}, 9, 98, None)
    assert (ids.tolist(), scores.tolist()) == ([198, 199, 196, 197], [99, 99, 98, 98])


@pytest.mark.parametrize("k, shard_values", [(5, 800), (200, 500)])
def test_top_k_merged_across_shards_and_blocks_matches_brute_force(
    spark, configure, k, shard_values
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    vectors = generate_sparse_vectors(0, 600, -4) | {
        20_000 + n: {1: 4, 2: 4} for n in range(300)
    }
    corpus_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, terms map<long,long>"
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 9 == 0
    }
    query_df = corpus_df.filter("vec_id % 9 = 0")
    result_df = search.top_k_search(
        query_df, corpus_df, k, shard_values=shard_values, block_rows=30
    )
    assert_same_rows(result_df, brute_force_top_k(query_vectors, vectors, k))


def test_scores_all_vectors_with_duplicate_ids(spark):
    weights = np.random.default_rng(1).integers(-9, 9, (300, 4))
    ids = np.r_[np.zeros(100, int), np.arange(200) // 2]
    corpus_df = search.quantize_embeddings(
        make_embeddings_df(spark, zip(ids.tolist(), (weights / 256).tolist()))
    )
    result_df = search.top_k_search(
        corpus_df.filter("vec_id < 3"), corpus_df, 5, shard_values=400
    )
    inner_products, expected = weights @ weights.T, []
    for query_id in range(3):
        max_scores, candidate_ids = inner_products[ids == query_id].max(axis=0), {
            *range(100)
        } - {query_id}
        ranked = sorted(
            (-int(max_scores[ids == vec_id].max()), vec_id) for vec_id in candidate_ids
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(result_df, expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    rows = [
        *enumerate(invalid_vectors, 10),
        (0, [1.0, -0.001]),
        (1, [-1.0, 0.5]),
        (1, [-1.0, 0.5]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [0.5]),
        (None, [9.0, 9.0]),
    ]
    corpus_df = search.quantize_embeddings(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    corpus_df = corpus_df.withColumns(
        {"shard": corpus_df.vec_id, "weights": corpus_df.vec_id}
    )
    result_df = search.top_k_search(
        corpus_df.filter("vec_id IN (0, 10)"), corpus_df, 9, exclude_own=False
    )
    expected_hits = [
        (0, 256 * 256 + 1),
        (4, 256 * 128),
        (2, 0),
        (3, 0),
        (1, -256 * 256 - 128),
    ]
    assert_same_rows(
        result_df, [(0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)]
    )


def test_supports_large_magnitudes_unless_score_overflows(spark):
    def get_top_hits(*vectors):
        corpus_df = search.quantize_embeddings(
            make_embeddings_df(spark, enumerate(vectors))
        )
        result_df = search.top_k_search(corpus_df.filter("vec_id = 0"), corpus_df, 2)
        return [row[2:] for row in sorted(result_df.collect())]

    assert get_top_hits([1.0, 0.0], [1e7, 0.0], [1.0, 1e300], [-1e13]) == [
        (1, 655_360_000_000),
        (2, 2**16),
    ]
    assert get_top_hits([2.0**40] * 2, [2.0**40, -(2.0**40)], [1.0]) == [
        (2, 2**56),
        (1, 0),
    ]
    for vectors in ([[1e9], [1e9]], [[1 / 256], [-1e300]]):
        with pytest.raises(PythonException, match="row 1 does not fit a long"):
            get_top_hits(*vectors)


def test_handles_high_dimensional_vectors_with_duplicate_row(spark):
    weights = np.random.default_rng(0).integers(-99, 99, (40, 3_000)).tolist()
    vectors = {vec_id: dict(enumerate(row)) for vec_id, row in enumerate(weights)}
    expected = brute_force_top_k({0: vectors[0]}, vectors, 3)
    top_id = expected[0][2]
    rows = [*vectors.items(), (top_id, vectors[top_id])]
    corpus_df = spark.createDataFrame(rows, "vec_id long, terms map<long,long>")
    result_df = search.top_k_search(
        corpus_df.filter("vec_id = 0"), corpus_df, 3, shard_values=10_000
    )
    assert_same_rows(result_df, expected)


def test_query_matches_brute_force(spark, data_dir):
    rows = queries.read_embeddings(spark, data_dir).collect()
    vectors = {
        r.vec_id: dict(enumerate(int(256 * x // 1) for x in r.embedding)) for r in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    assert_same_rows(
        queries.top_inner_products(spark, data_dir),
        brute_force_top_k(query_vectors, vectors, 5),
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    empty_df, single_row_df = (
        search.quantize_embeddings(make_embeddings_df(spark, rows))
        for rows in ([], [(0, [1.0])])
    )
    for query_df, corpus_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search.top_k_search(query_df, corpus_df, 5).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    expected = connection.sql(sql.TOP_INNER_PRODUCTS).fetchall()
    assert_same_rows(queries.top_inner_products(spark, data_dir), expected)
