from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quayside.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        total_weight = sum(weights.values())
        allocations = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(rows, docs):
    sizes, by_source = Counter(), defaultdict(list)
    for text, source in docs:
        sizes[source] += len(split_words(text))
    for row in rows:
        by_source[row.source].append(row)
    assert len(rows) == len(docs)
    for source, target in compute_reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(r.size * r.copies for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        base_copies = target // sizes[source] if sizes[source] else 0
        assert {row.copies for row in source_rows} <= {
            base_copies,
            min(base_copies + 1, 2),
        }


def test_query_meets_targets_regardless_of_partitioning(spark, data_dir, corpus):
    rows = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(rows, [(doc.text, doc.source) for doc in corpus])
    assert all(row.taken == row.size * row.copies for row in rows)

    docs = queries.read_documents(spark, data_dir).repartition(7)
    mixed_df = mixing.mix(docs, mixing.cyclic_weights(docs, (3, 1, 2)))
    assert mixed_df.columns == docs.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert copies == {row.doc_id: row.copies for row in rows if row.copies}


@pytest.mark.parametrize("fixed_count", [False, True])
def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(
    spark, configure, fixed_count
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lengths = [1] * 4_000 + [3] * 4_000 + [40] * 100
    docs = make_documents_df(
        spark, [(n, "w " * length, "only") for n, length in enumerate(lengths)]
    )
    # 4,000 always-included words plus 4,000 * (0.2 * 1 + 0.6 * 3) sampled words are 60% of the 20,000 total.
    config = mixing.MixConfig(budget=0.6, length_power=1, fixed_count=fixed_count)
    rows = mixing.allocate_copies(
        docs, spark.createDataFrame([("only", 1.0)], WEIGHTS_SCHEMA), config
    ).collect()
    rates = [
        np.mean([row.copies for row in rows if row.size == size]) for size in (1, 3, 40)
    ]
    assert rates == pytest.approx([0.2, 0.6, 1], abs=0.02) and rates[2] == 1
    if fixed_count:
        assert sum(row.copies for row in rows) == 800 + 2_400 + 100
    else:
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            12_000, abs=1.5
        )


def test_duplicate_rows_are_sampled_as_a_group(spark):
    docs = make_documents_df(spark, [(1, "w w", "only")] * 100 + [(2, "w w", "only")])
    weights = spark.createDataFrame([("only", 1.0)], WEIGHTS_SCHEMA)
    # Selecting all 100 duplicates would give ten times the target, so selecting none is closer.
    rows = mixing.allocate_copies(docs, weights, mixing.MixConfig(budget=0.1)).collect()
    assert [row.copies for row in rows if row.doc_id == 1] == [0] * 100


def test_edge_case_weights(spark):
    docs = make_documents_df(
        spark, [(n, "w w", source) for n, source in enumerate("abcd")]
    )
    weights = [("a", 1.0), ("a", 1.0), ("b", None), ("c", -1.0), ("absent", 5.0)]
    rows = mixing.allocate_copies(
        docs, spark.createDataFrame(weights, WEIGHTS_SCHEMA)
    ).collect()
    assert {row.source: row.copies for row in rows} == {"a": 2, "b": 0, "c": 0, "d": 0}


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    weights = mixing.cyclic_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {"": 3, "a": 1, "b": 2, "c": 3, None: 1}
    assert_meets_targets(
        mixing.allocate_copies(docs, weights).collect(),
        [row[1:] for row in EDGE_CASE_ROWS],
    )
    assert_conflicting_columns_preserved(mixing.mix(docs, weights).collect())


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert mixing.allocate_copies(docs, mixing.cyclic_weights(docs, (1,))).isEmpty()


def compute_reference_sample(docs, target_size):
    """Return the doc IDs in a source's Pareto sample, finding inclusion probabilities by bisection."""
    sizes = np.array([len(split_words(doc.text)) for doc in docs])
    low = 0.0
    high = 1.0
    for _ in range(60):
        probabilities = np.minimum((scale := (low + high) / 2) * np.sqrt(sizes), 1)
        low, high = (
            (scale, high) if probabilities @ sizes < target_size else (low, scale)
        )

    def pareto_rank(index):
        digest = 42
        for part in (
            bytes(4),
            docs[index].doc_id.to_bytes(8, "little"),
            docs[index].text.encode(),
        ):
            digest = xxh64_intdigest(part, digest)
        return (
            digest
            / (2**64 - digest)
            * (1 - probabilities[index])
            / probabilities[index]
        )

    order = sorted(np.flatnonzero(sizes), key=pareto_rank)
    count = np.abs(np.r_[0, sizes[order].cumsum()] - target_size).argmin()
    return {docs[index].doc_id for index in order[:count]}


def test_query_matches_reference_pareto_sample(spark, data_dir, corpus):
    by_source, expected = defaultdict(list), {}
    for doc in corpus:
        by_source[doc.source].append(doc)
    sizes = {
        key: sum(len(split_words(doc.text)) for doc in docs)
        for key, docs in by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        base_copies, remainder = divmod(target, sizes[source])
        sampled_ids = compute_reference_sample(by_source[source], remainder)
        expected |= {
            doc.doc_id: base_copies + (doc.doc_id in sampled_ids)
            for doc in by_source[source]
        }
    actual_df = queries.source_mix(spark, data_dir).select("doc_id", "copies")
    assert dict(actual_df.collect()) == expected
