import random
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from quayside.llm import chunks, queries, simhash
from quayside.llm.graph import components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    find_connected_components,
    generate_text,
    split_words,
)

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWER_TABLE))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return find_connected_components(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def generate_similar_fingerprints(count):
    """Generate distinct fingerprints by flipping a few bits of earlier ones, sorted as signed longs."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    "max_distance, held", [(0, 2**21), (3, 2**21), (4, 2**21), (4, 2**15)]
)
def test_connected_components_match_all_pairs_comparison(spark, max_distance, held):
    fingerprints = generate_similar_fingerprints(600)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    roots = dict(
        components(
            simhash.link_similar_fingerprints(fingerprints_df, max_distance, held)
        ).collect()
    )
    expected = fingerprints[
        compute_reference_components(fingerprints.view(np.uint64), max_distance)
    ]
    assert [
        roots.get(fingerprint, fingerprint) for fingerprint in fingerprints.tolist()
    ] == expected.tolist()


@pytest.mark.parametrize("width", [12, 27])
def test_variants_cover_hamming_ball_and_map_to_their_assigned_buckets(spark, width):
    ball = simhash.HammingBall(2, width)
    groups = np.arange(len(ball.shifts))[::-1]
    variants, _ = ball.unfold(np.zeros(len(groups), np.uint64), groups)
    assert len(set(variants)) == 2_081 and np.bitwise_count(variants).max() == 2

    assigned_buckets = np.repeat(ball.shifts[groups], ball.sizes[groups])
    variants_df = spark.createDataFrame(
        pa.table({"variant": variants.view("i8"), "sent_to": assigned_buckets})
    )
    assert variants_df.filter(
        ball.bucket(variants_df.variant) != variants_df.sent_to
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    rows = simhash.find_near_duplicate_texts(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_fingerprint = {
        fingerprint: doc_id for doc_id, fingerprint in rows_with_id
    }
    expected = [
        (doc_id, fingerprint, min_id_by_fingerprint.get(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_keeps_one_row_per_near_duplicate_group(spark):
    article = generate_text(20, 3_000)
    duplicate_rows = [
        (20, article),
        (20, article),
        (21, article.replace("an", "AN")),
        (22, article + " end"),
    ]
    duplicate_rows += [(n, generate_text(21, 10)) for n in range(100, 400)]
    deduplicated_rows = simhash.drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows)
        )
    ).collect()
    expected_ids = [None, -(2**63), 1, 4, 5, 6, 7, 9, 9, 20, 100, 2**63 - 1]
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == sorted(
        expected_ids, key=str
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_texts(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir, corpus):
    fingerprints = [compute_reference_fingerprint(doc.text) for doc in corpus]
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", corpus[root_index].doc_id)
        for doc, fingerprint, root_index in zip(
            corpus, fingerprints, compute_reference_components(fingerprints, 4)
        )
    ]
    assert (
        sorted(queries.simhash_near_duplicates(spark, data_dir).collect()) == expected
    )


@pytest.mark.parametrize("words", [0, 2, 13, 14, 27, 30_000])
def test_chunked_fingerprint_matches_reference_with_bounded_memory(monkeypatch, words):
    monkeypatch.setattr(simhash, "WHOLE_BYTES", 0)
    monkeypatch.setattr(chunks, "CHUNK_WORDS", 10)
    text = f" {generate_text(1, words).title()}".encode()
    tracemalloc.start()
    fingerprint = simhash.simhash(text, 4)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        fingerprint % 2**64 == compute_reference_fingerprint(text.decode())
        and peak_bytes < 2 * len(text) + 2**17
    )
