import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm import queries
from quayside.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support.compare import get_query_plan


def size(row):
    return len((row.text or "").encode()) + 1


def assert_contiguous(rows):
    counts = Counter(row.shard for row in rows)
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def assert_balanced(rows, num_shards, tolerance=0.001):
    target_size = sum(map(size, rows)) / num_shards
    max_deviation = max(tolerance * target_size, max(map(size, rows)) / 2)
    for boundary in range(num_shards + 1):
        assert (
            abs(
                sum(size(row) for row in rows if row.shard < boundary)
                - boundary * target_size
            )
            <= max_deviation
        )
    assert_contiguous(rows)


def test_splits_skewed_text_across_shards(spark):
    input_rows = [(n, generate_text(0 if n % 3 == 0 else n, 20)) for n in range(3_000)]
    assert_balanced(
        assign_shards(
            make_documents_df(spark, input_rows), 7, part_bytes=9_000
        ).collect(),
        7,
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_splits_heavily_duplicated_row_across_shards(spark, doc_id):
    input_rows = [
        (doc_id, generate_text(0, 20)) if n % 3 == 0 else (n, generate_text(n, 20))
        for n in range(3_000)
    ]
    rows = assign_shards(
        make_documents_df(spark, input_rows), 7, part_bytes=9_000
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(input_rows)
    assert_balanced(rows, 7)


def test_colocates_small_groups_of_duplicate_texts(spark):
    input_rows = [(0, "x" * 400), *((n, f"text {n // 3}") for n in range(3, 3_000))]
    rows = assign_shards(make_documents_df(spark, input_rows), 16).collect()
    assert len({(row.text, row.shard) for row in rows}) == 1_000
    assert_balanced(rows, 16)


def test_shards_and_slots_are_ordered_by_key(spark):
    input_rows = [(n * abs(n), generate_text(n, n % 40)) for n in range(-500, 500)]
    docs_df = make_documents_df(spark, input_rows)
    rows = assign_shards(docs_df, 5, key=F.col("doc_id"), part_bytes=5_000).collect()
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [(row.doc_id, row.text) for row in sorted_rows] == input_rows
    assert_balanced(rows, 5)


def test_handles_edge_case_rows(spark):
    rows = assign_shards(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), 16
    ).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_balanced(rows, 16)
    assert_conflicting_columns_preserved(rows, but=["shard", "slot"])


def test_handles_single_row_and_empty_input(spark):
    assert assign_shards(make_documents_df(spark, [(1, None)]), 1).first()[-2:] == (
        0,
        0,
    )
    empty_df = assign_shards(make_documents_df(spark, []), 4)
    assert (
        empty_df.dtypes[-2:] == [("shard", "int"), ("slot", "bigint")]
        and empty_df.isEmpty()
    )


def test_output_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        make_documents_df(spark, [(n, generate_text(n, 9)) for n in range(200)]),
        f"{tmp_path}/out",
        3,
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("out/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 200
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_query_shuffles_once_without_python_udfs(spark, data_dir, corpus):
    result_df = queries.balanced_shards(spark, data_dir)
    plan = get_query_plan(result_df, "simple")
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)

    rows = sorted(result_df.collect())
    expected = [(doc.doc_id, size(doc), crc32(doc.text.encode())) for doc in corpus]
    assert [row[:3] for row in rows] == expected
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert max(
        abs(shard_size - sum(shard_sizes) / 16) for shard_size in shard_sizes
    ) <= max(map(size, corpus))
    assert_contiguous(rows)


def test_shards_and_slots_match_reference_sort(spark, data_dir, corpus):
    def sort_key(doc):
        return xxh64_intdigest(doc.text.encode(), 42) ^ 2**63, doc.doc_id

    actual = queries.balanced_shards(spark, data_dir).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in actual] == [
        doc.doc_id for doc in sorted(corpus, key=sort_key)
    ]

    # With distinct texts and zero tolerance, each shard boundary is the row boundary nearest its target offset.
    docs = sorted({doc.text: doc for doc in corpus}.values(), key=sort_key)
    offsets = np.cumsum([0, *map(size, docs)])
    boundaries = [
        np.abs(offsets - offsets[-1] * shard / 16).argmin() for shard in range(1, 16)
    ]
    shards = enumerate(np.split([doc.doc_id for doc in docs], boundaries))
    expected = [
        (shard, *slot_and_id) for shard, ids in shards for slot_and_id in enumerate(ids)
    ]
    exact_df = assign_shards(
        make_documents_df(spark, [doc[:2] for doc in docs]), 16, tolerance=0
    )
    assert sorted(exact_df.select("shard", "slot", "doc_id").collect()) == expected
