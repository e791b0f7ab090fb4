"""Tests for operators that split large groups, with thresholds lowered to suit small inputs."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.operators.fill_down import fill_down
from quayside.operators.headers import (
    FIELD_CODES,
    MAX_INLINE_ALIASES,
    is_ambiguous,
    present_fields,
)
from quayside.operators.joins import (
    null_safe_anti_join,
    broadcast_if_small,
    join_summary,
)
from quayside.operators.median import exact_median
from quayside.operators.ordering import sort_with_tiebreakers, with_group_row_numbers
from quayside.operators.ranking import partner_mix, top_k
from quayside.plans.monthly_fact import harmonize_files, harmonize_rows
from quayside.sources.tables import read_table
from tests.support.compare import assert_same_rows, get_query_plan, to_tuples
from tests.support.rows import ALIASES, make_df, make_monthly_row


@pytest.mark.parametrize("chunk_bits", [0, 3, 20])
def test_fill_down_crosses_chunks_but_not_files(spark, chunk_bits):
    rng, rows, expected = random.Random(1), [], []
    for file in "abc":
        last_label = None, None
        for row_idx in sorted(rng.sample(range(400), 120)):
            name = rng.choice([" ", "x", "y"]) if rng.random() < 0.06 else None
            last_label = (name, row_idx) if name else last_label
            rows.append((file, row_idx, name))
            expected.append((file, row_idx, *last_label))
    rng.shuffle(rows)
    sheet_df = spark.createDataFrame(
        rows, "source_file string, row_idx long, name string"
    )
    assert_same_rows(fill_down(sheet_df, "name", chunk_bits), expected)


@pytest.mark.parametrize("sortable_rows", [0, 50, 10**6])
def test_median_is_exact_for_any_sort_threshold(spark, sortable_rows):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "far apart": [1e-17, 1e23],
        "all equal": [2.5] * 40,
        "two heaps": [1.0] * 20 + [2.0] * 20,
        "spread": [rng.lognormvariate(0, 3) for _ in range(501)],
        "crowded": [5 + rng.random() * 1e-4 for _ in range(500)],
        "neighbours": [1 + n * 2**-52 for n in range(30)],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "k string, v double")
    medians = dict(exact_median(df, ["k"], "v", sortable_rows).collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_connected_components_span_long_chains_and_large_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    hub_edges = [(1500, node) for node in range(1000, 1500)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        *hub_edges[:9],
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
    ]
    expected = [(n, 0) for n in range(1, 300)] + [(n, 1000) for n in range(1001, 1501)]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(result_df, [*expected, (2002, 2001)])


@pytest.mark.parametrize(
    ("harmonize", "table"),
    [(harmonize_rows, "extract_rows"), (harmonize_files, "extract_files")],
)
def test_large_alias_table_is_joined_and_matches_inlined_result(
    spark, awkward_dir, harmonize, table
):
    unused_aliases = [
        {"header_text": f"h{n}", "field_name": "hs6"} for n in range(MAX_INLINE_ALIASES)
    ]
    df = read_table(spark, awkward_dir, table)
    columns = [
        "source_file",
        "row_idx",
        *FIELD_CODES,
        F.isnull("layout"),
        present_fields(),
    ]
    inlined_df, joined_df = (
        harmonize(df, make_df(spark, "header_aliases", aliases)).select(
            *columns, is_ambiguous()
        )
        for aliases in (ALIASES, ALIASES + unused_aliases)
    )
    assert "Join" in get_query_plan(joined_df) and "Join" not in get_query_plan(
        inlined_df
    )
    assert_same_rows(joined_df, inlined_df)


def test_broadcasts_only_within_size_limit(spark):
    df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 100))
    assert "ResolvedHint" in get_query_plan(
        broadcast_if_small(df, limit=20_000), "extended"
    )
    assert "ResolvedHint" not in get_query_plan(
        broadcast_if_small(df, limit=10_000), "extended"
    )


def test_join_summary_splits_skewed_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(50_000).withColumn("k", F.least("id", F.lit(500)))
    joined_df = join_summary(df, df.groupBy("k").count(), ["k"])
    assert_same_rows(
        joined_df, [(n, min(n, 500), 1 if n < 500 else 49_500) for n in range(50_000)]
    )
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("sortable_rows", [0, 1000])
@pytest.mark.parametrize("within", [[], ["group"]])
def test_row_numbers_match_for_single_task_and_distributed_sorts(
    spark, configure, within, sortable_rows
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), rng.randrange(3), n) for n in range(300)
    ]
    orderings = {"up": [F.col("size"), F.col("n")], "down": [-F.col("n")]}

    def expected_row_numbers(row: tuple) -> tuple:
        group_rows = [other for other in rows if not within or other[0] == row[0]]
        return sum(r[1:] <= row[1:] for r in group_rows), sum(
            r[2] >= row[2] for r in group_rows
        )

    df = spark.createDataFrame(rows, "group string, size int, n int")
    result_df = with_group_row_numbers(df, within, orderings, sortable_rows)
    assert_same_rows(result_df, [(*row, *expected_row_numbers(row)) for row in rows])


def test_null_safe_anti_join_matches_null_keys(spark):
    incoming_df = spark.createDataFrame(
        [(1, None), (1, ""), (2, None)], "a int, b string"
    )
    stored_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "")], "a int, b string"
    )
    assert_same_rows(
        null_safe_anti_join(incoming_df, stored_df, ["a", "b"]), [(1, ""), (2, None)]
    )


def test_top_k_breaks_ties_by_smaller_key_and_excludes_null_keys(spark):
    totals_df = spark.createDataFrame(
        [("B", 5), (None, 9), ("A", 5), ("C", -1)], "k string, v int"
    )
    assert_same_rows(top_k(totals_df, "k", 1, amount="v"), [("A", 5, 1)])
    assert_same_rows(
        top_k(totals_df, "k", 9, amount="v"), [("A", 5, 1), ("B", 5, 2), ("C", -1, 3)]
    )


def test_other_bucket_includes_null_unranked_and_same_named_partners(spark):
    values = {None: 100, "rest": 50, "A": 20, "B": 3}
    rows = [
        make_monthly_row("2024-01", "E", "850760", *item) for item in values.items()
    ]
    mix_df = partner_mix(make_df(spark, "monthly_trade", rows), "trade_year", 2, "rest")
    assert_same_rows(mix_df, [(2024, "A", 2, 20), (2024, "rest", 3, 153)])


def test_sorting_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None), (2, "b"), (1, "b"), (3, "a")], "n int, k string"
    )
    assert to_tuples(sort_with_tiebreakers(df, ["k"])) == [
        (3, "a"),
        (1, "b"),
        (2, "b"),
        (1, None),
    ]
