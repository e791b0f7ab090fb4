"""Tests for spelling variant grouping. The misspellings are intentional test data."""

import random

import pytest

from quayside.llm import spelling
from tests.llm.plain_versions import (
    count_frequent_words,
    tokenize_letters,
    group_spelling_variants,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_query_plan


def run_group_variants(spark, counts, **options):
    rows = list(counts.items()) if isinstance(counts, dict) else counts
    counts_df = spark.createDataFrame(rows, "word string, n long")
    return spelling.group_variants(with_conflicting_columns(counts_df), **options)


def test_resolves_canonical_forms_with_chains_and_ties(spark):
    counts = dict(battery=500, batery=100, baterry=7, lattery=101, cattery=500, zinc=1)
    assert_same_rows(
        run_group_variants(spark, counts),
        [
            ("battery", None, "battery", 500, 3, None),
            ("cattery", None, "cattery", 500, 2, None),
            ("lattery", None, "lattery", 101, 2, None),
            ("batery", "battery", "battery", 100, 2, 500),
            ("baterry", "batery", "battery", 7, 1, 100),
            ("zinc", None, "zinc", 1, 0, None),
        ],
    )
    tied_row = (
        run_group_variants(spark, counts, min_ratio=2)
        .filter("word = 'lattery'")
        .first()
    )
    assert tied_row.form == "battery"


@pytest.mark.parametrize("spelled_length", [64, 3, 0])
def test_dense_vocabulary_matches_brute_force(spark, monkeypatch, spelled_length):
    monkeypatch.setattr(spelling, "SPELLED_LENGTH", spelled_length)
    rng = random.Random(spelled_length)
    words = ("".join(rng.choices("aab$ÿ😀", k=rng.randrange(7))) for _ in range(900))
    counts = {word: 3 ** rng.randrange(8) for word in words}
    assert_same_rows(run_group_variants(spark, counts), group_spelling_variants(counts))


def test_handles_very_long_words_in_linear_space(spark):
    word = generate_text(1, 12_000).replace(" ", "")
    variants = [word[1:], word + "é", word[:30_000] + "q" + word[30_001:], word[1:-1]]
    counts = {word: 50, "x" * 40_000: 9, "x" * 40_001: 1} | dict.fromkeys(variants, 5)
    assert_same_rows(run_group_variants(spark, counts), group_spelling_variants(counts))


def test_sums_duplicate_word_counts_and_ignores_nulls(spark):
    rows = [("anode", 3), ("anode", 3), ("anod", 1), (None, 9), ("anodes", None)]
    expected = [
        ("anode", None, "anode", 6, 1, None),
        ("anod", "anode", "anode", 1, 1, 6),
    ]
    assert_same_rows(run_group_variants(spark, rows), expected)


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ÉCLAIRS Éclairs éclairs ÷Cobalt×1Nickel_nickelĀ " * 5),
    ]
    words_df = spelling.extract_words(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    counts = count_frequent_words(
        token for _, text, *_ in rows for token in tokenize_letters(text)
    )
    assert (counts["Éclairs"], counts["éclairs"], counts["nickel"]) == (10, 5, 10)
    result_df = spelling.group_variants(spelling.build_vocabulary(words_df))
    assert_same_rows(result_df, group_spelling_variants(counts))
    assert "Python" not in get_query_plan(words_df)


def test_handles_empty_input(spark):
    counts_df = spelling.build_vocabulary(
        spelling.extract_words(make_documents_df(spark, []))
    )
    assert spelling.group_variants(counts_df).isEmpty()


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="above 1"):
        run_group_variants(spark, {"a": 1}, min_ratio=1)
