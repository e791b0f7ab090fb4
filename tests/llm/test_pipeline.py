from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.simhash import simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    split_words,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def output(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    # Simulate partial output from a run interrupted during its first stage.
    (output_dir / STAGE_NAMES[0] / "1" / "_temporary").mkdir(parents=True)
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def tables(spark, output):
    return [
        spark.read.parquet(str(max((output / name).iterdir()))).collect()
        for name in STAGE_NAMES
    ]


def test_all_stages_except_last_preserve_columns(tables, corpus):
    assert all(rows[0].__fields__ == corpus[0].__fields__ for rows in tables[:-1])


def test_quality_filter_matches_labels(spark, data_dir, tables):
    retained_ids = {row.doc_id for row in tables[0]}
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) >= 0.99 * len(labels)


def test_boilerplate_line_is_retained_in_one_document(tables):
    before, after = (
        Counter(line for row in rows for line in set(row.text.split("\n")))
        for rows in tables[:2]
    )
    ((line, count),) = before.most_common(1)
    assert count > 20 and after[line] == 1 and set(after) == set(before)
    assert all(row.n_chars == len(row.text) for row in tables[1])


def test_removes_boilerplate_from_corpus_with_four_sources(spark, small_dir):
    # These pages and their licence line are synthetic test data.
    pages = [(n, f"story {n}\nAll rights reserved.", f"site {n}") for n in range(4)]
    docs = make_documents_df(spark, pages)
    rows = sorted(corpus_pipeline.strip_boilerplate(spark, docs, small_dir).collect())
    assert [row.text for row in rows] == [pages[0][1], "story 1", "story 2", "story 3"]


def test_removes_near_duplicates(tables):
    assert set(tables[2]) < set(tables[1])
    fingerprints = [simhash(row.text.encode(), 4) % 2**64 for row in tables[2]]
    assert all(
        (a ^ b).bit_count() > 4
        for n, a in enumerate(fingerprints)
        for b in fingerprints[:n]
    )


def test_mixing_increases_word_count_by_50_percent(tables):
    before, after = (
        sum(len(split_words(row.text)) for row in rows) for rows in tables[2:4]
    )
    assert set(tables[3]) <= set(tables[2]) and after == pytest.approx(
        1.5 * before, rel=0.02
    )


def test_every_copy_is_packed(tables, plain_ids):
    expected, actual = Counter(), Counter()
    for row in tables[3]:
        expected[row.doc_id] += len(plain_ids(row.text))
    for piece in tables[4]:
        actual[piece.doc_id] += piece.length
    assert actual == expected


def test_rerun_reuses_completed_stages(spark, data_dir, output, tables):
    files = sorted(output.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, data_dir, str(output)).count() == len(tables[-1])
    assert sorted(output.rglob("*.parquet")) == files


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", STAGE_NAMES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, rows):
    docs = make_documents_df(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    output_rows = result.collect()
    assert bool(output_rows) == bool(rows)
    if name != STAGE_NAMES[-1]:
        assert result.dtypes == docs.dtypes
        if rows:
            assert_conflicting_columns_preserved(output_rows)
