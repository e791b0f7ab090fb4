from collections import Counter, defaultdict

import duckdb
import pytest

from quayside.llm import line_dedup, queries, sql
from quayside.llm.line_dedup import remove_boilerplate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_query_plan

PAGES = [
    (1, "Accept cookies\nfirst\n\nOur own footer", "a"),
    (2, "second\n\nOur own footer\nOur own footer", "a"),
    (3, " Accept cookies\r\nthird\n\nAccept cookies", "b"),
    (4, "Accept cookies", None),
    (5, "accept cookies\n\nOur own footer", "c"),
]


@pytest.fixture(params=[True, False], ids=["in place", "joined"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(line_dedup, "fits_broadcast", lambda _: request.param)


def collect_deduplicated_text(docs, *args, **options):
    rows = remove_boilerplate(docs, *args, **options).collect()
    return [(row.text, row.removed_lines) for row in sorted(rows)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_threshold_counts_distinct_sites_not_occurrences(spark, either_way, keep_first):
    assert collect_deduplicated_text(
        make_documents_df(spark, PAGES), 3, keep_first=keep_first
    ) == [
        (PAGES[0][1], 0) if keep_first else ("first\n\nOur own footer", 1),
        (PAGES[1][1], 0),
        ("third\n", 2),
        ("", 1),
        (PAGES[4][1], 0),
    ]


def test_lines_near_the_threshold_are_counted_exactly(spark):
    # With 128 registers the estimation error is about 10%, so sketches alone would misclassify these lines.
    site_counts = range(280, 320)
    pages = [
        (n, f"on {n} sites", f"site {n} {site}")
        for n in site_counts
        for site in range(n)
    ]
    text_counts = Counter(
        text
        for text, _ in collect_deduplicated_text(
            make_documents_df(spark, pages), 300, sketch_bits=7
        )
    )
    assert text_counts == {"": sum(range(300, 320))} | {
        f"on {n} sites": n for n in range(280, 300)
    }


def test_keep_first_retains_line_once_with_null_and_duplicate_ids(spark, either_way):
    pages = [(None, f"story {n % 2}\nFooter", f"site {n}") for n in range(6)]
    pages += [(7 if n else None, f"Header\ntale {n}", f"site {n}") for n in range(6)]
    rows = remove_boilerplate(
        make_documents_df(spark, pages), keep_first=True
    ).collect()
    assert Counter(row.doc_id for row in rows if not row.removed_lines) == {
        None: 1,
        7: 1,
    }


def test_query_matches_reference_implementation(spark, data_dir, corpus, either_way):
    sites_by_line, expected = defaultdict(set), []
    for doc in corpus:
        for line in filter(str.strip, doc.text.split("\n")):
            sites_by_line[line.strip()].add(doc.source)
    for doc in corpus:
        lines = doc.text.split("\n")
        content_lines = [line for line in lines if len(sites_by_line[line.strip()]) < 4]
        expected.append(
            (
                doc.doc_id,
                doc.source,
                "\n".join(content_lines),
                len(lines) - len(content_lines),
            )
        )
    assert_same_rows(queries.boilerplate_removal(spark, data_dir), expected)


def test_cleaning_evaluates_udf_once_without_shuffle(spark, small_dir):
    result = queries.boilerplate_removal(spark, small_dir).filter("removed_lines > 0")
    plan = get_query_plan(result, "simple")
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_edge_case_rows(spark, either_way):
    rows = remove_boilerplate(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), 2
    ).collect()
    duplicate_text = generate_text(8, 40)
    expected = [
        (n, "" if text == duplicate_text else text, source)
        for n, text, source in EDGE_CASE_ROWS
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert_conflicting_columns_preserved(rows, but=["removed_lines"])


def test_empty_input(spark):
    assert collect_deduplicated_text(make_documents_df(spark, [])) == []


def test_query_and_reference_sql_remove_line_shared_by_four_sources(spark, tmp_path):
    # These pages and their licence line are synthetic test data.
    pages = [
        (n, f"story {n}\nA quotation\nAll rights reserved.", f"site {n}")
        for n in range(3)
    ]
    pages.append((3, "story 3\nAll rights reserved.", "site 3"))
    make_documents_df(spark, pages).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(n, source, text.rpartition("\n")[0], 1) for n, text, source in pages]
    assert_same_rows(queries.boilerplate_removal(spark, str(tmp_path)), expected)

    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    assert sorted(conn.sql(sql.BOILERPLATE_REMOVAL).fetchall()) == expected


def test_query_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = conn.sql(sql.BOILERPLATE_REMOVAL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.boilerplate_removal(spark, data_dir), expected)
