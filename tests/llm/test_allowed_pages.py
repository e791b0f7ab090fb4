"""Tests for filtering out blocked pages. All sites and pages are synthetic."""

import pytest

from quayside.llm import queries, url_filter
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "url string, html string, scope int, verdict int"
CANONICAL_LINK = '<link rel="canonical" href="https://spam.test/1">'

BLOCKED_PAGES = [
    *((f"https://spam.test/{number}", "") for number in range(40)),
    *((f"https://news.test/ads/{number}", None) for number in range(40)),
    ("https://news.test/story/copied", CANONICAL_LINK),
    ("https://shop.test/sale", ""),
]
ALLOWED_PAGES = [
    *[("https://news.test/story/own", "x" * 100_000)] * 2,
    ("https://news.test/adsorption", ""),
    ("https://shop.test/sale/terms", ""),
    ("spam.test/no-scheme", CANONICAL_LINK),
    ("", None),
    (None, CANONICAL_LINK),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(
        [(*page, 1, 2) for page in BLOCKED_PAGES + ALLOWED_PAGES], PAGE_SCHEMA
    )


@pytest.fixture
def rules(spark):
    blocked = ["spam.test", "news.test/ads/", "shop.test"]
    return url_filter.build_rule_table(spark, block=blocked, allow=["shop.test/sale/"])


def test_blocked_site_or_directory_collapses_to_one_scope(pages, rules):
    verdicts_df = url_filter.classify_pages(pages, rules).select("url", "verdict")
    assert [
        sorted(r.scope for r in s.collect())
        for s in url_filter.get_blocked_scopes(verdicts_df)
    ] == [
        ["spam.test"],
        ["news.test/ads"],
        ["https://news.test/story/copied", "https://shop.test/sale"],
    ]


@pytest.mark.parametrize("fits", [True, False])
def test_shuffles_pages_only_when_scopes_exceed_broadcast_limit(
    pages, rules, configure, monkeypatch, fits
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(url_filter, "fits_broadcast", lambda _: fits)
    allowed_df = url_filter.filter_allowed_pages(pages, rules)
    plan = allowed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange hashpartitioning" not in plan
    ) == fits and allowed_df.schema == pages.schema
    assert_same_rows(allowed_df, [(*page, 1, 2) for page in ALLOWED_PAGES])


def test_empty_input(pages, rules):
    assert url_filter.filter_allowed_pages(pages.limit(0), rules).isEmpty()


def test_filter_returns_pages_with_allow_verdict(spark, data_dir):
    rules = url_filter.build_rule_table(
        spark, block=queries.BLOCKED_URLS, allow=queries.ALLOWED_URLS
    )
    actual_df = url_filter.filter_allowed_pages(
        queries.read_pages(spark, data_dir), rules
    )
    expected_df = queries.page_verdicts(spark, data_dir).filter("verdict = 'allow'")
    assert_same_rows(actual_df.select("page_id"), expected_df.select("page_id"))
