"""Tests for URL filtering. All sites, pages and usernames are fictitious."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quayside.llm import queries, url_filter, urls
from quayside.operators import components, joins
from quayside.storage import checkpointed
from tests.llm.plain_versions import (
    split_host_and_path,
    find_longest_matching_rule,
    classify_urls,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_query_plan

RULES = {"bad.test": "block", "bad.test/open/": "allow", "good.test/": "allow"}


@pytest.fixture(params=[url_filter.TRIED_RULES, -1], ids=["in place", "by joins"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(url_filter, "TRIED_RULES", request.param)


def run_url_filter(spark, pages, rules=RULES, redirects=()):
    rows = (
        list(pages.items())
        if isinstance(pages, dict)
        else [(url, None) for url in pages]
    )
    return url_filter.classify_pages(
        with_conflicting_columns(
            spark.createDataFrame(rows, "url string, html string")
        ),
        spark.createDataFrame(list(rules.items()), "rule string, verdict string"),
        spark.createDataFrame(list(redirects), "url string, target string"),
    )


def collect_blocked_urls(pages_df) -> set[str]:
    return {row.url for row in pages_df.filter("verdict = 'block'").collect()}


def test_block_propagates_through_redirect_chains_and_cycles_unless_alias_is_allowed(
    spark,
):
    a, b, c, d, e, f = (f"http://{name}.test/" for name in "abcdef")
    blocked_url = "http://bad.test/1"
    blocked_subdomain_url = "http://x.bad.test/2"
    allowed_url = "http://good.test/"
    redirects = [
        (a, b),
        (b, c),
        (c, a),
        (c, blocked_url),
        (d, blocked_subdomain_url),
        (d, allowed_url),
        (e, f),
    ]
    redirects += [(None, e), (f, None)]
    result_df = run_url_filter(
        spark, [a, b, d, e, blocked_subdomain_url, allowed_url], redirects=redirects
    )
    assert_same_rows(
        result_df.select("url", "rule", "verdict", "alias_rule"),
        [
            (a, None, "block", "bad.test"),
            (b, None, "block", "bad.test"),
            (d, None, "allow", "good.test/"),
            (e, None, "allow", None),
            (blocked_subdomain_url, "bad.test", "block", None),
            (allowed_url, "good.test/", "allow", None),
        ],
    )


def test_extracts_links_from_tags_and_ignores_comments_scripts_and_anchors(spark):
    canonical_link = '<link rel="canonical" href="http://bad.test/x">'
    alias_html = [
        canonical_link,
        "<LINK\nHREF=//bad.test/x REL=Canonical>",
        "<link data-href='/x' rel='alternate canonical' href=' https://bad.test/?a=1&amp;b=2 '/>",
        '<meta content="0; URL=\'http://bad.test/\'" http-equiv="Refresh">',
        '<base href="http://bad.test/open/"><link rel="canonical" href="../x">',
        f"<!-- old --><script>1 < 2</script>{'<p>filler</p>' * 200_000}{canonical_link}",
    ]
    non_alias_html = [
        None,
        "",
        f"<!-- {canonical_link} --><script>write('{canonical_link}')</script><!-- {canonical_link}",
        '<a rel="canonical" href="http://bad.test/"><link rel="icon" href="http://bad.test/">',
        '<meta http-equiv="refresh" content="30"><link rel="canonical">',
        "<link " * 100_000,
    ]
    pages = {
        f"http://site.test/{n}": html
        for n, html in enumerate(alias_html + non_alias_html)
    }
    assert collect_blocked_urls(
        run_url_filter(spark, pages, {"bad.test": "block"})
    ) == {*list(pages)[: len(alias_html)]}


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://h.test/a/b/c?q=1#top", "https://h.test", "http://h.test/a/"]
    references = "g ./g g/ /g //o.test/g ?y #s . .. ../g ../../../../g g/./h/../i http://o.test/x"
    pairs = [
        (base, reference) for base in bases for reference in ["", *references.split()]
    ]
    rows = [(*pair, urljoin(*pair)) for pair in pairs]
    df = spark.createDataFrame(rows, ["base", "ref", "url"])
    resolved_url = urls.normalize_url(urls.resolve_url(F.col("base"), F.col("ref")))
    assert (
        df.filter(~resolved_url.eqNullSafe(urls.normalize_url(F.col("url")))).collect()
        == []
    )


def test_rule_propagates_to_equivalent_urls_without_links(spark, either_way):
    matching_url, equivalent_url, unrelated_url = (
        "http://h.test/ads/../a",
        "https://h.test/a#top",
        "http://h.test/b",
    )
    result_df = run_url_filter(
        spark, [matching_url, equivalent_url, unrelated_url], {"h.test/ads/": "block"}
    )
    assert_same_rows(
        result_df.select("url", "rule", "verdict", "alias_rule", "alias_class"),
        [
            (matching_url, "h.test/ads/", "block", None, "://h.test/a"),
            (equivalent_url, None, "block", "h.test/ads/", "://h.test/a"),
            (unrelated_url, None, "allow", None, "://h.test/b"),
        ],
    )


def test_broadcasts_only_aliases_and_does_not_shuffle_pages(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    checkpoint_row_counts = []

    def checkpoint_and_record_count(df):
        checkpoint_row_counts.append((df := checkpointed(df)).count())
        return df

    for module in (url_filter, components, joins):
        monkeypatch.setattr(module, "checkpointed", checkpoint_and_record_count)
    # Each page has a self-referencing canonical link, as most pages on the web do.
    page_urls = [
        f"http://{site}.test/{n}"
        for site in ("bad", "good", "other")
        for n in range(100)
    ]
    pages = {url: f'<link rel="canonical" href="{url}">' for url in page_urls}
    result_df = run_url_filter(
        spark, pages, redirects=[("http://other.test/0", "http://bad.test/0")]
    )
    assert (
        "Exchange hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert len(collect_blocked_urls(result_df)) == 101 and max(
        checkpoint_row_counts
    ) == len(RULES)


def test_blocks_unnormalized_variants_of_blocked_urls(spark, either_way):
    evasive_urls = [
        "http://spam.test",
        "http://me@SPAM.test.:443/",
        "http://spam.test:8080/x",
        "http://host.test/news/../ads/1",
        "https://moved.test/1?utm_source=feed#top",
    ]
    allowed_urls = [
        "http://moved.test/1?page=2",
        "http://spam.test@host.test/",
        "http://notspam.test/",
    ]
    rules = {"spam.test/": "block", "host.test/ads/": "block"}
    result_df = run_url_filter(
        spark,
        evasive_urls + allowed_urls,
        rules,
        [("http://moved.test/1", "http://spam.test/")],
    )
    assert (
        collect_blocked_urls(result_df) == {*evasive_urls}
        and result_df.filter("rule IS NOT NULL").isEmpty()
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_graph_with_hub_and_long_chain_matches_brute_force(
    spark, monkeypatch, broadcast
):
    for module in (joins, url_filter):
        monkeypatch.setattr(module, "fits_broadcast", lambda *_: broadcast)
    rng = random.Random(broadcast)

    def generate_host_and_path(num_labels: int, path_length: int) -> str:
        host = rng.choices("abcd", k=num_labels)
        path = rng.choices("xy/", k=path_length)
        return f"{'.'.join(host)}/{''.join(path)}"

    rule_patterns = (
        generate_host_and_path(rng.randint(2, 3), rng.randint(1, 3)) for _ in range(40)
    )
    rules = {
        rule: rng.choice(["allow", "block", "block"]) for rule in rule_patterns
    } | RULES
    pages = [
        f"http://{generate_host_and_path(rng.randint(1, 4), 3)}{n}" for n in range(600)
    ]
    chain = [f"http://chain.test/{n}" for n in rng.sample(range(100), 100)]
    spokes = [f"http://spoke.test/{n}" for n in range(350)]
    redirects = [tuple(rng.sample(pages, 2)) for _ in range(250)]
    redirects += [*zip(chain, [*chain[1:], "http://bad.test/end"])]
    redirects += [(spoke, "http://bad.test/hub") for spoke in spokes]
    pages += chain + spokes

    verdicts = classify_urls(pages, redirects, rules)
    expected = [
        (url, find_longest_matching_rule(url, rules), verdict)
        for url, verdict in zip(pages, verdicts)
    ]
    assert_same_rows(
        run_url_filter(spark, pages, rules, redirects).select("url", "rule", "verdict"),
        expected,
    )


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(
    spark, either_way
):
    pages = [
        None,
        None,
        "",
        "bad.test/x",
        "://",
        "x://BAD.test?q=/open/",
        "http://ÄB.test/É#://z",
    ]
    pages += ["http://bad.test/open/\n"] * 2 + [
        f"http://{'a.' * 50_000}bad.test/{'b' * 200_000}"
    ]
    actual = run_url_filter(
        spark, pages, RULES | {None: "block", "test": None}
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected_matches = [(url, find_longest_matching_rule(url, RULES)) for url in pages]
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        [
            (url, *split_host_and_path(url), rule, RULES.get(rule, "allow"))
            for url, rule in expected_matches
        ],
    )


def test_allow_rule_wins_ties_and_stale_columns_are_replaced(spark, either_way):
    rules_df = url_filter.build_rule_table(
        spark, block=["a.test/", "B.test/"], allow=["test/xy", "b.test/"]
    )
    rows = [
        (f"http://{host_and_path}", "old", 1)
        for host_and_path in ("a.test/xy", "b.test/")
    ]
    pages_df = spark.createDataFrame(rows, "url string, verdict string, judged int")
    result_df = url_filter.classify_pages(pages_df, rules_df).select(
        "rule", "verdict", "judged"
    )
    assert_same_rows(result_df, [("test/xy", "allow", 1), ("b.test/", "allow", 1)])


def test_handles_empty_pages_or_rules_and_rejects_unknown_verdict(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert not collect_blocked_urls(run_url_filter(spark, ["http://bad.test/"], {}))
    with pytest.raises(SparkRuntimeException, match="must allow or block"):
        run_url_filter(spark, [], {"bad.test": "deny"})


def test_query_matches_reference_without_python_udfs(spark, data_dir, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_query_plan(df))
        return checkpointed(df)

    for module in (url_filter, components, joins):
        monkeypatch.setattr(module, "checkpointed", record_plan_and_checkpoint)
    result_df = record_plan_and_checkpoint(queries.page_verdicts(spark, data_dir))
    assert not any(keyword in plan for plan in plans for keyword in ("Python", "Arrow"))

    rules = dict.fromkeys(queries.BLOCKED_URLS, "block")
    rules |= dict.fromkeys(queries.ALLOWED_URLS, "allow")
    expected = [
        (
            page_id,
            *split_host_and_path(url),
            rule := find_longest_matching_rule(url, rules),
            rules.get(rule, "allow"),
        )
        for page_id, url in queries.read_pages(spark, data_dir)
        .select("page_id", "url")
        .collect()
    ]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
