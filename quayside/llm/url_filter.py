"""Filter pages by URL, regardless of the alias under which they were fetched.

Rules match URLs by host and path. Redirects and canonical links then group normalized URLs into
alias classes (connected components). A block propagates to the members of its class that match no
rule, unless some member is explicitly allowed.

Pages are classified in their existing partitions, and their HTML is read once. Only URLs with
aliases get a class to join, so a page without links adds no shuffle or broadcast data.

If the rules are too large to broadcast, or one host has too many, each distinct URL is instead
joined to the rules on its host suffixes and path prefixes, with the same result.
"""

from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import urls
from quayside.llm.columns import ascii_lower, unique_column_name
from quayside.operators.components import connected_components
from quayside.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_summary,
    materialize_for_join,
)
from quayside.storage import checkpointed

# Conflicting verdicts resolve to the minimum, so "allow" takes precedence.
ALLOW, BLOCK = "allow", "block"

VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "alias_rule", "alias_class")

# Limits for broadcast matching, which scans every rule of a URL's domains and joins once per depth.
TRIED_RULES = 256
MAX_PROBED_DEPTHS = 8


def build_rule_table(
    spark: SparkSession, *, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Build a ``rule, verdict`` table from lists of rules such as ``example.com/ads/``."""
    by_verdict = {BLOCK: block, ALLOW: allow}
    rows = [
        {"rule": rule, "verdict": verdict}
        for verdict in by_verdict
        for rule in by_verdict[verdict]
    ]
    schema = pa.schema({"rule": pa.string(), "verdict": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for the canonical links and refresh redirects in ``html``."""
    url, tags = F.col("url"), F.col("tags")
    return (
        pages.select("url", urls.extract_alias_tags(F.col("html")).alias("tags"))
        .withColumn("reference", F.explode(urls.extract_alias_targets(tags)))
        .withColumn("base", urls.resolve_base_url(url, tags))
        .select(
            "url", urls.resolve_url(F.col("base"), F.col("reference")).alias("target")
        )
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Validate the rules and reduce them to one ``verdict`` per ``domain`` and path ``prefix``."""
    rule, verdict = F.col("rule"), F.col("verdict")
    error_message = F.format_string(
        "The rule %s must allow or block, not %s.", rule, verdict
    )
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(error_message)
    )
    domain = ascii_lower(F.substring_index(rule, "/", 1)).alias("domain")
    prefix = F.regexp_extract(rule, "(?s)/.*", 0).alias("prefix")
    non_null_rules = rules.select("rule", "verdict").dropna()
    return checkpointed(
        non_null_rules.groupBy(domain, prefix).agg(
            F.min(validated_verdict).alias("verdict")
        )
    )


def _spellings() -> dict[str, Column]:
    """Return host and path of the raw (``written``) and normalized, portless (``tidied``) URL."""

    def build_variant(host: Column, url: Column) -> Column:
        return F.struct(
            F.nullif(host, F.lit("")).alias("host"),
            urls.extract_path(url).alias("path"),
        )

    url = F.col("url")
    normalized_url = F.col("address")
    hostname = F.regexp_replace(urls.extract_host(normalized_url), r":\d+\z", "")
    return {
        "written": build_variant(urls.extract_host(url), url),
        "tidied": build_variant(hostname, normalized_url),
    }


def _rule_match_struct() -> Column:
    """Build a rule and verdict struct, ordered so that the minimum match takes precedence."""
    rule = F.concat("domain", "prefix")
    return F.struct((-F.length(rule)).alias("brevity"), "verdict", rule.alias("rule"))


def _match_rules_by_broadcast(
    rows: DataFrame, rules: DataFrame, depths: list[int]
) -> DataFrame:
    """Broadcast each domain's rules as a sorted array and take the first match for each URL."""
    entry = F.struct(_rule_match_struct().alias("ruling"), "prefix")
    domain_rules = checkpointed(
        rules.groupBy("domain").agg(F.sort_array(F.collect_list(entry)))
    )
    domain_rules = F.broadcast(domain_rules.toDF("domain", "listed"))
    matches = F.filter(
        "listed", lambda rule: F.col("spelling.path").startswith(rule["prefix"])
    )
    for name, variant in _spellings().items():
        rows = rows.withColumns({"spelling": variant, name: F.lit(None)})
        for depth in depths:
            join_condition = F.substring_index("spelling.host", ".", -depth) == F.col(
                "domain"
            )
            best_match = F.least(name, F.get(matches, 0)["ruling"])
            rows = (
                rows.join(domain_rules, join_condition, "left")
                .withColumn(name, best_match)
                .drop("domain", "listed")
            )
    return rows.drop("spelling")


def _match_rules_by_join(
    rows: DataFrame, rules: DataFrame, depths: list[int]
) -> DataFrame:
    """Join distinct URLs to rules on domain and path prefix, using each domain's prefix lengths."""
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    variants = _spellings()
    domain_keys = (
        rows.select("url", "address")
        .distinct()
        .withColumns(variants)
        .withColumn("spelling", F.explode(F.array_distinct(F.array(*variants))))
        .withColumns({name: F.col(name) == F.col("spelling") for name in variants})
        .select("url", *variants, "spelling.*")
        .filter(F.col("host").isNotNull())
        .withColumn(
            "domain", F.explode(urls.domain_suffixes(F.col("host"), max(depths)))
        )
    )
    prefix_keys = (
        join_summary(domain_keys, materialize_for_join(prefix_lengths), ["domain"])
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("path"))
        .select("url", *variants, "domain", F.left("path", "length").alias("prefix"))
    )
    matches = join_summary(prefix_keys, broadcast_if_small(rules), ["domain", "prefix"])
    best_matches = (
        F.min(F.when(F.col(name), _rule_match_struct())).alias(name)
        for name in variants
    )
    return join_summary(
        rows,
        materialize_for_join(matches.groupBy("url").agg(*best_matches)),
        ["url"],
        "left",
    )


def _build_rule_matcher(rules: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``address`` and the ``written`` and ``tidied`` rule matches."""
    rules, depth = _parse_rules(rules), F.size(F.split("domain", r"\."))
    rule_counts = rules.groupBy("domain").count()
    max_rules, depths = rule_counts.agg(
        F.zeroifnull(F.max("count")), F.collect_set(depth)
    ).first()
    use_broadcast = (
        max_rules <= TRIED_RULES
        and len(depths) <= MAX_PROBED_DEPTHS
        and fits_broadcast(rules)
    )
    match_rules = _match_rules_by_broadcast if use_broadcast else _match_rules_by_join
    normalized_url = urls.normalize_url(F.col("url"))
    return lambda rows: match_rules(
        rows.withColumn("address", normalized_url), rules, sorted(depths) or [1]
    )


def _resolve_aliases(url_matches: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``address``, its ``alias_class`` and the rule match ``shared`` by that class.

    Covers only the addresses where these can matter: those linked to another address, and those
    that match a rule in only one of their URL variants.
    """
    endpoints = (urls.normalize_url(F.col(name)).alias(name) for name in links.columns)
    components = connected_components(links.select(*endpoints))
    members = components.union(
        components.select("root").distinct().select("root", "root")
    )
    members = checkpointed(members.toDF("address", "root"))

    direct_match = F.coalesce("written", "tidied")
    class_matches = checkpointed(
        join_summary(url_matches, broadcast_if_small(members), ["address"], "left")
        .filter(
            direct_match.isNotNull()
            & (F.col("root").isNotNull() | F.col("tidied").isNull())
        )
        .groupBy(F.coalesce("root", "address").alias("root"))
        .agg(F.min(direct_match.dropFields("brevity")).alias("shared"))
        .filter(F.col("root").isNotNull())
    )
    # A root is its own class id, so it needs a row only if there is a rule match to propagate.
    non_roots = join_summary(
        components, broadcast_if_small(class_matches), ["root"], "left"
    )
    aliases = non_roots.select("node", "root", "shared").union(
        class_matches.select("root", "*")
    )
    return aliases.toDF("address", "alias_class", "shared")


def _with_verdicts(rows: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` and some intermediate columns to ``rows``, based on their ``url``."""
    match_rules = _build_rule_matcher(rules)
    links = checkpointed(links.dropna())
    all_urls = rows.select("url").union(
        links.select(F.explode(F.array(*links.columns)))
    )
    aliases = materialize_for_join(_resolve_aliases(match_rules(all_urls), links))
    inherited_rule = F.coalesce("tidied.rule", "shared.rule")
    return join_summary(match_rules(rows), aliases, ["address"], "left").withColumns(
        {
            "host": urls.extract_host(F.col("url")),
            "path": urls.extract_path(F.col("url")),
            "rule": F.col("written.rule"),
            "verdict": F.coalesce(
                "written.verdict", "tidied.verdict", "shared.verdict", F.lit(ALLOW)
            ),
            "alias_rule": F.when(F.col("written").isNull(), inherited_rule),
            "alias_class": F.coalesce("alias_class", "address"),
        }
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host, path, rule, verdict, alias_rule, alias_class`` to pages with a ``url``.

    ``rules`` has a ``rule`` (a host with an optional path) and its ``verdict``. A rule matches its
    host and all subdomains if the URL's path starts with the rule's. The longest match becomes the
    page's ``rule`` and determines the verdict; on a tie, allow takes precedence.

    A page with no match falls back to its normalized URL (:func:`~urls.normalize_url`), then to its
    aliases. Aliases are all URLs connected to it, transitively and in either direction, by
    ``redirects`` (``url, target``, as logged by a crawler) or by tags in the optional ``html``
    column. They need not appear in ``pages``. The page is allowed if a rule allows any alias,
    otherwise blocked if a rule blocks any, and allowed by default. ``alias_rule`` is the fallback
    rule that applied, and ``alias_class`` is the smallest normalized URL among the aliases.

    All rows are returned, including duplicates. A URL that is null or has no ``://`` has an empty
    host and path and no aliases, and is allowed. HTML is never truncated; null or empty HTML has no
    links. Rules and redirects containing nulls are skipped. Existing columns with an output name
    are overwritten, others pass through, and empty input gives empty output.
    """
    with_html = (
        pages if "html" in pages.columns else pages.withColumn("html", F.lit(""))
    )
    links = extract_alias_links(with_html).filter(F.col("url") != F.col("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))

    # Temporarily rename the input columns to avoid collisions with intermediate columns.
    temp_cols = [f"column_{index}" for index in range(len(pages.columns))]
    classified = _with_verdicts(
        pages.select("*", "url").toDF(*temp_cols, "url"), links, rules
    )
    struct_col = unique_column_name(pages, "judged")
    restored = classified.select(*temp_cols, F.struct(*VERDICT_COLUMNS)).toDF(
        *pages.columns, struct_col
    )
    return restored.withColumns(
        {name: F.col(struct_col)[name] for name in VERDICT_COLUMNS}
    ).drop(struct_col)


def _url_scopes(url: Column) -> list[Column]:
    """Return a URL's scopes from widest to narrowest: host, top-level directory and full URL."""
    host = urls.extract_host(url)
    return [
        host,
        F.concat(host, F.substring_index(urls.extract_path(url), "/", 2)),
        url,
    ]


def get_blocked_scopes(classified: DataFrame) -> list[DataFrame]:
    """Return the hosts, top-level directories and URLs with only blocked pages, as ``scope``.

    Together they cover exactly the blocked pages, each by the widest possible scope.
    """
    blocked_scopes = []
    all_blocked = F.every(F.col("verdict") == BLOCK).alias("is_closed")
    for scope in _url_scopes(F.col("url")):
        scopes = classified.groupBy(scope.alias("scope")).agg(all_blocked)
        blocked_scopes.append(checkpointed(scopes.filter("is_closed").select("scope")))
        classified = classified.join(
            broadcast_if_small(blocked_scopes[-1]), scope == F.col("scope"), "anti"
        )
    return blocked_scopes


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`classify_pages` allows, with all columns unchanged.

    Verdicts are aggregated by :func:`get_blocked_scopes`, so a blocked site is one row regardless
    of its page count. If the scopes can be broadcast, the pages are filtered without a shuffle;
    otherwise they are shuffled once, by URL. Duplicate rows and rows with a null URL are kept, and
    empty input gives empty output.
    """
    classified = checkpointed(
        classify_pages(pages, rules, redirects).select("url", "verdict")
    )
    blocked_scopes = get_blocked_scopes(classified)
    scope_col = unique_column_name(pages, "scope")
    if not fits_broadcast(reduce(DataFrame.union, blocked_scopes)):
        # As in ``join_summary``, wrapping the join key in a struct lets Spark split skewed URLs.
        blocked_urls = (
            classified.filter(F.col("verdict") == BLOCK)
            .distinct()
            .select(F.struct("url"))
        )
        return pages.join(
            blocked_urls.toDF(scope_col), F.struct("url") == F.col(scope_col), "anti"
        )
    for scope, blocklist in zip(_url_scopes(F.col("url")), blocked_scopes):
        pages = pages.join(
            F.broadcast(blocklist.toDF(scope_col)), scope == F.col(scope_col), "anti"
        )
    return pages
