"""Column expressions for parsing URLs and the HTML tags that declare a page's aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.columns import ascii_lower, let

# Host, path and query of a URL.
URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*+:"

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid)="

# Tags that can declare an alias. Comments and scripts are matched only to skip their contents.
HTML_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lower-cased host (first ``://`` up to ``/``, ``?`` or ``#``), or empty."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def domain_suffixes(host: Column, max_depth: int) -> Column:
    """Return the domain suffixes of ``host``, including itself, with up to ``max_depth`` labels."""

    def get_suffix(depth: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -depth)

    n_labels = F.regexp_count(host, F.lit(r"\.")) + 1
    return F.transform(
        F.sequence(F.lit(1), F.least(n_labels, F.lit(max_depth))), get_suffix
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.when(path.contains("/."), F.array_join(resolved_segments, "/")).otherwise(
        path
    )


def normalize_url(url: Column) -> Column:
    """Return the normalized form shared by equivalent URLs, or null if there is no host.

    Removes the scheme, user info, default port, trailing dot in the host, dot segments, tracking
    parameters and fragment. An empty path becomes ``/``.
    """
    host = F.regexp_replace(
        extract_host(url), r"(?s)^.*@|\.?(?::(?:80|443)?)?\z|\.(?=:\d+\z)", ""
    )
    path = F.coalesce(
        F.nullif(let(extract_path(url), _remove_dot_segments), F.lit("")), F.lit("/")
    )
    parameters = F.split(F.substr(_extract_url_part(url, 3), F.lit(2)), "&")
    query = F.array_join(
        F.filter(parameters, lambda param: ~param.rlike(TRACKING_PARAM_PATTERN)), "&"
    )
    resource = F.concat_ws("?", path, F.nullif(query, F.lit("")))
    return F.concat(F.lit("://"), F.nullif(host, F.lit("")), resource)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL. Dot segments are preserved."""

    def append_to_base(prefix_pattern: str) -> Column:
        return F.concat(
            F.regexp_extract(base, f"(?s)^.*?{prefix_pattern}", 0), reference
        )

    directory = F.regexp_extract(extract_path(base), "(?s)^(.*)/", 1)
    origin = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    return (
        F.when(reference.rlike(SCHEME_PATTERN), reference)
        .when(reference.startswith("//"), append_to_base(":(?=//)"))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.startswith("?"), append_to_base("://[^?#]*"))
        .when(reference.rlike(r"^(?:#|\z)"), append_to_base("://[^#]*"))
        .otherwise(F.concat(origin, directory, F.lit("/"), reference))
    )


def extract_alias_tags(html: Column) -> Column:
    """Return a page's ``link``, ``meta`` and ``base`` tags, without their angle brackets."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(HTML_TAG_PATTERN), 1), "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+)""", 1
    )
    return F.replace(F.btrim(value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&"))


def _find_first_tag(
    tags: Column, tag_name: str, attribute: str, value_pattern: str
) -> Column:
    def is_match(tag: Column) -> Column:
        return tag.rlike(f"(?i)^{tag_name}") & _extract_attribute(tag, attribute).rlike(
            f"(?i){value_pattern}"
        )

    return F.get(F.filter(tags, is_match), 0)


def resolve_base_url(url: Column, tags: Column) -> Column:
    """Return the base URL for relative links: the ``base`` tag if present, else the page URL."""
    base_href = _extract_attribute(_find_first_tag(tags, "base", "href", "."), "href")
    return F.coalesce(
        let(base_href, lambda reference: resolve_url(url, reference)), url
    )


def extract_alias_targets(tags: Column) -> Column:
    """Return the unresolved targets of a page's first canonical link and first refresh redirect."""
    canonical = _extract_attribute(
        _find_first_tag(tags, "link", "rel", r"(?<!\S)canonical(?!\S)"), "href"
    )
    refresh = _extract_attribute(
        _find_first_tag(tags, "meta", "http-equiv", "^refresh$"), "content"
    )
    target = F.regexp_extract(
        refresh, r"""(?is)^[\d.]++[\s;,]++(?:url\s*=\s*)?["']?(.*)""", 1
    )
    return F.filter(F.array(canonical, target), lambda reference: reference != "")
