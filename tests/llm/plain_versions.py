"""Naive reference implementations of the spelling, URL and conversation operators."""

import re
from collections import Counter
from functools import cache
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def tokenize_letters(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", ascii_lower(text or ""))


def are_within_one_edit(left: str, right: str) -> bool:
    short, long = sorted((left, right), key=len)
    if len(long) - len(short) > 1 or left == right:
        return False
    prefix_len = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return short[prefix_len + (len(short) == len(long)) :] == long[prefix_len + 1 :]


def group_spelling_variants(counts: dict[str, int], ratio: float = 5) -> list[tuple]:
    """Return ``word, form, root, n, n_near, form_n`` tuples by comparing all pairs of words."""
    neighbors = {
        word: [other for other in counts if are_within_one_edit(word, other)]
        for word in counts
    }
    forms = {}
    for word in filter(neighbors.get, counts):
        best = min(neighbors[word], key=lambda other: (-counts[other], other))
        if counts[best] >= ratio * counts[word]:
            forms[word] = best

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def count_frequent_words(words) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


def split_host_and_path(url: str | None) -> tuple[str, str]:
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return ascii_lower(host), slash + path


def find_longest_matching_rule(url: str | None, rules: dict[str, str]) -> str | None:
    host, path = split_host_and_path(url)

    def matches_url(rule: str) -> bool:
        domain, prefix = split_host_and_path(f"://{rule}")
        return f".{host}".endswith(f".{domain}") and path.startswith(prefix)

    return min(
        filter(matches_url, rules),
        key=lambda rule: (-len(rule), rules[rule], rule),
        default=None,
    )


def classify_urls(
    urls: list, links: list[tuple], rules: dict[str, str], normalize=str
) -> list[str]:
    """Return the verdict for each URL. ``normalize`` maps a URL to its canonical form."""
    all_urls = {*urls, *(endpoint for link in links for endpoint in link)}
    components = {normalize(url): {normalize(url)} for url in all_urls}
    for src, dst in links:
        smaller, larger = sorted(
            (components[normalize(src)], components[normalize(dst)]), key=len
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    rule_verdicts = {
        url: rules.get(find_longest_matching_rule(url, rules)) for url in all_urls
    }
    component_verdicts = {
        (id(components[normalize(url)]), verdict)
        for url, verdict in rule_verdicts.items()
    }

    def get_component_verdict(url: str) -> str:
        verdicts = (
            v
            for v in ("allow", "block")
            if (id(components[normalize(url)]), v) in component_verdicts
        )
        return next(verdicts, "allow")

    return [rule_verdicts[url] or get_component_verdict(url) for url in urls]


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    """Return the first fault for each ``role, text`` turn, or None if it has none."""
    faults = []
    for i, (_, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            faults.append("blank")
        elif turns[i] in turns[:i]:
            faults.append("duplicate")
        else:
            faults.append(None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated")
    return faults


def get_role_initial(role: str | None) -> str:
    return (role or "?")[0]


def find_min_cost_repair(
    turns: list[tuple], costs: tuple = (3, 4, 3, 3)
) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and repaired turns, using exhaustive search."""
    faults, (relabel_cost, delete_cost, insert_cost, truncation_cost) = (
        find_turn_faults(turns),
        costs,
    )

    @cache
    def search(i: int, roles: str, insert_count: int) -> tuple | None:
        if not any(
            VALID_ROLES_PATTERN.fullmatch(roles + suffix) for suffix in ("", "a", "ua")
        ):
            return None
        candidates = (
            [(0, "", ())]
            if i == len(turns) and VALID_ROLES_PATTERN.fullmatch(roles)
            else []
        )
        speakers = ("user", "assistant")
        edits = [
            (insert_cost, "I", ((role, ""),)) for role in speakers if insert_count < 2
        ]
        if i < len(turns):
            edits.append((delete_cost, "D", ()))
        if i < len(turns) and faults[i] in (None, "truncated"):
            penalty = truncation_cost if faults[i] else 0
            edits.append((penalty, "K", (turns[i],)))
            edits += [
                (penalty + relabel_cost, "R", ((role, turns[i][1]),))
                for role in speakers
            ]
        for cost, edit, emitted_turns in edits:
            next_roles = roles + "".join(
                get_role_initial(role) for role, _ in emitted_turns
            )
            rest = (
                search(i, next_roles, insert_count + 1)
                if edit == "I"
                else search(i + 1, next_roles, 0)
            )
            if rest:
                candidates.append(
                    (cost + rest[0], edit + rest[1], emitted_turns + rest[2])
                )
        return min(candidates, key=lambda candidate: candidate[:2], default=None)

    return search(0, "", 0)


def build_conversation_report(rows: list[tuple]) -> tuple:
    """Validate and repair a conversation given as ``turn, role, text`` rows.

    Return the gap, fault and illegal pair counts, the repair cost, edit script and repaired turns.
    """
    rows = [(turn, role, text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gap_count = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    turns = [row[1:] for row in rows]
    faults = Counter(find_turn_faults(turns))
    pairs = map("".join, pairwise(get_role_initial(role) for role, _ in turns))
    illegal_pair_count = sum(pair not in ("su", "ua", "au") for pair in pairs)
    fault_counts = (faults[name] for name in ("blank", "duplicate", "truncated"))
    return gap_count, *fault_counts, illegal_pair_count, *find_min_cost_repair(turns)
