"""Detect secrets in text using regex rules and a statistical randomness score.

Regex rules match secrets with a recognizable format. For the rest, two character-level Markov
chains are trained on labelled samples, one on random strings and one on ordinary identifiers. A
long run of identifier characters is reported if it is much more likely under the first chain than
under the second.

The scan is a single projection of SQL functions, with no shuffle and no Python UDFs.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import constant_array, let, text_or_empty
from quayside.llm.tables import bounded_sample
from quayside.storage import checkpointed


class SecretRule(NamedTuple):
    """Rule accepting leftmost ``pattern`` matches whose ``group`` is ``min_length`` or longer."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RANDOM = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM)

# The model's alphabet, grouped by character class. State 0 is the start of a string.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
NUM_STATES = len(ALPHABET) + 1

# Interpolation weight of the class-level transition probability. It keeps identifiers in
# languages missing from the training samples from being scored as random.
CLASS_SMOOTHING_WEIGHT = 0.4

# Words common in code identifiers, regardless of the language of the surrounding text.
CODE_WORDS = """
    abstract add api app arg array async auth base batch block buffer build by byte cache call check
    child class client code column config context copy count create ctx data date db default delete
    dict dir error event exception export factory field file filter find first flag for format frame
    from function get global group handler has hash header html http id impl index init input int is
    item job json key label length level lib line link list load local lock log main manager map max
    message method min model module name new next node num object of offset on open option output
    page param parse path pool prefix proxy query queue range read remove request result row run
    schema service set size sql src start state str stream string sync system table task test text
    thread time tmp to type update url user util value vector version view weight window with write
    xml zone
""".split()

# Number of synthetic samples generated per format, independent of the corpus.
SYNTHETIC_SAMPLES = 5_000

# Matches identifiers made of several word-like parts. Random strings almost never match.
COMPOUND_NAME_PATTERN = (
    rf"(?<!{CHARACTER_PATTERN})[A-Za-z][a-z]{{2,}}+"
    rf"(?:(?:[A-Z]{{1,4}}|\d?[_/-]|\d[A-Z])[a-z]{{2,}}+){{1,12}}(?!{CHARACTER_PATTERN})"
)


class MarkovModel(NamedTuple):
    """Secret-to-identifier log-likelihood ratio per transition ``previous * NUM_STATES + next``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of the whole token."""
        ratios = F.lit(np.array(self.log_ratios))
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, idx: acc + ratios[idx]
        )


def _transitions(token: Column) -> Column:
    """Encode ``token`` as an array of state transition indices."""
    return let(
        F.transform(
            F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character)
        ),
        lambda states: F.transform(
            states,
            lambda state, i: F.nvl(F.get(states, i - 1), F.lit(0)) * NUM_STATES + state,
        ),
    )


def _log_probabilities(counts: Counter) -> list[float]:
    """Estimate transition log probabilities, smoothed with character-class transitions."""
    state_classes = ["^", *(members for members in CHARACTER_CLASSES for _ in members)]
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for transition, count in counts.items():
        src, dst = divmod(transition, NUM_STATES)
        state_totals[src] += count
        class_totals[state_classes[src]] += count
        class_counts[state_classes[src], state_classes[dst]] += count

    def estimate_probability(transition: int) -> float:
        src, dst = divmod(transition, NUM_STATES)
        src_class = state_classes[src]
        dst_class = state_classes[dst]
        class_prob = (class_counts[src_class, dst_class] / len(dst_class) + 1) / (
            class_totals[src_class] + len(ALPHABET)
        )
        char_prob = (counts[transition] + class_prob * NUM_STATES) / (
            state_totals[src] + NUM_STATES
        )
        return (
            CLASS_SMOOTHING_WEIGHT * class_prob
            + (1 - CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    return [
        math.log(estimate_probability(transition))
        for transition in range(NUM_STATES**2)
    ]


def train(samples: DataFrame) -> MarkovModel:
    """Fit both Markov chains on rows of ``token`` and ``is_secret``.

    Rows with a null and characters outside the alphabet are skipped. Each class needs at least one
    sample for the model to distinguish them.
    """
    transitions = samples.select(
        "is_secret", F.explode(_transitions(F.col("token"))).alias("step")
    ).dropna()
    transition_counts = (
        transitions.filter(F.col("step") % NUM_STATES > 0)
        .groupBy("is_secret", "step")
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition, count in transition_counts.collect():
        counts[is_secret][transition] = count
    if not all(counts.values()):
        raise ValueError("The samples must hold both secrets and ordinary identifiers.")
    log_probs = zip(_log_probabilities(counts[True]), _log_probabilities(counts[False]))
    return MarkovModel(
        tuple(round(secret - identifier, 4) for secret, identifier in log_probs)
    )


def _synthetic_identifiers(phrase: Column) -> Column:
    """Build identifiers from a three-word phrase using common naming conventions."""
    checksum = F.crc32(phrase.cast("binary"))
    first, second, third = (
        F.split_part(phrase, F.lit(" "), F.lit(n)) for n in (1, 2, 3)
    )
    abbreviation = F.upper(F.left(second, F.lit(3)))
    infix = F.when(checksum % 4 == 0, (checksum % 65).cast("string")).otherwise(
        abbreviation
    )
    return F.array(
        F.translate(phrase, " ", ""),
        F.translate(phrase, " ", "_"),
        F.translate(F.initcap(phrase), " ", ""),
        F.concat(first, infix, F.initcap(third), F.initcap(second)),
        F.translate(F.upper(phrase), " ", "_"),
        F.concat_ws("-", F.translate(phrase, " ", "-"), checksum % 2100, checksum % 13),
        F.concat_ws("/", F.translate(phrase, " ", "/"), checksum),
        F.repeat(
            F.lit(ALPHABET).substr(
                (checksum % len(ALPHABET) + 1).cast("int"), F.lit(1)
            ),
            6,
        ),
    )


def _synthetic_keys(seed: Column) -> Column:
    """Return a hash of ``seed`` in encodings commonly used for secret keys."""
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 24)
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        F.substring(digest, 1, 24),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate samples for :func:`train` when no hand-labelled data is available.

    Positive samples are hashes of sequential ids. Negative samples are identifiers built from
    ``CODE_WORDS``, so both classes are present for a corpus in any script, or an empty one. Up to
    ``max_documents`` documents also contribute their compound names, plus identifiers built from
    adjacent words, to adapt the model to the languages of the corpus.
    """
    spark = docs.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    seeds = spark.range(SYNTHETIC_SAMPLES, numPartitions=parallelism)
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", max_documents)
    sample = checkpointed(sample.repartition(parallelism))

    def extract_matches(pattern: str) -> DataFrame:
        return sample.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)))

    word_indices = (F.pmod(F.hash("id", F.lit(n)), len(CODE_WORDS)) for n in range(3))
    words = (constant_array(CODE_WORDS, "string")[idx] for idx in word_indices)
    phrases = seeds.select(F.concat_ws(" ", *words).alias("phrase"))
    phrases = phrases.union(extract_matches(r"(?<!\S)[a-z]+ [a-z]+ [a-z]+(?![^\s.,])"))
    negatives = phrases.select(
        F.explode(_synthetic_identifiers(F.col("phrase")))
    ).union(extract_matches(COMPOUND_NAME_PATTERN))
    positives = seeds.select(F.explode(_synthetic_keys(F.col("id"))), F.lit(True))
    return positives.union(negatives.select("*", F.lit(False))).toDF(
        "token", "is_secret"
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes. Appending one sum at a time would be quadratic."""

    def add_shifted(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda value, i: value + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(initial: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(levels, initial, add_shifted)

    return let(values.cast("array<long>"), scan)


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``start, rank, end`` for each match that satisfies ``predicate``.

    ``rank`` is the index of ``kind`` in ``KINDS``. ``regexp_extract_all`` does not return offsets,
    so they are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        rank = F.lit(KINDS.index(kind))
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        return F.when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, _prefix_sums(lengths), build_span)
        accepted = F.filter(spans, lambda span: span.isNotNull())
        return F.when(F.exists(matches, predicate), accepted).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_rule_spans(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    return _find_match_spans(text, rule.kind, rule.pattern, meets_min_length)


def with_secrets(
    docs: DataFrame,
    model: MarkovModel,
    *,
    min_length: int = 16,
    threshold: float = 10.0,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` spans (code point offsets, end exclusive).

    Each rule in ``RULES`` reports the span of its full match. A run of at least ``min_length``
    identifier characters is reported as ``random`` if its log-likelihood ratio reaches
    ``threshold``. Spans of different kinds may overlap, which distinguishes an assigned key from an
    assigned placeholder. Spans are sorted by start, then by kind in ``KINDS`` order.

    Null or empty text has no secrets. Each row is scanned in full and independently, regardless of
    its id. An existing ``secrets`` column is replaced and other columns are preserved. Empty input
    produces an empty result.
    """
    text = text_or_empty()
    token_pattern = f"(?<!{CHARACTER_PATTERN}){CHARACTER_PATTERN}{{{min_length},}}"
    spans = F.concat(
        *(_find_rule_spans(text, rule) for rule in RULES),
        _find_match_spans(
            text, RANDOM, token_pattern, lambda token: model.score(token) >= threshold
        ),
    )

    def label_span(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["rank"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return docs.withColumn("secrets", F.transform(F.sort_array(spans), label_span))
