"""Tests for secret scanning. All keys, passwords and tokens in this module are fake."""

import math
import random
import re
import string
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyspark
import pytest

from quayside.llm import queries, secret_scan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support.compare import get_query_plan

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SAMPLES_SCHEMA = "token string, is_secret boolean"


def plain_spans(text):
    rules = (
        (SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    )
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in matches
    ]


def ruled(spans):
    return [tuple(span) for span in spans if span.kind != "random"]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return secret_scan.train(
        secret_scan.generate_training_samples(queries.read_documents(spark, data_dir))
    )


@pytest.fixture
def scan(spark, model):
    def scan_texts(texts, model=model):
        scanned_df = secret_scan.with_secrets(
            make_documents_df(spark, enumerate(texts)), model
        )
        return [row.secrets for row in sorted(scanned_df.collect())]

    return scan_texts


def test_rule_based_spans_match_reference(scan):
    fragments = [
        *(
            "token",
            "API_Key",
            "apikey",
            "ſecret",
            "passwd",
            "=",
            " : ",
            '"',
            "'",
            " ",
            "\n",
            "😀é",
        ),
        *(
            "AKIA",
            "ABCDEFGH2345",
            "0123456789abcdef",
            "0123456789abcde",
            "short",
            "long.enough",
        ),
        *("token=", "secret = '"),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    texts += ["token=secret = abcdefghij", "😀" + "a" * 32, ("f" * 32 + " é ") * 20_000]
    assert list(map(ruled, scan(texts))) == list(map(plain_spans, texts))


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_uppercase, "abcdef"]
)
def test_model_detects_keys_without_keyword_prefix(scan, letters):
    rng = random.Random(1)
    alphabet = letters + string.digits
    results = scan(
        [f"é see {''.join(rng.choices(alphabet, k=28))}, thanks" for _ in range(300)]
    )
    assert sum(spans == [("random", 6, 34)] for spans in results) >= 0.95 * len(results)


def test_model_does_not_flag_ordinary_identifiers(scan):
    identifiers = """
        getUserAccountBalance AbstractSingletonProxyFactoryBean MAX_CONNECTION_RETRY_COUNT
        internationalization donaudampfschifffahrtsgesellschaft src/main/java/org/example/Handler
        quarterly-report-2024-final 4111111111111111 ------------------------ XXXXXXXXXXXXXXXXXXXX
        read_parquet_with_schema 2024-01-15_backup_of_photos
    """.split()
    assert [name for name, spans in zip(identifiers, scan(identifiers)) if spans] == []


def test_model_distinguishes_assigned_key_from_placeholder(scan):
    key_spans, placeholder_spans = scan(
        ["token=q8Zr4Lm0Xv7Tb2Ns9KdW", "token=enter_the_token_here"]
    )
    assert key_spans == [
        ("assign", 0, 26),
        ("random", 6, 26),
    ] and placeholder_spans == [("assign", 0, 26)]


def test_training_labels_determine_which_tokens_are_flagged(spark, scan):
    rows = [("ab" * 99, True), ("aabb" * 50, False)]
    rows += [(None, True), ("", False), ("é", True), ("a", None)]
    trained_model = secret_scan.train(spark.createDataFrame(rows, SAMPLES_SCHEMA))
    alternating_spans, paired_spans = scan(["ab" * 40, "aabb" * 20], trained_model)
    assert alternating_spans == [
        ("hex", 0, 80),
        ("random", 0, 80),
    ] and paired_spans == [("hex", 0, 80)]
    assert scan([]) == []
    with pytest.raises(ValueError, match="both secrets and ordinary"):
        secret_scan.train(spark.createDataFrame(rows[1:], SAMPLES_SCHEMA))


@pytest.mark.parametrize(
    "around",
    [
        "Ключ доступа {} никому не давать.",
        "密钥是{}，请勿外传。",
        'client.setHeader("{}");',
    ],
)
def test_detects_keys_in_corpus_without_latin_prose(spark, scan, around):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    texts = [around.format("".join(rng.choices(alphabet, k=40))) for _ in range(200)]
    corpus_model = secret_scan.train(
        secret_scan.generate_training_samples(
            make_documents_df(spark, enumerate(texts))
        )
    )
    expected_span = ("random", around.index("{"), around.index("{") + 40)
    assert sum(spans == [expected_span] for spans in scan(texts, corpus_model)) >= 198


def test_false_positive_rate_is_low_on_real_code_identifiers(scan):
    sources = (
        path.read_text() for path in Path(pyspark.__file__).parent.glob("ml/*.py")
    )
    identifiers = sorted(
        {name for text in sources for name in re.findall("[A-Za-z0-9+/_-]{16,}", text)}
    )
    flagged = [name for name, spans in zip(identifiers, scan(identifiers)) if spans]
    assert len(identifiers) > 500 and len(flagged) <= 0.005 * len(identifiers), flagged


def test_scores_match_reference_markov_log_likelihood_ratio(spark):
    def get_char_class(character):
        return next(
            (
                members
                for members in secret_scan.CHARACTER_CLASSES
                if character in members
            ),
            "^",
        )

    def compute_log_likelihood(token, samples):
        bigrams = [bigram for sample in samples for bigram in pairwise(f"^{sample}")]
        total = 0
        alphabet_size = len(secret_scan.ALPHABET)
        for prev_char, char in pairwise(f"^{token}"):
            next_classes = [
                get_char_class(b)
                for a, b in bigrams
                if get_char_class(a) == get_char_class(prev_char)
            ]
            next_chars = [b for a, b in bigrams if a == prev_char]
            class_prob = (
                next_classes.count(get_char_class(char)) / len(get_char_class(char)) + 1
            ) / (len(next_classes) + alphabet_size)
            char_prob = (next_chars.count(char) + class_prob * (alphabet_size + 1)) / (
                len(next_chars) + alphabet_size + 1
            )
            total += math.log(0.4 * class_prob + 0.6 * char_prob)
        return total

    keys = ["q8Zr4Lm0Xv7Tb2", "Ns9KdW+x/3"]
    identifiers = ["read_table", "getTableName", "src/main-2"]
    rows = [(token, token in keys) for token in keys + identifiers]
    model = secret_scan.train(spark.createDataFrame(rows, SAMPLES_SCHEMA))
    tokens_df = spark.createDataFrame(
        [("Z9",), ("readName_2",), ("x7Tb2Ns+",)], ["token"]
    )
    for token, score in tokens_df.select(
        "token", model.score(tokens_df.token)
    ).collect():
        assert score == pytest.approx(
            compute_log_likelihood(token, keys)
            - compute_log_likelihood(token, identifiers),
            abs=1e-3,
        )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    model = secret_scan.train(secret_scan.generate_training_samples(docs_df))
    rows = secret_scan.with_secrets(docs_df, model).collect()
    assert [row.secrets for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(rows, but=["secrets"])


def test_query_matches_reference_without_shuffle_or_python_udfs(
    spark, data_dir, corpus
):
    result_df = queries.secret_spans(spark, data_dir)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_query_plan(result_df, "simple")
    )
    for row, doc in zip(sorted(result_df.collect()), corpus, strict=True):
        spans = plain_spans(doc.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[:-1] == (
            doc.doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert re.sub(r",random:\d+:\d+", "", row.spans) == serialized_spans
