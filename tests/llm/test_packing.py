from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from quayside.llm.packing import (
    SequenceLimits,
    Piece,
    pack_documents,
    pack_conversations,
    pack_pieces,
    explode_pieces,
)
from quayside.llm.tokens import pack_token_ids
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    make_documents_df,
    ids_of,
    generate_text,
)


def make_examples(token_counts):
    """Build one example for each ``(masked, loss)`` pair of token counts."""
    return [
        Piece(doc_id, masked + loss, 0, ids := np.arange(masked + loss), ids >= masked)
        for doc_id, (masked, loss) in enumerate(token_counts)
    ]


def assert_contiguous(pieces, max_length):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= max_length


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=40),
    st.builds(
        SequenceLimits, st.integers(1, 32), st.integers(1, 5), st.integers(1, 32)
    ),
    st.none() | st.integers(0, 8),
    st.integers(1, 20),
)
def test_respects_limits_and_packs_each_token_once(
    token_counts, limits, max_gap, pool_size
):
    packed_ids = defaultdict(list)
    loss_tokens = Counter()
    for sequence in pack_pieces(
        make_examples(token_counts), limits, max_gap, pool_size
    ):
        assert (
            sequence
            and (np.sum([piece.needs for piece in sequence], axis=0) <= limits).all()
        )
        for piece in sequence:
            assert piece.ids[0] == piece.start
            packed_ids[piece.doc_id] += piece.ids.tolist()
            loss_tokens[piece.doc_id] += piece.loss_tokens
    for doc_id, counts in enumerate(token_counts):
        assert (
            sorted(packed_ids[doc_id]) == list(range(sum(counts)))
            and loss_tokens[doc_id] == counts[1]
        )


@given(
    st.lists(
        st.tuples(st.integers(0, 16), st.integers(1, 16)), unique=True, max_size=30
    )
)
def test_selects_largest_dot_product_and_breaks_ties_by_lowest_slot(token_counts):
    limits, expected = np.array([64, 4, 32]), []
    # Pool slots are filled in descending order, so later examples get lower slots.
    pending = {
        n: np.array([sum(counts), 1, counts[1]])
        for n, counts in enumerate(token_counts)
    }
    while pending:
        capacity = limits
        expected.append([])
        while candidates := [
            n for n, demand in pending.items() if (demand <= capacity).all()
        ]:
            best = max(
                candidates,
                key=lambda n: ((pending[n] / limits) @ (capacity / limits), n),
            )
            capacity = capacity - pending.pop(best)
            expected[-1].append(best)
    sequences = pack_pieces(
        make_examples(token_counts), SequenceLimits(*limits.tolist()), None, 100
    )
    assert [[piece.doc_id for piece in pieces] for pieces in sequences] == expected


@pytest.mark.parametrize("binding", SequenceLimits._fields)
def test_conversation_packing_masks_non_assistant_tokens_and_enforces_each_limit(
    spark, plain_ids, binding
):
    # A synthetic conversation.
    turns = [
        (None, "Hi."),
        ("assistant", "Hello there."),
        ("user", None),
        ("assistant", "Bye."),
    ]
    ids, loss_mask = [], []
    for role, text in turns:
        header = plain_ids(f"{role or ''}\n")[:-1]
        body = plain_ids(text)
        ids += header + body
        loss_mask += [0] * len(header) + [role == "assistant"] * len(body)
    demand = SequenceLimits(len(ids), 1, sum(loss_mask))
    limits = SequenceLimits(
        *(n * (3 if field == binding else 8) for field, n in demand._asdict().items())
    )

    rows = [(n, turns) for n in [None, 0, *range(10)]] + [(10, None), (11, [])]
    schema = "conv_id long, turns array<struct<role string, text string>>"
    conversations_df = spark.createDataFrame(rows, schema)
    sequences = pack_conversations(
        with_conflicting_columns(conversations_df), limits
    ).collect()
    padding = [0] * (limits.tokens - 3 * len(ids))
    assert [ids_of(sequence.tokens) for sequence in sequences] == [
        ids * 3 + padding
    ] * 4
    expected_mask = np.packbits(loss_mask * 3 + padding, bitorder="little").tobytes()
    assert {bytes(sequence.loss_mask) for sequence in sequences} == {expected_mask}
    assert pack_conversations(conversations_df.limit(0)).isEmpty()


def test_conversation_query_packs_every_repaired_turn(spark, data_dir, plain_ids):
    turns = explode_repaired_turns(
        repair_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )
    expected = Counter()
    actual = Counter()
    per_sequence = Counter()
    for turn in turns.filter("role = 'assistant'").collect():
        expected[turn.conv_id] += len(plain_ids(turn.text))
    for piece in queries.packed_conversations(spark, data_dir).collect():
        actual[piece.doc_id] += piece.loss_tokens
        per_sequence[piece.sequence_id] += piece.loss_tokens
    assert (
        actual == expected
        and max(per_sequence.values()) <= queries.CONVERSATION_LIMITS[-1]
    )


def test_long_answers_are_paired_with_long_prompts():
    token_counts = [(9, 1)] * 4 + [(1, 9)] * 4
    sequences = pack_pieces(
        make_examples(token_counts), SequenceLimits(20, 8, 10), None, 100
    )
    assert [[piece.loss_tokens for piece in pieces] for pieces in sequences] == [
        [9, 1]
    ] * 4


def test_instruction_examples_are_not_split(spark, plain_ids):
    # Synthetic questions and answers.
    rows = [
        (n, generate_text(n, 1 + n % 9), generate_text(-n, n % 14) or None)
        for n in range(200)
    ]
    docs = make_documents_df(spark, rows).withColumnRenamed("source", "question")
    sequences = pack_documents(
        docs, SequenceLimits(128, 4, 48), prompt="question", max_gap=None, pad_id=7
    ).collect()
    assert sorted(piece.doc_id for row in sequences for piece in row.pieces) == list(
        range(200)
    )
    for sequence in sequences:
        examples = [rows[piece.doc_id] for piece in sequence.pieces]
        ids = [
            n
            for _, text, prompt in examples
            for n in plain_ids(prompt)[:-1] + plain_ids(text)
        ]
        assert ids_of(sequence.tokens) == ids + [7] * (128 - len(ids))
        loss_tokens = [piece.loss_tokens for piece in sequence.pieces]
        assert loss_tokens == [len(plain_ids(text)) for _, text, _ in examples]
        assert len(loss_tokens) <= 4 and sum(loss_tokens) <= 48


def test_edge_case_rows(spark, plain_ids):
    pieces = explode_pieces(
        pack_documents(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        )
    ).collect()
    actual = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(ids_of(piece.tokens), piece.start)
    )
    expected = (
        (n, *token)
        for n, text, _ in EDGE_CASE_ROWS
        for token in enumerate(plain_ids(text))
    )
    assert actual == Counter(expected)
    assert_contiguous(pieces, 2048)


def test_short_documents_respect_segment_limit(spark):
    docs = spark.range(5_000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text")
    )
    assert pack_documents(docs, SequenceLimits(segments=100)).count() == 50
    assert pack_documents(docs, SequenceLimits(segments=512)).count() == 10
    assert pack_documents(docs, queries.DOCUMENT_LIMITS).count() == 10


def test_empty_input(spark):
    assert explode_pieces(pack_documents(make_documents_df(spark, []))).isEmpty()


def test_query_packs_every_token_with_low_padding_overhead(
    spark, data_dir, corpus, plain_ids
):
    pieces = sorted(queries.packed_sequences(spark, data_dir).collect())
    ids_by_doc = {doc.doc_id: plain_ids(doc.text) for doc in corpus}
    doc_offsets = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == crc32(
            pack_token_ids(token_ids[piece.start : doc_offsets[piece.doc_id]])
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert_contiguous(pieces, 2048)
    assert doc_offsets.total() > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
