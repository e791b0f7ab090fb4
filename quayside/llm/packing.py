"""Pack examples into training sequences using vector bin packing.

Each sequence has a limited capacity for tokens, segments and loss tokens, and each example consumes
some of each. Sequences are filled one at a time using the dot-product heuristic of Panigrahy et
al., "Heuristics for Vector Bin Packing" (2011): among the buffered examples that fit, select the
one whose demand vector has the largest dot product with the remaining capacity.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.columns import utf8_bytes
from quayside.llm.tables import shuffle_partitions, use_small_batches
from quayside.llm.tokens import EOS_TOKEN_ID, TOKEN, Encoder, pack_token_ids

PIECE_FIELDS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tokens": pa.binary(),
        "loss_mask": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(PIECE_FIELDS, pa.int64()))),
    }
)
SEQUENCES_PER_BATCH = 100

# Each task ends with a partially filled sequence, so give it enough input to fill many.
MIN_TASK_BYTES = 2**21
MAX_TASK_BYTES = 2**29


class SequenceLimits(NamedTuple):
    """The maximum capacity of one sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids, with ``bears_loss`` as its loss mask."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    @property
    def loss_tokens(self) -> int:
        return int(np.count_nonzero(self.bears_loss))

    @property
    def needs(self) -> SequenceLimits:
        return SequenceLimits(len(self.ids), 1, self.loss_tokens)

    def fitting(self, capacity: SequenceLimits) -> int:
        """Return the length of the longest prefix that fits within ``capacity``."""
        prefix_mask = self.bears_loss[: capacity.tokens]
        if np.count_nonzero(prefix_mask) <= capacity.loss_tokens:
            return len(prefix_mask)
        return int(np.flatnonzero(prefix_mask)[capacity.loss_tokens])

    def cut(self, index: int) -> tuple["Piece", "Piece"]:
        """Split at ``index``. The head is copied so buffering it does not retain the full array."""
        head = self._replace(
            ids=self.ids[:index].copy(), bears_loss=self.bears_loss[:index].copy()
        )
        tail = self._replace(ids=self.ids[index:], bears_loss=self.bears_loss[index:])
        return head, tail._replace(start=self.start + index)


def _build_example(doc_id: int | None, *spans: tuple[bytes, bool]) -> Piece:
    """Build a complete example from spans of ``(packed token ids, loss flag)``."""
    ids = np.frombuffer(b"".join(tokens for tokens, _ in spans), TOKEN)
    loss_mask = b"".join(
        bytes([flag]) * (len(tokens) // TOKEN.itemsize) for tokens, flag in spans
    )
    return Piece(doc_id, len(ids), 0, ids, np.frombuffer(loss_mask, bool))


class PieceBuffer:
    """A bounded buffer of pieces waiting to be packed."""

    def __init__(self, size: int, limits: SequenceLimits, max_gap: int | None):
        self.limits, self.max_gap = limits, max_gap
        self.pieces: dict[int, Piece] = {}
        self.free = list(range(size))
        # Demand matrix: one row per limit and one column per slot. Free slots have zero demand.
        self.needs = np.zeros((len(limits), size))

    def add(self, piece: Piece) -> None:
        slot = self.free.pop()
        self.pieces[slot], self.needs[:, slot] = piece, piece.needs

    def _take(self, slot: int) -> Piece:
        self.needs[:, slot] = 0
        self.free.append(slot)
        return self.pieces.pop(slot)

    def _next_for(self, capacity: SequenceLimits) -> Piece | None:
        tokens, _, loss_tokens = self.needs
        fits = (tokens <= capacity.tokens) & (loss_tokens <= capacity.loss_tokens)
        scores = [
            remaining / limit**2 for remaining, limit in zip(capacity, self.limits)
        ] @ self.needs
        best_slot = int((scores * fits).argmax())
        if fits[best_slot] and best_slot in self.pieces:
            return self._take(best_slot)

        largest_slot = int(scores.argmax())
        gap = self.pieces[largest_slot].fitting(capacity)
        if self.max_gap is None or gap <= self.max_gap:
            return None
        head, tail = self._take(largest_slot).cut(gap)
        self.add(tail)
        return head

    def fill_sequence(self) -> list[Piece]:
        capacity, selected = self.limits, []
        while (
            capacity.tokens
            and capacity.segments
            and self.pieces
            and (piece := self._next_for(capacity))
        ):
            selected.append(piece)
            capacity = SequenceLimits(
                *(
                    remaining - demand
                    for remaining, demand in zip(capacity, piece.needs)
                )
            )
        return selected


def pack_pieces(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    max_gap: int | None,
    pool_size: int,
) -> Iterator[list[Piece]]:
    """Pack a stream of examples of any length, yielding the pieces of each sequence."""
    buffer = PieceBuffer(pool_size, limits, max_gap)
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(remainder.fitting(limits))
            buffer.add(piece)
            if not buffer.free:
                while len(buffer.pieces) > pool_size // 8:
                    yield buffer.fill_sequence()
    while buffer.pieces:
        yield buffer.fill_sequence()


def _build_sequence(
    sequence_id: int, pieces: list[Piece], length: int, pad_id: int
) -> dict:
    offsets = list(accumulate((len(piece.ids) for piece in pieces), initial=0))
    padding = np.full(length - offsets[-1], pad_id, TOKEN)
    loss_mask = np.concatenate(
        [*(p.bears_loss for p in pieces), np.zeros(len(padding), bool)]
    )
    return {
        "sequence_id": sequence_id,
        "tokens": b"".join([*(piece.ids for piece in pieces), padding]),
        "loss_mask": np.packbits(loss_mask, bitorder="little").tobytes(),
        "pieces": [
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                piece.loss_tokens,
                piece.doc_tokens,
                offset,
            )
            for piece, offset in zip(pieces, offsets)
        ],
    }


def _pack_examples(
    examples: DataFrame,
    size: Column,
    tokenize_batch: Callable[[pa.RecordBatch], Iterable[Piece]],
    limits: SequenceLimits,
    max_gap: int | None,
    pad_id: int,
    pool_size: int,
) -> DataFrame:
    """Repartition ``examples`` based on their total ``size`` in bytes and pack each partition."""
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    use_small_batches(examples)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in tokenize_batch(batch))
        packed = pack_pieces(pieces, limits, max_gap, pool_size)
        numbered = enumerate(packed, TaskContext.get().partitionId() << 32)
        for sequence_batch in batched(numbered, SEQUENCES_PER_BATCH):
            rows = [
                _build_sequence(sequence_id, pieces, limits.tokens, pad_id)
                for sequence_id, pieces in sequence_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)
        # The Python worker is reused and would otherwise retain its peak tokenization memory.
        pa.default_memory_pool().release_unused()

    total_bytes = examples.agg(F.sum(size + 1)).first()[0] or 1
    parallelism = min(total_bytes / MIN_TASK_BYTES, shuffle_partitions(examples))
    repartitioned = examples.repartition(
        math.ceil(max(parallelism, total_bytes / MAX_TASK_BYTES))
    )
    # Sorting by hash interleaves the sources and makes task retries produce the same sequences.
    interleaved = repartitioned.sortWithinPartitions(F.xxhash64(*examples.columns))
    return interleaved.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def pack_documents(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    max_gap: int | None = 32,
    tokenizer: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack every row into sequences that satisfy all ``limits``.

    An example consists of the token ids of the optional ``prompt`` column, those of ``text``, and
    ``end_id``. Only prompt tokens are masked from the loss. An example is split into pieces if it
    exceeds a limit on its own, or if its prefix can fill a gap of more than ``max_gap`` tokens that
    nothing else fits. ``None`` disables splitting to fill gaps, as instruction data requires.

    Returns ``sequence_id`` (unique, not consecutive), ``tokens`` (little-endian uint32 ids, padded
    with ``pad_id``), ``loss_mask`` (one bit per token, least significant first) and ``pieces``.
    Each piece records its ``doc_id``, its ``start`` within the example's ``doc_tokens`` tokens, its
    ``length``, its ``offset`` in the sequence, and its ``loss_tokens`` count.

    A null text or prompt is treated as empty, so an example may contain only ``end_id``. Null ids
    pass through. Duplicate rows are separate examples and are distributed across tasks. Dot-product
    ties are broken deterministically by the lowest buffer slot. Other columns are ignored, and
    empty input produces no sequences.
    """
    encode = Encoder(docs.sparkSession, tokenizer)
    eos_bytes = pack_token_ids([end_id])

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Piece]:
        prompts = encode(batch["prompt"]) if prompt else repeat(b"")
        for doc_id, prompt_tokens, text_tokens in zip(
            batch["doc_id"], prompts, encode(batch["text"])
        ):
            yield _build_example(
                doc_id.as_py(), (prompt_tokens, False), (text_tokens + eos_bytes, True)
            )

    examples = docs.select(
        F.col("doc_id").cast("long"),
        (utf8_bytes(prompt) if prompt else F.lit(b"")).alias("prompt"),
        utf8_bytes().alias("text"),
    )
    size = F.length("prompt") + F.length("text")
    return _pack_examples(
        examples, size, tokenize_batch, limits, max_gap, pad_id, pool_size
    )


def pack_conversations(
    conversations: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    trained_role: str = "assistant",
    tokenizer: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack rows of ``conv_id`` and ``turns`` (``role, text``), splitting only those over a limit.

    Each turn is encoded as its role and a line feed, its text, and ``end_id``. Only the text and
    end token of ``trained_role`` turns contribute to the loss. A null role or text is treated as
    empty, and rows without turns are dropped. The output and all other behavior match
    :func:`pack_documents`, with the conversation id as ``doc_id``.
    """
    encode = Encoder(conversations.sparkSession, tokenizer)
    eos_bytes = pack_token_ids([end_id])

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Piece]:
        headers, texts, loss_flags = batch["turns"].flatten().flatten()
        turns = zip(list(encode(headers)), encode(texts), loss_flags.to_pylist())
        for conv_id, num_turns in zip(batch["conv_id"], batch["turns"].value_lengths()):
            spans = []
            for header_tokens, text_tokens, is_trained in islice(
                turns, num_turns.as_py()
            ):
                spans += [(header_tokens, False), (text_tokens + eos_bytes, is_trained)]
            yield _build_example(conv_id.as_py(), *spans)

    def format_turn(turn: Column) -> Column:
        header = F.concat_ws("", turn["role"], F.lit("\n")).cast("binary").alias("head")
        text = F.concat_ws("", turn["text"]).cast("binary").alias("text")
        return F.struct(
            header, text, turn["role"].eqNullSafe(trained_role).alias("is_trained")
        )

    examples = conversations.where(F.size("turns") > 0).select(
        F.col("conv_id").cast("long"), F.transform("turns", format_turn).alias("turns")
    )
    size = F.aggregate(
        "turns.text", F.lit(0), lambda total, text: total + F.length(text)
    )
    return _pack_examples(
        examples, size, tokenize_batch, limits, None, pad_id, pool_size
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``tokens``."""
    start_byte = F.col("offset") * TOKEN.itemsize + 1
    num_bytes = F.col("length") * TOKEN.itemsize
    piece_tokens = F.substring("tokens", start_byte.cast("int"), num_bytes.cast("int"))
    return sequences.select("sequence_id", "tokens", F.inline("pieces")).withColumn(
        "tokens", piece_tokens
    )
