"""Encode and read token file frames, which store token ids as directly addressable codes (DACs).

The method is from Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length
codes" (2013). Ids are replaced by their frequency rank and split into chunks. Level 0 holds the
least significant chunk of every rank, level 1 the next chunk of those that need one, and so on. A
continuation bitmap marks the entries with another chunk, and the number of set bits before an entry
is its index in the next level. A rank directory of those counts allows random access to any token
in a few small reads.

Frame layout (all numbers are little-endian)::

    header     "DAC1", then uint32 counts: levels, distinct ids, documents, documents with an id
    levels     for each level, as uint64: bits per chunk, entry count
    alphabet   the distinct ids as uint32, in descending order of frequency
    doc_ids    int64; documents without an id come last and have no entry
    bounds     uint64, documents + 1 values: each document's start offset, then the final end offset
    each level its chunks, bit-packed LSB first; all but the last level also store the bitmap,
               packed the same way, and uint32 counts of the set bits before every 512th entry
"""

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm.tokens import TOKEN

MAGIC = b"DAC1"
HEADER = "<4s4I"
RANK_STRIDE = 512

# Bits per chunk at level 0 and at later levels. Each divides 8, so no chunk spans two bytes.
FIRST_WIDTH, LATER_WIDTH = 8, 4


class LevelLayout(NamedTuple):
    """A level's bits per chunk and the file offsets of its chunks, bitmap and rank directory."""

    width: int
    chunks: int
    bitmap: int
    directory: int


def _packed_size(count: int, width: int) -> int:
    return (count * width + 7) // 8


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    packed = np.zeros(_packed_size(len(chunks), width), np.uint8)
    chunks_per_byte = 8 // width
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * width
    return packed.tobytes()


def encode_frame(doc_ids: Sequence[int | None], documents: Sequence[bytes]) -> bytes:
    """Encode ``documents``, each given as serialized token ids, into a single frame."""
    token_ids = np.frombuffer(b"".join(documents), TOKEN)
    counts = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    alphabet = ids_by_frequency[: np.count_nonzero(counts)].astype(TOKEN)
    ranks = np.argsort(ids_by_frequency).astype(TOKEN)[token_ids]

    levels, body = [], []
    while len(ranks):
        width = LATER_WIDTH if levels else FIRST_WIDTH
        levels.append((width, len(ranks)))
        body.append(_pack_bits(ranks.astype(np.uint8) & 2**width - 1, width))
        has_next_chunk = ranks >= 2**width
        ranks = ranks[has_next_chunk] >> width
        if len(ranks):
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            directory = (popcounts.cumsum() - popcounts)[:: RANK_STRIDE // 8]
            body += [bitmap.tobytes(), directory.astype("<u4").tobytes()]

    non_null_doc_ids = np.array(
        [doc_id for doc_id in doc_ids if doc_id is not None], "<i8"
    )
    bounds = (np.cumsum([0, *map(len, documents)]) // TOKEN.itemsize).astype("<u8")
    header = struct.pack(
        HEADER, MAGIC, len(levels), len(alphabet), len(documents), len(non_null_doc_ids)
    )
    tables = (np.array(levels, "<u8"), alphabet, non_null_doc_ids, bounds)
    return b"".join([header, *(table.tobytes() for table in tables), *body])


class FrameReader:
    """Random-access reader for the frame starting at byte ``position`` of an open file.

    ``doc_ids`` lists its documents, and document ``n`` is ``tokens(bounds[n], bounds[n + 1])``.
    """

    def __init__(self, file: pa.NativeFile, position: int = 0):
        self._file = file
        magic, level_count, alphabet_size, doc_count, doc_id_count = struct.unpack(
            HEADER, file.read_at(struct.calcsize(HEADER), position)
        )
        if magic != MAGIC:
            raise ValueError(f"There is no frame of token ids at byte {position}.")
        position += struct.calcsize(HEADER)

        tables = []
        specs = (
            ("<u8", 2 * level_count),
            (TOKEN, alphabet_size),
            ("<i8", doc_id_count),
            ("<u8", doc_count + 1),
        )
        for dtype, count in specs:
            tables.append(self._read(position, count, dtype))
            position += tables[-1].nbytes
        level_sizes, self._alphabet, doc_ids, bounds = tables
        self.doc_ids = doc_ids.tolist() + [None] * (doc_count - doc_id_count)
        self.bounds = bounds.tolist()

        self._levels = []
        for width, count in level_sizes.reshape(-1, 2).tolist():
            bitmap_offset = position + _packed_size(count, width)
            directory_offset = bitmap_offset + _packed_size(count, 1)
            self._levels.append(
                LevelLayout(width, position, bitmap_offset, directory_offset)
            )
            position = directory_offset + 4 * ((count + RANK_STRIDE - 1) // RANK_STRIDE)

    def __len__(self) -> int:
        return self.bounds[-1]

    def __getitem__(self, index: int) -> int:
        return self.tokens(index, index + 1).item()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only that range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"A frame of {len(self)} tokens has no range {start} to {stop}."
            )
        return (
            self._alphabet[self._ranks(0, start, stop)]
            if start < stop
            else self._alphabet[:0]
        )

    def _read(self, position: int, count: int, dtype=np.uint8) -> np.ndarray:
        size = count * np.dtype(dtype).itemsize
        return np.frombuffer(self._file.read_at(size, position), dtype, count)

    def _entries(self, position: int, width: int, start: int, stop: int) -> np.ndarray:
        byte_offset, first_slot = divmod(start, 8 // width)
        packed = self._read(
            position + byte_offset, _packed_size(stop, width) - byte_offset
        )
        slots = [packed >> shift & 2**width - 1 for shift in range(0, 8, width)]
        return np.stack(slots, axis=1).ravel()[first_slot : first_slot + stop - start]

    def _ranks(self, depth: int, start: int, stop: int) -> np.ndarray:
        """Decode a level's entries in ``[start, stop)``, adding higher bits from later levels."""
        level = self._levels[depth]
        ranks = self._entries(level.chunks, level.width, start, stop).astype(TOKEN)
        if depth + 1 < len(self._levels):
            block_index, block_offset = divmod(start, RANK_STRIDE)
            bits = self._entries(level.bitmap, 1, start - block_offset, stop).view(bool)
            if len(continued_indices := np.flatnonzero(bits[block_offset:])):
                next_start = self._read(
                    level.directory + 4 * block_index, 1, "<u4"
                ).item()
                next_start += int(bits[:block_offset].sum())
                high_bits = self._ranks(
                    depth + 1, next_start, next_start + len(continued_indices)
                )
                ranks[continued_indices] |= high_bits << level.width
        return ranks
