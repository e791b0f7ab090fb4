"""Decode and parse monthly extracts in line-aligned byte ranges.

In every supported encoding, a line ending, quote or comma is never part of a multibyte character,
so each range can be decoded independently. The only unknown is whether a range starts inside a
quoted field. Statistics are computed for both cases, and :func:`compute_record_spans` resolves the
quote state sequentially from the first range. A small file is a single range.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, islice
from typing import BinaryIO, NamedTuple

from quayside.sources.files import BLOCK_ITEMS

# Encodings used by the customs office, in the order they are tried. The first requires a
# byte-order mark, and the last is a fallback that accepts any bytes.
ENCODINGS = ("utf-8-sig", "cp950", "big5hkscs", "utf-8", "cp950-replace")

# A header line contains one of these column names. The comma minimum excludes notes that mention them.
HEADER_KEYWORDS = ("貨品號列", "稅則號別", "進出口別", "年份", "年月")
MIN_HEADER_COMMAS = 3

_KEYWORD_PATTERN = "|".join(HEADER_KEYWORDS)
_HEADER_PATTERN = re.compile(
    rf"^(?=(?:[^,\n]*+,){{{MIN_HEADER_COMMAS}}}).*?(?:{_KEYWORD_PATTERN})", re.MULTILINE
)

# An opening quote must be at the start of a field. An unclosed quote consumes the rest of the text.
_QUOTED_FIELD_PATTERN = re.compile(r'"(?<![^,\n]")(?:[^"]++|"")*+"?')

# Sentinel emitted as the only block of a malformed file.
MALFORMED_BLOCK = (None, 0, [])


class RangeStats(NamedTuple):
    """Record and delimiter counts within a byte range, including partial records."""

    records: int
    first_commas: int
    last_commas: int
    most_commas: int
    ends_in_quotes: bool


class RecordSpan(NamedTuple):
    """A range's initial quote state and the number of records starting before and within it."""

    in_quotes: bool
    before: int
    count: int


def _get_codec(encoding: str, start: int) -> str:
    """Return the codec for a range. A byte-order mark is stripped only at the start of a file."""
    return encoding.removesuffix("-replace").removesuffix("-sig" if start else "")


def decode(data: bytes, encoding: str, start: int) -> str:
    """Decode the range at byte offset ``start``, terminating every line with a line feed."""
    errors = "replace" if encoding == ENCODINGS[-1] else "strict"
    text = (
        data.decode(_get_codec(encoding, start), errors)
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    return text and text.removesuffix("\n") + "\n"


def iter_decodings(data: bytes, start: int) -> Iterator[tuple[str, str]]:
    """Yield ``(encoding, text)`` for each encoding that decodes the range, in priority order."""
    try_utf8_sig = start > 0 or data.startswith(codecs.BOM_UTF8)
    for encoding in ENCODINGS if try_utf8_sig else ENCODINGS[1:]:
        try:
            text = decode(data, encoding, start)
        except UnicodeDecodeError:
            continue
        yield encoding, text


def find_header_offset(text: str) -> int | None:
    """Return the character offset of the first line that looks like a header, or None."""
    match = any(
        keyword in text for keyword in HEADER_KEYWORDS
    ) and _HEADER_PATTERN.search(text)
    return match.start() if match else None


def compute_range_stats(text: str, in_quotes: bool) -> RangeStats:
    unquoted = _QUOTED_FIELD_PATTERN.sub("cell", '"' * in_quotes + text)
    comma_counts = [line.count(",") for line in unquoted.split("\n") if line]
    if not comma_counts:
        return RangeStats(0, 0, 0, 0, False)
    return RangeStats(
        len(comma_counts),
        comma_counts[0],
        comma_counts[-1],
        max(comma_counts),
        not unquoted.endswith("\n"),
    )


def compute_record_spans(
    range_stats: Iterable[Sequence[RangeStats]],
) -> list[RecordSpan] | None:
    """Return the record span of each range from the header on, given its stats per quote state.

    Returns None if the file has no header, a record wider than the header, or an unclosed quote.
    """
    spans, in_quotes, records_before = [], False, 0
    header_commas = None
    max_commas = 0
    carried_commas = 0
    for stats_by_quote_state in range_stats:
        stats = stats_by_quote_state[in_quotes]
        spans.append(RecordSpan(in_quotes, records_before, stats.records - in_quotes))
        first_commas = carried_commas + stats.first_commas
        first_record_continues = stats.records == 1 and stats.ends_in_quotes
        if header_commas is None and stats.records and not first_record_continues:
            header_commas = first_commas
        max_commas = max(max_commas, first_commas, stats.most_commas)
        carried_commas = (
            first_commas
            if first_record_continues
            else stats.last_commas * stats.ends_in_quotes
        )
        records_before = records_before + spans[-1].count
        in_quotes = stats.ends_in_quotes
    return spans if header_commas == max_commas and not in_quotes else None


def split_lines(text: str, encoding: str, first_line_no: int) -> Iterator[tuple]:
    """Yield the lines of ``text`` in blocks, numbering lines from ``first_line_no``."""
    for block_idx, block in enumerate(batched(text.split("\n")[:-1], BLOCK_ITEMS)):
        yield encoding, first_line_no + block_idx * BLOCK_ITEMS, block


@contextmanager
def _iter_records(
    file: BinaryIO, encoding: str, start: int, offset: int, in_quotes: bool
) -> Iterator[Iterator[list[str]]]:
    """Open an iterator over records starting at least ``offset`` characters after byte ``start``."""
    csv.field_size_limit(2**31 - 1)
    file.seek(start)
    lines = io.TextIOWrapper(
        file, _get_codec(encoding, start), errors="replace", newline=None
    )
    try:
        lines.read(offset)
        yield filter(
            None, islice(csv.reader(chain('"' * in_quotes, lines)), in_quotes, None)
        )
    finally:
        lines.detach()


def split_records(
    file: BinaryIO,
    encoding: str,
    header_start: int,
    offset: int,
    start: int,
    *span: int,
) -> Iterator[tuple]:
    """Yield blocks of the records that start in a range, reading past its end to finish the last.

    The header is ``offset`` characters into the range at ``header_start``. That range yields a
    block even if it has no data records.
    """
    in_quotes, records_before, record_count = span
    with _iter_records(file, encoding, header_start, offset, False) as records:
        headers = next(records)
    with _iter_records(
        file, encoding, start, offset * (start == header_start), in_quotes
    ) as records:
        data_records = islice(records, 0 if records_before else 1, record_count)
        rows = ([cell or None for cell in record] for record in data_records)
        first_row_idx = max(records_before - 1, 0)
        yield headers, first_row_idx, list(islice(rows, BLOCK_ITEMS))
        for block_idx, block in enumerate(batched(rows, BLOCK_ITEMS), start=1):
            yield headers, first_row_idx + block_idx * BLOCK_ITEMS, block
