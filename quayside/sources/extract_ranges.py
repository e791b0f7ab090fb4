"""Parallel reader for large extract files.

Each file is split into byte ranges, and each range owns the lines that start in it. Reading takes
three passes, with only a few statistics per range shuffled between them:

1. Profile each range for valid encodings, line count and header offset. The file uses the most
   preferred encoding that decodes every range, and the first header found.
2. Count the records in each range from the header onward, once assuming it starts outside quotes
   and once inside. A prefix scan resolves the actual quote state, numbers the records, and
   determines whether the file is well formed.
3. Parse the records in each range of a well-formed file.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from quayside.schemas import (
    LINE_BLOCKS_SCHEMA,
    RECORD_BLOCKS_SCHEMA,
    TEXT,
    nullable_struct,
)
from quayside.sources.extract_text import (
    ENCODINGS,
    MALFORMED_BLOCK,
    RangeStats,
    compute_range_stats,
    decode,
    iter_decodings,
    find_header_offset,
    compute_record_spans,
    split_lines,
    split_records,
)
from quayside.sources.files import READ_BYTES, TASK_BYTES, parse_files
from quayside.storage import checkpointed

LONG = LongType()

FILE_SCHEMA = nullable_struct(file_name=TEXT, folder_uri=TEXT, path=TEXT)
RANGE_PROFILE_SCHEMA = nullable_struct(
    number=LONG,
    ranges=LONG,
    encoding=TEXT,
    start=LONG,
    end=LONG,
    lines=LONG,
    header_offset=LONG,
)
RANGE_POSITION_SCHEMA = nullable_struct(
    encoding=TEXT, header_start=LONG, offset=LONG, start=LONG
)
RANGE_STATS_SCHEMA = nullable_struct(
    **dict.fromkeys(RangeStats._fields[:-1], LONG), ends_in_quotes=BooleanType()
)
RECORD_SPAN_SCHEMA = nullable_struct(in_quotes=BooleanType(), before=LONG, count=LONG)
FILE_SPLIT_SCHEMA = StructType(
    [*FILE_SCHEMA, *RANGE_POSITION_SCHEMA, *RECORD_SPAN_SCHEMA]
)

_LINE_END = re.compile(rb"[\r\n]")


def _find_line_start(file: BinaryIO, position: int, limit: int) -> int:
    """Return the offset of the first line start at or after ``position``, capped at ``limit``."""
    if not 0 < position < limit:
        return min(position, limit)
    chunk_start = file.seek(position - 1)
    while chunk_start < limit and (chunk := file.read(READ_BYTES)):
        if match := _LINE_END.search(chunk):
            line_end = file.seek(chunk_start + match.start())
            return min(line_end + (2 if file.read(2) == b"\r\n" else 1), limit)
        chunk_start += len(chunk)
    return limit


def _read(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)


def examine(
    file: BinaryIO, number: int, range_bytes: int, length: int
) -> Iterator[tuple]:
    """Yield a range's bounds, line count and header offset for each encoding that decodes it."""
    limit = min((number + 1) * range_bytes, length)
    start = _find_line_start(file, number * range_bytes, limit)
    end = _find_line_start(file, limit, length) if start < limit else start
    for encoding, text in iter_decodings(_read(file, start, end), start):
        yield encoding, start, end, text.count("\n"), find_header_offset(text)


def count_records(
    file: BinaryIO, encoding: str, header_start: int, offset: int, start: int, end: int
) -> Iterator[tuple]:
    text = decode(_read(file, start, end), encoding, start)[
        offset * (start == header_start) :
    ]
    yield ([compute_range_stats(text, False), compute_range_stats(text, True)],)


def _assign_record_spans(counted: pa.Table) -> pa.Table:
    """Return a file's ranges in which records start, or one range with a null span if malformed."""
    ranges = counted.sort_by("start").to_pylist()
    spans = compute_record_spans(
        [RangeStats(**stats) for stats in row["cases"]] for row in ranges
    )
    splits = [
        row | span._asdict() for row, span in zip(ranges, spans or []) if span.count
    ]
    return pa.Table.from_pylist(
        splits or ranges[:1], to_arrow_schema(FILE_SPLIT_SCHEMA)
    )


def _read_range_records(file: BinaryIO, *place_and_share) -> Iterator[tuple]:
    is_malformed = place_and_share[-1] is None
    return (
        iter([MALFORMED_BLOCK])
        if is_malformed
        else split_records(file, *place_and_share)
    )


def _read_range_lines(
    file: BinaryIO, encoding: str, start: int, end: int, first: int
) -> Iterator[tuple]:
    return split_lines(
        decode(_read(file, start, end), encoding, start), encoding, first
    )


class RangeReader:
    """Read large files in ranges of ``range_bytes``. The constructor eagerly runs the first pass."""

    def __init__(self, files_df: DataFrame, range_bytes: int):
        files_df = files_df.withColumn(
            "ranges", F.expr(f"(length - 1) div {range_bytes} + 1")
        )
        num_ranges, total_bytes = files_df.agg(F.sum("ranges"), F.sum("length")).first()
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        self.tasks = min(num_ranges, max(parallelism, total_bytes // TASK_BYTES))

        ranges_df = files_df.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("ranges") - 1))
        )
        profiles_df = parse_files(
            ranges_df.withColumn("range_bytes", F.lit(range_bytes)).repartition(
                self.tasks
            ),
            examine,
            StructType([*FILE_SCHEMA, *RANGE_PROFILE_SCHEMA]),
            keep=[*FILE_SCHEMA.names, "number", "ranges"],
            given=["number", "range_bytes", "length"],
        )
        decodes_all_ranges = F.count("*").over(
            Window.partitionBy("path", "encoding")
        ) == F.col("ranges")
        encoding_rank = F.when(
            decodes_all_ranges,
            F.array_position(F.lit(list(ENCODINGS)), F.col("encoding")),
        )
        self.ranges = checkpointed(
            profiles_df.withColumn("preference", encoding_rank)
            .withColumn("best", F.min("preference").over(Window.partitionBy("path")))
            .where(
                (F.col("preference") == F.col("best")) & (F.col("start") < F.col("end"))
            )
        )

    def line_blocks(self) -> DataFrame:
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("path").orderBy("start")
        )
        indexed_df = self.ranges.withColumn(
            "first", cumulative_lines - F.col("lines")
        ).repartition(self.tasks)
        arg_columns = ["encoding", "start", "end", "first"]
        return parse_files(
            indexed_df, _read_range_lines, LINE_BLOCKS_SCHEMA, given=arg_columns
        )

    def record_blocks(self) -> DataFrame:
        header_candidate = F.when(
            F.isnotnull("header_offset"), F.struct("start", "header_offset")
        )
        header_fields = {
            "header_start": "header.start",
            "offset": "header.header_offset",
        }
        data_ranges_df = (
            self.ranges.withColumn(
                "header", F.min(header_candidate).over(Window.partitionBy("path"))
            )
            .withColumns(
                {name: F.zeroifnull(field) for name, field in header_fields.items()}
            )
            .where(F.col("start") >= F.col("header_start"))
        )
        range_stats_df = parse_files(
            data_ranges_df.repartition(self.tasks),
            count_records,
            StructType(
                [
                    *FILE_SCHEMA,
                    *RANGE_POSITION_SCHEMA,
                    *nullable_struct(cases=ArrayType(RANGE_STATS_SCHEMA)),
                ]
            ),
            keep=[*FILE_SCHEMA.names, *RANGE_POSITION_SCHEMA.names],
            given=[*RANGE_POSITION_SCHEMA.names, "end"],
        )
        splits_df = (
            range_stats_df.groupBy("path")
            .applyInArrow(_assign_record_spans, FILE_SPLIT_SCHEMA)
            .repartition(self.tasks)
        )
        return parse_files(
            splits_df,
            _read_range_records,
            RECORD_BLOCKS_SCHEMA,
            given=[*RANGE_POSITION_SCHEMA.names, *RECORD_SPAN_SCHEMA.names],
        )
