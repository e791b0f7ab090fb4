"""Read monthly CSV extracts.

Spark's CSV reader supports one encoding and one schema per scan. These files vary in both, and
their header follows a variable-length preamble, so tasks decode and parse them directly. Small
files are read whole and large files in parallel byte ranges. Both paths produce the same rows.
"""

from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.text import strip
from quayside.schemas import LINE_BLOCKS_SCHEMA, RECORD_BLOCKS_SCHEMA
from quayside.sources.extract_ranges import RangeReader
from quayside.sources.extract_text import (
    MALFORMED_BLOCK,
    compute_range_stats,
    iter_decodings,
    find_header_offset,
    compute_record_spans,
    split_lines,
    split_records,
)
from quayside.sources.files import (
    EXTRACT_SUFFIX,
    filter_by_suffix,
    materialize_files,
    get_file_size,
    spread,
    parse_files,
)

# Maximum bytes a task decodes at once. Approximate, because ranges align to line boundaries.
RANGE_BYTES = 2**23


def _read_line_blocks(file: BinaryIO) -> Iterator[tuple]:
    encoding, text = next(iter_decodings(file.read(), 0))
    return split_lines(text, encoding, 0)


def _read_record_blocks(file: BinaryIO) -> Iterator[tuple]:
    encoding, text = next(iter_decodings(file.read(), 0))
    offset = find_header_offset(text) or 0
    spans = compute_record_spans(
        [[compute_range_stats(text[offset:], in_quotes=False)]]
    )
    if spans is None:
        return iter([MALFORMED_BLOCK])
    return split_records(file, encoding, 0, offset, 0, *spans[0])


def _read_blocks(
    files_df: DataFrame,
    read_small_file: Callable[[BinaryIO], Iterator[tuple]],
    read_large_files: Callable[[RangeReader], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Read small extracts whole and large extracts by byte range.

    A file listing already includes sizes. A file table is scanned for them within the JVM.
    """
    extracts_df = filter_by_suffix(files_df, EXTRACT_SUFFIX)
    is_large = F.zeroifnull(get_file_size(files_df)) > RANGE_BYTES
    blocks_df = parse_files(
        spread(extracts_df.filter(~is_large)), read_small_file, schema
    )
    if not extracts_df.filter(is_large).count():
        return blocks_df
    return blocks_df.union(
        read_large_files(
            RangeReader(materialize_files(extracts_df.filter(is_large)), RANGE_BYTES)
        )
    )


def read_decoded_lines(files_df: DataFrame) -> DataFrame:
    """Return the unparsed lines of every extract, with each file's detected encoding."""
    return (
        _read_blocks(
            files_df, _read_line_blocks, RangeReader.line_blocks, LINE_BLOCKS_SCHEMA
        )
        .select(
            "source_file",
            "encoding",
            "first",
            F.posexplode("lines").alias("at", "line_text"),
        )
        .withColumn("line_no", F.col("first") + F.col("at"))
        .select("source_file", "line_no", "encoding", "line_text")
    )


def record_blocks(files_df: DataFrame) -> DataFrame:
    """Parse each extract into one or more blocks of ``headers`` and ``records`` from row ``first``.

    A malformed or blank file produces one block with null ``headers``. Header-only transformations
    are cheaper here than after :func:`explode_records`. Records are not shuffled.
    """
    return _read_blocks(
        files_df, _read_record_blocks, RangeReader.record_blocks, RECORD_BLOCKS_SCHEMA
    )


def explode_records(blocks: DataFrame) -> DataFrame:
    """Return one row per record. ``row_idx`` and ``values`` are null for a file with no records."""
    return (
        blocks.select("*", F.posexplode_outer("records").alias("at", "values"))
        .withColumn("row_idx", F.col("first") + F.col("at"))
        .drop("first", "at", "records")
    )


def extract_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per record and header column of each well-formed extract. Empty cells are null."""
    blocks_df = record_blocks(files_df).withColumn(
        "headers", F.transform("headers", strip)
    )
    return (
        explode_records(blocks_df.filter(F.size("records") > 0))
        .select("*", F.posexplode("headers").alias("col_idx", "header_text"))
        .withColumn("cell_text", F.get("values", "col_idx"))
        .select("source_file", "row_idx", "col_idx", "header_text", "cell_text")
    )
