"""Read annual XLSX workbooks. Spark has no XLSX reader, so tasks parse the required columns.

A corrupt workbook must produce no rows, but corruption may only be detected at the end of the file.
Small workbooks are therefore buffered until fully parsed. Large ones are streamed as shared
strings, cells and a per-file readability status, which Spark then joins.
"""

from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

from quayside.operators.joins import join_summary, materialize_for_join
from quayside.schemas import SHEET_ROWS_SCHEMA, TEXT, nullable_struct
from quayside.sources.files import (
    BATCH_BYTES,
    BLOCK_ITEMS,
    WORKBOOK_SUFFIX,
    filter_by_suffix,
    spread,
    parse_files,
)
from quayside.sources.workbook_parts import (
    CORRUPT_WORKBOOK_ERRORS,
    GuardedFile,
    Workbook,
)
from quayside.storage import checkpointed

# Maximum uncompressed XML size (sheet plus shared strings) for buffering a workbook in memory.
HELD_BYTES = 2**26

FIELDS = SHEET_ROWS_SCHEMA.names[2:]
ROW_BLOCKS_SCHEMA = nullable_struct(
    source_file=TEXT,
    is_readable=BooleanType(),
    rows=ArrayType(StructType(SHEET_ROWS_SCHEMA.fields[1:])),
)

# A shared string has an index and text. A cell has a position and either a string index or text.
ITEM_SCHEMA = nullable_struct(
    serial=LongType(),
    row_idx=LongType(),
    field=IntegerType(),
    string=LongType(),
    text=TEXT,
)
ITEM_BLOCKS_SCHEMA = nullable_struct(
    source_file=TEXT, is_readable=BooleanType(), items=ArrayType(ITEM_SCHEMA)
)


def row_blocks(file: BinaryIO) -> Iterator[tuple]:
    """Yield blocks of a small workbook's rows, only after it has been fully parsed."""
    guarded_file, rows = GuardedFile(file), []
    try:
        workbook = Workbook(guarded_file)
        if workbook.unpacked_bytes() > HELD_BYTES:
            return
        shared_strings = [text or None for text in workbook.strings()]
        for row_idx, cells in workbook.rows(len(shared_strings)):
            values = [
                shared_strings[cell] if isinstance(cell, int) else cell
                for cell in cells
            ]
            if any(values):
                rows.append((row_idx, *values))
    except CORRUPT_WORKBOOK_ERRORS:
        yield False, []
        return
    for block in batched(rows, BLOCK_ITEMS) if rows else [[]]:
        yield True, block


def _iter_items(workbook: Workbook) -> Iterator[tuple]:
    string_count = 0
    for string_count, text in enumerate(workbook.strings(), start=1):
        yield None, None, None, string_count - 1, text or None
    for serial, (row_idx, cells) in enumerate(workbook.rows(string_count)):
        for field_idx, cell in enumerate(cells):
            if cell is not None:
                content = (cell, None) if isinstance(cell, int) else (None, cell)
                yield serial, row_idx, field_idx, *content


def item_blocks(file: BinaryIO) -> Iterator[tuple]:
    """Yield blocks of a large workbook's strings and cells. The final block sets ``is_readable``."""
    guarded_file = GuardedFile(file)
    block = []
    buffered_chars = 0
    is_large = False
    try:
        workbook = Workbook(guarded_file)
        is_large = workbook.unpacked_bytes() > HELD_BYTES
        for item in _iter_items(workbook) if is_large else ():
            block.append(item)
            buffered_chars += len(item[-1] or "")
            if len(block) >= BLOCK_ITEMS or buffered_chars >= BATCH_BYTES:
                yield None, block
                block, buffered_chars = [], 0
        final_block = True, block
    except CORRUPT_WORKBOOK_ERRORS:
        final_block = False, []
    if is_large:
        yield final_block


def _assemble_workbooks(blocks: DataFrame) -> DataFrame:
    """Reconstruct the rows of large workbooks from the output of :func:`item_blocks`."""
    status_df = blocks.select("source_file", "is_readable").dropna()
    items_df = blocks.select("source_file", F.inline("items"))
    cells_df = items_df.filter(F.isnotnull("row_idx"))
    shared_strings_df = (
        items_df.filter(F.isnull("row_idx"))
        .select("source_file", "string", "text")
        .dropna()
    )
    string_refs_df = cells_df.filter(F.isnotnull("string")).drop("text")
    pivot_exprs = (
        F.max(F.when(F.col("field") == i, F.col("text"))) for i in range(len(FIELDS))
    )
    rows_df = (
        join_summary(string_refs_df, shared_strings_df, ["source_file", "string"])
        .unionByName(cells_df.filter(F.isnotnull("text")))
        .join(materialize_for_join(status_df.filter("is_readable")), "source_file")
        .groupBy("source_file", "is_readable", "row_idx", "serial")
        .agg(*(expr.alias(name) for expr, name in zip(pivot_exprs, FIELDS)))
    )
    rows_df = checkpointed(rows_df.drop("serial"))
    files_without_rows_df = status_df.join(
        rows_df.select("source_file").distinct(), "source_file", "anti"
    )
    return rows_df.unionByName(files_without_rows_df, allowMissingColumns=True)


def read_workbook_contents(files_df: DataFrame) -> DataFrame:
    """Return the sheet rows of every workbook, with an ``is_readable`` flag.

    An empty or unreadable workbook produces one placeholder row with a null ``row_idx``. Only
    corrupt content marks a workbook as unreadable; a file system error fails the task.
    """
    workbooks_df = spread(filter_by_suffix(files_df, WORKBOOK_SUFFIX))
    row_blocks_df = parse_files(workbooks_df, row_blocks, ROW_BLOCKS_SCHEMA)
    buffered_rows_df = row_blocks_df.select(
        "source_file", "is_readable", F.inline_outer("rows")
    )
    item_blocks_df = checkpointed(
        parse_files(workbooks_df, item_blocks, ITEM_BLOCKS_SCHEMA)
    )
    return (
        buffered_rows_df
        if item_blocks_df.isEmpty()
        else buffered_rows_df.unionByName(_assemble_workbooks(item_blocks_df))
    )


def sheet_rows(contents_df: DataFrame) -> DataFrame:
    """Drop placeholder rows from :func:`read_workbook_contents` and select ``sheet_rows`` columns."""
    return contents_df.filter(F.col("row_idx").isNotNull()).select(
        SHEET_ROWS_SCHEMA.names
    )
