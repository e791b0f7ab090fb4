"""Test large extracts, workbooks and directories, and read failures. All files are synthetic."""

import io
import os
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.jobs.annual_load import run_annual_load
from quayside.queries import extracts as extract_queries
from quayside.sources import extracts, files, workbooks
from quayside.sources.arrivals import ArrivalsReader
from quayside.sources.extract_ranges import count_records, examine
from quayside.sources.extract_text import ENCODINGS, compute_record_spans, split_records
from quayside.sources.tables import read_table
from quayside.sources.workbook_parts import GuardedFile, ReadFailure
from quayside.storage import checkpointed
from tests.support import raw_files
from tests.support.compare import assert_same_rows, get_query_plan

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    "a",
    "許",
    "邨",
    "\ufeff",
    "年月,b,c,d,e,f\n",
]


def split_in_ranges(content: bytes, range_bytes: int) -> list | None:
    """Run the three parsing passes serially over byte ranges and return the header and records."""
    file = io.BytesIO(content)
    range_ids = range(-(-len(content) // range_bytes))
    scans = [
        {row[0]: row[1:] for row in examine(file, n, range_bytes, len(content))}
        for n in range_ids
    ]
    encoding = next(name for name in ENCODINGS if all(name in scan for scan in scans))
    ranges = [scan[encoding] for scan in scans if scan[encoding][0] < scan[encoding][1]]
    expected_encoding, lines = raw_files.decode_lines(content)
    assert (encoding, sum(byte_range[2] for byte_range in ranges)) == (
        expected_encoding,
        len(lines),
    )

    header_pos = next(
        ((start, offset) for start, _, _, offset in ranges if offset is not None),
        (0, 0),
    )
    range_specs = [
        (encoding, *header_pos, start, end)
        for start, end, *_ in ranges
        if start >= header_pos[0]
    ]
    spans = compute_record_spans(
        next(count_records(file, *spec))[0] for spec in range_specs
    )
    records = []
    for spec, span in zip(range_specs, spans or []):
        blocks = split_records(file, *spec[:-1], *span) if span.count else ()
        for headers, first_row_idx, block in blocks:
            assert first_row_idx == len(records)
            records += [[cell or "" for cell in record] for record in block]
    return spans and [headers, *records]


@settings(deadline=None, max_examples=1_500)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), min_size=1, max_size=30).map("".join),
    st.sampled_from(["cp950", "big5hkscs", "utf-8", "utf-8-sig"]),
    st.sampled_from([b"", b"", b"\xa4", b"\xa4\n,"]),
    st.integers(1, 40),
)
def test_csv_parsing_is_independent_of_range_boundaries(
    text, encoding, suffix, range_bytes
):
    content = text.encode(encoding, "replace") + suffix
    assert split_in_ranges(content, range_bytes) == raw_files.split_records(content)


def test_large_csv_with_quoted_newlines_is_parsed_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(extracts, "RANGE_BYTES", 4_000)
    rng = random.Random(0)
    descriptions = ["", '5" 蓋', '"a,\r\n""b""\r\n"', '"' + "x,y\n" * 3_000 + '"']
    body = [
        f"{n},850760,德國,{rng.choices(descriptions, [200, 200, 200, 1])[0]}"
        for n in range(2_500)
    ]
    text = "\r\n".join(['說明,"未完'] * 900 + ["年月,貨品號列,國家,品名", *body])
    contents = {
        "plain.csv": text.encode("cp950"),
        "late rare character.csv": f"{text}\n1,2,邨".encode("big5hkscs"),
        "too wide.csv": f"{text}\n1,2,3,{descriptions[-1]},5".encode(),
        "open quote.csv": f'{text}\n"'.encode("utf-8-sig"),
        "blank.csv": b"\n" * 9_000,
        "short.csv": b"a\n1",
    }
    files_df = files.read_files(spark, raw_files.drop(tmp_path, contents))
    blocks_df = checkpointed(
        extracts.record_blocks(files_df).withColumn("task", F.spark_partition_id())
    )
    assert (
        blocks_df.filter("source_file = 'plain.csv'").select("task").distinct().count()
        > 1
    )

    expected = []
    for name, content in contents.items():
        headers, *records = raw_files.split_records(content) or [None]
        rows = [
            (name, n, headers, [c or None for c in cells])
            for n, cells in enumerate(records)
        ]
        expected += rows or [(name, None, None, None)]
    actual_df = extracts.explode_records(blocks_df).select(
        "source_file", "row_idx", "headers", "values"
    )
    assert len(expected) == 2 * 2_500 + 5
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "name", ["ingest_mixed_encoding", "ingest_preamble_csv", "ingest_audit"]
)
def test_range_reads_of_file_table_match_whole_file_reads(
    spark, data_dir, monkeypatch, name
):
    query = getattr(extract_queries, name)
    whole_file_df = checkpointed(query(spark, data_dir))
    monkeypatch.setattr(extracts, "RANGE_BYTES", 700)
    ranged_df = checkpointed(query(spark, data_dir))
    assert (
        whole_file_df.count() == ranged_df.count() > 0
        and whole_file_df.exceptAll(ranged_df).isEmpty()
    )


def test_records_are_not_shuffled(spark, small_dir):
    blocks_df = extracts.record_blocks(read_table(spark, small_dir, "extract_files"))
    assert (
        "Exchange" not in get_query_plan(blocks_df, "simple").partition("MapInArrow")[0]
    )


@pytest.mark.parametrize("held_bytes", [0, 20_000])
def test_shared_string_join_matches_in_memory_lookup(
    spark, data_dir, monkeypatch, held_bytes
):
    workbooks_df = read_table(spark, data_dir, "workbook_files")
    expected = workbooks.read_workbook_contents(workbooks_df).collect()
    monkeypatch.setattr(workbooks, "HELD_BYTES", held_bytes)
    assert_same_rows(workbooks.read_workbook_contents(workbooks_df), expected)


def test_large_workbook_is_streamed_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(workbooks, "HELD_BYTES", 2**20)
    row_count = 10_000
    shared_strings_xml = "".join(f"<si><t>{n:03000}</t></si>" for n in range(row_count))
    rows_xml = "".join(
        f'<row r="{n + 5}"><c t="s"><v>{n}</v></c></row>' for n in range(row_count)
    )
    workbook = io.BytesIO(
        raw_files.make_workbook_from_xml(rows_xml, shared_strings_xml)
    )
    tracemalloc.start()
    item_count = sum(len(block) for _, block in workbooks.item_blocks(workbook))
    in_memory_blocks = list(workbooks.row_blocks(workbook))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (item_count, in_memory_blocks) == (2 * row_count, []) and peak < len(
        shared_strings_xml
    ) / 8


@pytest.mark.parametrize("read_blocks", [workbooks.row_blocks, workbooks.item_blocks])
def test_io_errors_are_not_treated_as_file_corruption(monkeypatch, read_blocks):
    class FlakyFile(io.BytesIO):
        def read(self, size=-1):
            if not next(outcomes, True):
                raise ConnectionResetError
            return super().read(size)

    monkeypatch.setattr(
        workbooks, "HELD_BYTES", 10**6 * (read_blocks is workbooks.row_blocks)
    )
    workbook = raw_files.make_workbook(("Китай", "8507"))
    failures = 0
    for reads_before_failure in range(60):
        outcomes = iter([True] * reads_before_failure + [False])
        try:
            [(is_readable, content)] = read_blocks(FlakyFile(workbook))
            assert is_readable and content and not all(outcomes)
        except ReadFailure:
            failures += 1
    assert 10 < failures < 60


def test_read_error_preserves_existing_annual_fact_table(
    spark, lookups, tmp_path, monkeypatch
):
    def inject_read_failure(file):
        class FailingFile(io.BytesIO):
            def read(self, size=-1):
                raise ConnectionResetError

        content = file.read()
        return GuardedFile(FailingFile(content) if content == workbook_2024 else file)

    workbook_2023, workbook_2024 = (
        raw_files.make_workbook((name, "8507", None, "7"))
        for name in ("Китай", "Тайвань")
    )
    raw_dir = raw_files.drop(
        tmp_path / "raw", {"2023.xlsx": workbook_2023, "2024.xlsx": workbook_2024}
    )
    before = run_annual_load(spark, raw_dir, lookups, str(tmp_path)).table.collect()
    monkeypatch.setattr(workbooks, "GuardedFile", inject_read_failure)
    with pytest.raises(Exception, match="ReadFailure"):
        run_annual_load(spark, raw_dir, lookups, str(tmp_path))
    assert len(before) == 2
    assert_same_rows(read_table(spark, str(tmp_path), "annual_trade"), before)


def test_large_directory_listing_is_paginated_on_executor(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PAGE_FILES", 100)
    names = [f"_{n:0200}.csv" for n in range(5_000)]
    raw_files.drop(tmp_path, dict.fromkeys(names, b""))
    files.read_files(spark, str(tmp_path / names[0]))
    tracemalloc.start()
    page_sizes = {len(page) for page in files.iter_listing_pages(tmp_path.as_uri())}
    files_df = files.read_files(spark, str(tmp_path))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert page_sizes == {100} and peak < 200 * len(names) / 2
    assert_same_rows(files_df.select("file_name"), zip(names))


def test_offsets_resolve_to_same_files_after_restart(tmp_path, monkeypatch):
    def read_next_batch(start_offset: dict) -> tuple[dict, list[str]]:
        reader = ArrivalsReader(
            inbox.as_uri(), (tmp_path / "journal").as_uri(), batch_bytes=2
        )
        end_offset = reader.latestOffset()
        pages = (
            page
            for partition in reader.partitions(start_offset, end_offset)
            for page in reader.read(partition)
        )
        return end_offset, [
            name for page in pages for name in page["file_name"].to_pylist()
        ]

    monkeypatch.setattr(files, "PAGE_FILES", 2)
    inbox = tmp_path / "inbox"
    for age, (name, content) in enumerate(
        {"d": b"", "c": b"large", "b": b"1", "a": b"1"}.items()
    ):
        raw_files.drop(inbox, {name: content})
        os.utime(inbox / name, (1_000 - age,) * 2)
    assert read_next_batch({"pages": 0}) == ({"pages": 1}, ["a", "b"])
    assert read_next_batch({"pages": 0}) == ({"pages": 2}, ["a", "b", "c"])
    assert read_next_batch({"pages": 2}) == ({"pages": 3}, ["d"])
    assert read_next_batch({"pages": 3}) == ({"pages": 3}, [])
