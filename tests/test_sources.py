"""Tests for reading raw files and manually maintained lookups. The corrupt files are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from quayside.sources import extracts, workbooks
from quayside.sources.files import BLOCK_ITEMS, read_files
from quayside.sources.tables import read_lookup
from quayside.sources.workbooks import sheet_rows, read_workbook_contents
from tests.support import raw_files
from tests.support.compare import assert_same_rows
from tests.support.rows import PRODUCT_GROUP_ROWS, make_df, make_raw_file


def make_files_df(spark, contents: dict[str, bytes]):
    return make_df(
        spark, "extract_files", [make_raw_file(*file) for file in contents.items()]
    )


def test_encoding_is_detected_per_file(spark):
    contents = {
        "a.csv": "進口".encode("cp950"),
        "b.csv": "邨".encode("big5hkscs"),
        "c.csv": "中国大陆".encode(),
        "d.csv": "é".encode("utf-8-sig"),
        "e.csv": "進".encode("cp950") + b"\xff!",
        "empty.csv": b"",
        "other.txt": b"x",
    }
    assert_same_rows(
        extracts.read_decoded_lines(make_files_df(spark, contents)),
        [
            ("a.csv", 0, "cp950", "進口"),
            ("b.csv", 0, "big5hkscs", "邨"),
            ("c.csv", 0, "utf-8", "中国大陆"),
            ("d.csv", 0, "utf-8-sig", "é"),
            ("e.csv", 0, "cp950-replace", "進\N{REPLACEMENT CHARACTER}!"),
        ],
    )


def test_only_carriage_returns_and_line_feeds_end_a_line(spark):
    lines_df = extracts.read_decoded_lines(
        make_files_df(spark, {"a.csv": b'a\r\n\n"b\rc"\x0c\x1c \n'})
    )
    expected = ["a", "", '"b', 'c"\x0c\x1c ']
    assert_same_rows(lines_df.select("line_no", "line_text"), enumerate(expected))


def test_header_is_detected_after_preamble(spark):
    content = '年月,"二,個\n\n 年月 ,b,c,d\r\n\r\n1,"x\r\n\r\n""y""",, z \n2\n'.encode(
        "cp950"
    )
    cells_df = extracts.extract_cells(make_files_df(spark, {"a.csv": content})).drop(
        "source_file"
    )
    headers = ["年月", "b", "c", "d"]
    records = [["1", 'x\n\n"y"', None, " z "], ["2", None, None, None]]
    assert_same_rows(
        cells_df,
        [
            (r, c, headers[c], cell)
            for r, row in enumerate(records)
            for c, cell in enumerate(row)
        ],
    )


def test_malformed_files_are_skipped_without_failing_the_read(spark):
    valid_prefix = b"a,b\n" + b"1,2\n" * (3 * BLOCK_ITEMS)
    contents = {
        "open.csv": valid_prefix + b'"x',
        "long.csv": valid_prefix + b"1,2,3",
        "good.csv": b"\na\n1",
    }
    assert_same_rows(
        extracts.extract_cells(make_files_df(spark, contents)),
        [("good.csv", 0, 0, "a", "1")],
    )


def test_large_file_is_split_across_partitions_with_contiguous_row_numbers(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(extracts, "RANGE_BYTES", 20_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = 12 * BLOCK_ITEMS + 5
    long_cell = "x" * 200_000
    content = "\n".join(
        ["n,text", *map(str, range(row_count)), f"{row_count},{long_cell}"]
    ).encode()
    blocks_df = extracts.record_blocks(make_files_df(spark, {"a.csv": content}))
    assert blocks_df.select(F.spark_partition_id()).distinct().count() > 1
    records_df = extracts.explode_records(blocks_df).select("row_idx", "values")
    expected = [(n, [str(n)]) for n in range(row_count)] + [
        (row_count, [str(row_count), long_cell])
    ]
    assert_same_rows(records_df, expected)


@pytest.fixture(params=["held", "joined"])
def either_way(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(workbooks, "HELD_BYTES", 0)


def test_reads_all_workbook_cell_types(spark, either_way):
    shared_strings_xml = (
        "<si><t> plain </t></si><si><t/></si>"
        "<si><r><t>two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row r="4"><c r="A4" t="s"><v>0</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="D5" t="s"><v>1</v></c>'
        '<c r="E5" t="s"><v>2</v></c><c r="F5"><f>1+1</f><v>2.0E0</v></c>'
        '<c r="AH5"><v>9</v></c></row>'
        '<row r="6"><c r="B6"><v>1</v></c><c r="D6" s="1"/></row>'
        '<row r="9"><c r="H9" t="inlineStr"><is><t>a &amp; b</t></is></c></row>'
        "<row><c><v>1</v></c><c/><c/><c><v>4</v></c></row>"
    )
    workbook = raw_files.make_workbook_from_xml(rows_xml, shared_strings_xml)
    contents_df = read_workbook_contents(make_files_df(spark, {"a.xlsx": workbook}))
    assert_same_rows(
        sheet_rows(contents_df).drop("source_file"),
        [
            (0, " plain ", None, "two runs", "2.0E0", None),
            (4, None, None, None, None, "a & b"),
            (5, "1", "4", None, None, None),
        ],
    )


def test_corrupt_workbook_yields_no_sheet_rows(spark, either_way):
    valid_workbook = raw_files.make_workbook(("Китай",))
    first_row_xml = '<row r="5"><c r="A5"><v>1</v></c></row>'
    corrupt_files = {
        "empty": b"",
        "cut": valid_workbook[:-30],
        "flipped": valid_workbook.replace(b"PK\x03\x04", b"PK\x03\x05"),
        "broken late": raw_files.make_workbook_from_xml(f"{first_row_xml}<row>"),
        "endless": raw_files.make_workbook_from_xml(
            f'<row r="{2**70}"><c><v>1</v></c></row>'
        ),
        "dangling": raw_files.make_workbook_from_xml(
            f'{first_row_xml}<row><c t="s"><v>7</v></c></row>'
        ),
    }
    files = {
        **corrupt_files,
        "good": valid_workbook,
        "blank": raw_files.make_workbook(),
    }
    contents_df = read_workbook_contents(
        make_files_df(spark, {f"{n}.xlsx": content for n, content in files.items()})
    )
    assert_same_rows(
        contents_df.select("source_file", "is_readable", "row_idx"),
        [("good.xlsx", True, 0), ("blank.xlsx", True, None)]
        + [(f"{name}.xlsx", False, None) for name in corrupt_files],
    )


def test_reads_all_top_level_files_and_preserves_their_names(spark, tmp_path):
    names = ["12 month.csv", "100% 進口 [1].csv", "_I.csv", ".a:b.csv"]
    folder = tmp_path / "5% 下載"
    raw_files.drop(folder / "older.csv", {"below.csv": b"x"})
    files_df = read_files(
        spark, raw_files.drop(folder, dict.fromkeys(names, b"x") | {"empty": b""})
    )
    assert_same_rows(
        files_df.select("file_name", "length"), [*zip(names, [1] * 4), ("empty", 0)]
    )
    lines_df = extracts.read_decoded_lines(files_df).select("source_file", "line_text")
    assert_same_rows(lines_df, [(name, "x") for name in names])


def test_reads_file_larger_than_binary_column_limit(spark, tmp_path):
    # Sparse file: a 3 GB hole that uses no disk space, followed by the workbook.
    with open(tmp_path / "large.xlsx", "wb") as file:
        file.seek(3 * 2**30)
        file.write(raw_files.make_workbook(("Китай",)))
    sheet_df = sheet_rows(read_workbook_contents(read_files(spark, str(tmp_path))))
    assert_same_rows(sheet_df.select("country_raw"), [("Китай",)])


def test_reads_lookup_tables_from_json_or_csv(spark, tmp_path):
    (tmp_path / "product_groups.json").write_text(
        json.dumps(PRODUCT_GROUP_ROWS, indent=2)
    )
    (tmp_path / "partner_flags.csv").write_text(
        'country,flag_text\n"德,國",DE\n', "utf-8-sig"
    )
    groups_df = read_lookup(spark, str(tmp_path), "product_groups")
    assert (
        groups_df.collect()
        == make_df(spark, "product_groups", PRODUCT_GROUP_ROWS).collect()
    )
    assert_same_rows(
        read_lookup(spark, str(tmp_path), "partner_flags"), [("德,國", "DE")]
    )
    with pytest.raises(FileNotFoundError, match="header_aliases"):
        read_lookup(spark, str(tmp_path), "header_aliases")
