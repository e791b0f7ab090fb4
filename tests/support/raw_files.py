"""Raw file builders and simple, unoptimized reference parsers for testing the library's readers."""

import io
import re
import zipfile
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

from tests.support.rows import make_extract_record

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
SHEET_COLUMNS = dict(
    A="country_raw", D="hs_code", E="description", F="value_raw", H="weight_raw"
)


def make_extract(*records: str, encoding: str = "cp950") -> bytes:
    """Build a CSV extract with the standard columns: direction, date, code, partner, value."""
    lines = ["統計資料查詢", "進出口別,日期,貨品號列,國家,美元(千元)", *records, ""]
    return "\r\n".join(lines).encode(encoding)


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = (
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with ``rows_xml`` in its first tab, deliberately stored as sheet2.xml."""
    decoy_row = '<row r="9"><c r="A9"><v>0</v></c></row>'
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings_xml}</sst>',
        "xl/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{decoy_row}</sheetData></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(*rows: tuple) -> bytes:
    """Build a workbook with (country, code, description, value, weight) rows below the header."""

    def build_cells_xml(row_number: int, row: tuple) -> str:
        return "".join(
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in zip(SHEET_COLUMNS, row)
            if text is not None
        )

    numbered_rows = enumerate([("Партнер", "8507"), *rows], start=4)
    return make_workbook_from_xml(
        "".join(
            f'<row r="{n}">{build_cells_xml(n, row)}</row>' for n, row in numbered_rows
        )
    )


def drop(folder: Path, files: dict[str, bytes]) -> str:
    """Write ``files`` to ``folder`` to simulate a download."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def read_csv_lines(folder) -> list[str]:
    """Return the header and data lines, asserting each part file has a BOM and the same header."""
    parts = [part.read_text("utf-8") for part in sorted(Path(folder).glob("part-*"))]
    assert parts and all(part.startswith("\N{BYTE ORDER MARK}") for part in parts)
    [header] = {part[1:].splitlines()[0] for part in parts}
    return [header, *(line for part in parts for line in part.splitlines()[1:])]


def decode_lines(content: bytes) -> tuple[str, list[str]]:
    encoding = "cp950-replace"
    text = content.decode("cp950", "replace")
    bom_encodings = ["utf-8-sig"] if content.startswith(b"\xef\xbb\xbf") else []
    for candidate in ["utf-8", "big5hkscs", "cp950", *bom_encodings]:
        try:
            encoding, text = candidate, content.decode(candidate)
        except UnicodeDecodeError:
            pass
    lines = re.split("\r\n|\r|\n", text)
    return encoding, lines if lines[-1] else lines[:-1]


def split_records(content: bytes) -> list[list[str]] | None:
    """Split an extract's header and records into cells. Return None if it is malformed or blank."""
    _, lines = decode_lines(content)
    header_pattern = re.compile("貨品號列|稅則號別|進出口別|年份|年月")
    header_indices = [
        n
        for n, line in enumerate(lines)
        if line.count(",") > 2 and header_pattern.search(line)
    ]
    text = "\n".join(lines[min(header_indices, default=0) :]) + "\n"
    cell_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\n]*)([,\n])')
    records, cells, position = [], [], 0
    while position < len(text):
        match = cell_pattern.match(text, position)
        if not match:
            return None
        position = match.end()
        if cells or match[0] != "\n":
            cells.append((match[1] or "").replace('""', '"') + match[2])
        if cells and match[3] == "\n":
            records, cells = [*records, cells], []
    return records if records and max(map(len, records)) == len(records[0]) else None


def parse_extract_rows(files: list[dict]) -> list[dict]:
    rows = []
    for file in files:
        if file["file_name"].endswith(".csv"):
            headers, *records = split_records(file["file_bytes"]) or [[]]
            for row_idx, cells in enumerate(records):
                padded = [cell or None for cell in cells] + [None] * len(headers)
                rows.append(
                    make_extract_record(
                        file["file_name"], row_idx, list(zip(headers, padded))
                    )
                )
    return rows


def read_sheet(content: bytes) -> dict[int, dict] | None:
    """Return the first tab's non-empty rows keyed by ``row_idx``, or None if not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            t.data for e in node.getElementsByTagName(tag) for t in e.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(first_sheet_path.removeprefix("/xl/"), "c"):
        column, row_number = re.fullmatch(
            "([A-Z]+)([0-9]+)", cell.getAttribute("r")
        ).groups()
        value = get_text(cell, "t") or get_text(cell, "v")
        value = shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        if value and column in SHEET_COLUMNS and int(row_number) > 4:
            rows.setdefault(int(row_number) - 5, {})[SHEET_COLUMNS[column]] = value
    return rows


def parse_sheet_rows(files: list[dict]) -> list[dict]:
    return [
        {"source_file": file["file_name"], "row_idx": row_idx, **cells}
        for file in files
        if file["file_name"].endswith(".xlsx")
        for row_idx, cells in (read_sheet(file["file_bytes"]) or {}).items()
    ]
