"""Streaming reader for the first sheet and the shared strings of an XLSX file."""

import errno
import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from string import digits
from typing import BinaryIO
from xml.etree import ElementTree

# The layout of the first sheet: header rows, then country, code, description, value and weight.
HEADER_ROWS = 4
COLUMNS = ("A", "D", "E", "F", "H")

# Maximum row number allowed by the XLSX format.
LAST_ROW = 1_048_576

FEED_BYTES = 2**16

# Exceptions raised when parsing a truncated, encrypted or otherwise corrupt workbook.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# A cell value: literal text, a shared string index, or None if empty.
Cell = str | int | None


class ReadFailure(Exception):
    """A file system error that does not imply a corrupt workbook. The task must be retried."""


class GuardedFile(io.RawIOBase):
    """File wrapper that keeps I/O failures distinct from corruption, even inside :mod:`zipfile`.

    Seeking only updates a stored position, so invalid offsets from a corrupt archive never reach
    the underlying file.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._position = 0
        self._size = file.seek(0, io.SEEK_END)

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError(
                errno.EINVAL, "The position lies before the start of the file."
            )
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        if not (read_size := remaining if size < 0 else min(size, remaining)):
            return b""
        try:
            self._file.seek(self._position)
            data = self._file.read(read_size)
        except Exception as error:
            raise ReadFailure(
                f"Reading at byte {self._position} failed: {error}"
            ) from error
        if len(data) < read_size:
            raise ReadFailure(f"Reading at byte {self._position} ended early.")
        self._position += read_size
        return data


class Workbook:
    """An open XLSX workbook. Any operation may raise one of ``CORRUPT_WORKBOOK_ERRORS``."""

    def __init__(self, file: GuardedFile):
        self._archive = zipfile.ZipFile(file)
        main_part = self._links("")["officeDocument"]
        parts = self._links(main_part)
        workbook = ElementTree.fromstring(self._archive.read(main_part))
        self._ns = workbook.tag.removesuffix("workbook")
        first_sheet = workbook.findall(f"{self._ns}sheets/{self._ns}sheet")[0]
        [rel_id] = (value for key, value in first_sheet.items() if key.endswith("}id"))
        self._sheet = parts[rel_id]
        self._strings = parts.get("sharedStrings")

    def unpacked_bytes(self) -> int:
        """Return the declared uncompressed size of the sheet and strings. Reads never exceed it."""
        parts = filter(None, (self._sheet, self._strings))
        return sum(self._archive.getinfo(part).file_size for part in parts)

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_xml = self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        targets = {}
        for rel in ElementTree.fromstring(rels_xml):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _children(
        self, part: str, parent_path: str, tag: str
    ) -> Iterator[ElementTree.Element]:
        """Stream ``tag`` elements under ``parent_path``, discarding them after use to free memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)

        def drain_children(completed: slice) -> Iterator[ElementTree.Element]:
            for parent in document.findall(parent_path):
                yield from (
                    child for child in parent[completed] if child.tag == self._ns + tag
                )
                del parent[completed]

        with self._archive.open(part) as stream:
            while chunk := stream.read(FEED_BYTES):
                parser.feed(chunk)
                yield from drain_children(slice(-1))
        parser.close()
        yield from drain_children(slice(None))

    def _text(self, item: ElementTree.Element) -> str:
        """Return the text of a plain or rich-text string item, excluding phonetic runs."""
        elements = (item, *item.findall(f"{self._ns}r"))
        return "".join(element.findtext(f"{self._ns}t", "") for element in elements)

    def _cells(self, row: ElementTree.Element, string_count: int) -> list[Cell]:
        """Return the row's values for ``COLUMNS``. A cell with no address is in the next column."""
        values, column, ns = {}, "", self._ns
        for cell in row.findall(f"{ns}c"):
            column_ref = cell.get("r", "").rstrip(digits)
            column = column_ref or column[:-1] + chr(ord(column[-1:] or "@") + 1)
            if column not in COLUMNS:
                continue
            inline_string = cell.find(f"{ns}is")
            raw_value = (
                cell.findtext(f"{ns}v")
                if inline_string is None
                else self._text(inline_string)
            )
            values[column] = raw_value or None
            if raw_value and cell.get("t") == "s":
                values[column] = range(string_count).index(int(raw_value))
        return [values.get(column) for column in COLUMNS]

    def strings(self) -> Iterator[str]:
        return map(
            self._text,
            self._children(self._strings, "*", "si") if self._strings else (),
        )

    def rows(self, string_count: int) -> Iterator[tuple[int, list[Cell]]]:
        """Yield ``(row_idx, cells)`` for each row after the header rows."""
        row_number = 0
        for row in self._children(self._sheet, f"*/{self._ns}sheetData", "row"):
            row_number = int(row.get("r", row_number + 1))
            if row_number > LAST_ROW:
                raise ValueError(f"No sheet has a row {row_number}.")
            if row_number > HEADER_ROWS:
                yield row_number - HEADER_ROWS - 1, self._cells(row, string_count)
