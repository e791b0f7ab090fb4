"""A streaming source that discovers new files in a directory.

Spark's file source skips empty files and certain file names, and keeps every path in memory. This
source lists the directory before each micro-batch and records new files as the next page of a
journal. The offset is the page count. Pages are immutable, so a replayed batch gets the same
files, and each file is ingested once regardless of its timestamp.

Most pages are small. Their file names are buffered in memory and compacted into a pack file once
they would fill a page, so the cost of polling does not grow with the number of batches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from quayside.schemas import FILE_LISTING_SCHEMA
from quayside.sources.files import PAGE_FILES, iter_listing_pages


class ArrivalsReader(DataSourceStreamReader):
    def __init__(self, folder_uri: str, journal_uri: str, batch_bytes: int):
        self.folder_uri = folder_uri
        self.batch_bytes = batch_bytes
        self.pages = 0
        self.file_system, self.journal = FileSystem.from_uri(journal_uri)
        self.packs, self.unpacked = 0, []

    def _path(self, page_index: int) -> str:
        return f"{self.journal}/{page_index}.parquet"

    def _pack_path(self, pack_index: int) -> str:
        return f"{self.journal}/names-{pack_index}.parquet"

    def _exists(self, path: str) -> bool:
        return self.file_system.get_file_info(path).is_file

    def _load(self, path: str, columns: list[str] | None = None) -> pa.Table:
        with self.file_system.open_input_file(path) as file:
            return pq.ParquetFile(file).read(columns)

    def _store(self, table: pa.Table, path: str) -> None:
        temp_path = f"{self.journal}/_draft"
        self.file_system.create_dir(self.journal)
        pq.write_table(table, temp_path, filesystem=self.file_system)
        self.file_system.move(temp_path, path)

    def _catch_up(self) -> None:
        """Load newly written packs and pages, compacting buffered names once they fill a page."""
        while self._exists(path := self._pack_path(self.packs)):
            self.pages = self._load(path, ["pages"])["pages"][0].as_py()
            self.packs, self.unpacked = self.packs + 1, []
        while self._exists(path := self._path(self.pages)):
            self.unpacked += self._load(path, ["file_name"])["file_name"].to_pylist()
            self.pages += 1
            if len(self.unpacked) >= PAGE_FILES:
                pack_data = {
                    "file_name": self.unpacked,
                    "pages": [self.pages] * len(self.unpacked),
                }
                self._store(pa.table(pack_data), self._pack_path(self.packs))
                self.packs, self.unpacked = self.packs + 1, []

    def _taken_names(self) -> Iterator[pa.Array | pa.ChunkedArray]:
        yield pa.array(self.unpacked, pa.string())
        for pack_index in range(self.packs):
            yield self._load(self._pack_path(pack_index), ["file_name"])["file_name"]

    def _new_files(self) -> pa.Table | None:
        """Return about one page of unseen files without loading the full listing or journal."""
        new_batches = []
        for listing in iter_listing_pages(self.folder_uri):
            for seen_names in self._taken_names():
                listing = listing.filter(
                    pc.invert(pc.is_in(listing["file_name"], seen_names))
                )
            new_batches += filter(len, [listing])
            if sum(map(len, new_batches)) >= PAGE_FILES:
                break
        return pa.Table.from_batches(new_batches) if new_batches else None

    def _add_page(self, files: pa.Table) -> None:
        """Journal the oldest ``files`` that fit in ``batch_bytes``, always taking at least one."""
        files = files.sort_by([("arrived_at", "ascending"), ("file_name", "ascending")])
        num_files = np.searchsorted(
            files["length"].to_numpy().cumsum(), self.batch_bytes, "right"
        )
        self._store(files.slice(0, max(num_files, 1)), self._path(self.pages))
        self._catch_up()

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        self._catch_up()
        if new_files := self._new_files():
            self._add_page(new_files)
        return {"pages": self.pages}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(range(start["pages"], end["pages"]))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for page_index in partition.value:
            yield from self._load(self._path(page_index)).to_batches()


class ArrivalsDataSource(DataSource):
    """File arrival source. Options: ``folder`` (URI), ``journal`` (URI) and ``batch_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "quayside_arrivals"

    def schema(self) -> StructType:
        return FILE_LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> ArrivalsReader:
        options = self.options
        return ArrivalsReader(
            options["folder"], options["journal"], int(options["batch_bytes"])
        )
