"""Tests for the journal that tracks which files a stream has ingested from a folder."""

import pytest

from quayside.sources import arrivals


@pytest.fixture
def folder(tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "PAGE_FILES", 8)
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw"


def make_reader(folder) -> arrivals.ArrivalsReader:
    return arrivals.ArrivalsReader(
        folder.as_uri(), (folder.parent / "journal").as_uri(), 2**20
    )


def taken(reader: arrivals.ArrivalsReader) -> list[str]:
    [partition] = reader.partitions(reader.initialOffset(), reader.latestOffset())
    return [
        name
        for batch in reader.read(partition)
        for name in batch["file_name"].to_pylist()
    ]


def test_each_file_is_ingested_once_across_compactions_and_restarts(folder):
    names = [f"{i}.csv" for i in range(30)]
    reader = make_reader(folder)
    for i, name in enumerate(names):
        (folder / name).touch()
        reader = reader if i % 4 else make_reader(folder)
        assert reader.latestOffset() == reader.latestOffset() == {"pages": i + 1}
    assert taken(make_reader(folder)) == names


def test_latest_offset_reads_compacted_files_instead_of_every_page(folder, monkeypatch):
    reader, load_calls = make_reader(folder), []
    for i in range(30):
        (folder / f"{i}.csv").touch()
        reader.latestOffset()
        assert len(reader.unpacked) < 8
    original_load = reader._load
    monkeypatch.setattr(
        reader, "_load", lambda *args: load_calls.append(args) or original_load(*args)
    )
    assert reader.latestOffset() == {"pages": 30} and len(load_calls) == 3


def test_crash_between_page_write_and_compaction_loses_no_files(folder, monkeypatch):
    def fail_on_compaction(table, path):
        if "pages" in table.column_names:
            raise InterruptedError
        original_store(table, path)

    reader = make_reader(folder)
    names = [f"{i}.csv" for i in range(9)]
    for name in names:
        (folder / name).touch()
    original_store = reader._store
    monkeypatch.setattr(reader, "_store", fail_on_compaction)
    with pytest.raises(InterruptedError):
        reader.latestOffset()
    assert sorted(taken(make_reader(folder))) == names
