"""Tests for jobs that write to the same fact table concurrently."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from quayside import fact_store, storage
from quayside.defaults import FOCUS_LABELS
from quayside.jobs.restatement import restate
from quayside.store.merging import merge_rows
from quayside.store.versions import FactStore
from tests.support.compare import assert_same_rows
from tests.support.raw_files import read_csv_lines
from tests.support.rows import PRODUCT_GROUP_ROWS, make_df, make_monthly_row


@pytest.fixture
def store(spark, tmp_path) -> FactStore:
    return FactStore(spark, str(tmp_path / "shared fact"))


def make_monthly_df(spark, *values: int, hs6: str = "850760", **overrides):
    rows = [
        make_monthly_row("2024-01", "I", hs6, None, value, **overrides)
        for value in values
    ]
    return make_df(spark, "monthly_trade", rows)


def read_latest_rows(store: FactStore):
    return store.rows_of(store.latest().pieces).select("value_kusd", "added_in")


def inject_concurrent_commits(store: FactStore, *jobs) -> None:
    """Patch ``store.commit`` so that the next of ``jobs``, if any, commits before each attempt."""
    pending_jobs = list(jobs)
    original_commit = store.commit

    def commit_after_concurrent_job(*args):
        if pending_jobs:
            pending_jobs.pop(0)(FactStore(store.spark, store.folder))
        return original_commit(*args)

    store.commit = commit_after_concurrent_job


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    barrier = Barrier(8)

    def publish(path: str, text: str) -> str:
        with storage.publishing(spark, path) as staging_path:
            storage.write_text_file(spark, staging_path, text)
            barrier.wait(60)
        return text

    with ThreadPoolExecutor(barrier.parties) as pool:
        for path in (str(tmp_path / f"{i}.json") for i in range(40)):
            futures = [
                pool.submit(publish, path, str(job_id))
                for job_id in range(barrier.parties)
            ]
            published = [
                future.result()
                for future in futures
                if not isinstance(future.exception(), FileExistsError)
            ]
            assert published == [storage.read_text_file(spark, path)]


def test_refresh_adds_only_new_rows_after_commit_conflict(spark, store):
    store.load(make_monthly_df(spark, 1))
    inject_concurrent_commits(
        store, lambda other_store: merge_rows(other_store, make_monthly_df(spark, 2, 3))
    )
    assert merge_rows(store, make_monthly_df(spark, 1, 3, 4)).number == 3
    assert_same_rows(read_latest_rows(store), [(1, 1), (2, 2), (3, 2), (4, 3)])

    inject_concurrent_commits(
        store, lambda other_store: merge_rows(other_store, make_monthly_df(spark, 5))
    )
    assert (
        merge_rows(store, make_monthly_df(spark, 5)).number
        == store.latest().number
        == 4
    )


def test_refresh_fails_on_concurrent_overwrite(spark, store):
    store.load(make_monthly_df(spark, 1))
    inject_concurrent_commits(
        store, lambda other_store: other_store.load(make_monthly_df(spark, 7))
    )
    with pytest.raises(FileExistsError, match="Run this again"):
        merge_rows(store, make_monthly_df(spark, 1, 2))
    assert_same_rows(read_latest_rows(store), [(7, 2)])


def test_restatement_resolves_commit_conflicts_without_rereading_history(spark, store):
    store.load(
        make_monthly_df(spark, 1, 2, en_name="Old").union(
            make_monthly_df(spark, 8, hs6="999999")
        )
    )
    history_files = list(Path(store.root).glob("rows/*/*/*.parquet"))

    def merge_and_corrupt_history(other_store: FactStore) -> None:
        merge_rows(other_store, make_monthly_df(spark, 2, 3, en_name="Older"))
        # Corrupt the history files so that any attempt to reread them fails.
        assert [part.write_bytes(b"not Parquet") for part in history_files]

    inject_concurrent_commits(
        store,
        merge_and_corrupt_history,
        lambda other_store: merge_rows(
            other_store, make_monthly_df(spark, 9, hs6="999999")
        ),
    )
    product_groups_df = make_df(spark, "product_groups", PRODUCT_GROUP_ROWS)
    version = restate(store, product_groups_df, FOCUS_LABELS)

    assert [v.step for v in store.history()] == [
        "load",
        "refresh",
        "refresh",
        "restate",
    ]
    assert_same_rows(read_latest_rows(store), [(1, 1), (2, 1), (3, 2)])
    retired_df = spark.read.parquet(f"{store.folder}/retired_rows")
    assert_same_rows(retired_df.select("value_kusd"), [(8,), (9,)])
    assert restate(store, product_groups_df, FOCUS_LABELS) == version


def test_concurrently_written_csv_copy_is_flagged_incomplete(spark, store, monkeypatch):
    store.load(make_monthly_df(spark, 1))
    fact_store.update_csv_copy(store)
    merge_rows(store, make_monthly_df(spark, 2))

    def write_after_concurrent_job(*args, **kwargs) -> None:
        monkeypatch.undo()
        store.load(make_monthly_df(spark, 3))
        fact_store.update_csv_copy(store)
        fact_store.write_csv(*args, **kwargs)

    monkeypatch.setattr(fact_store, "write_csv", write_after_concurrent_job)
    with pytest.raises(FileExistsError, match="as well"):
        fact_store.update_csv_copy(store)
    assert storage.is_flagged(spark, f"{store.root}.csv.unfinished")
    fact_store.update_csv_copy(store)
    assert ["3.000" in line for line in read_csv_lines(f"{store.root}.csv")[1:]] == [
        True
    ]


def test_concurrent_derived_table_builds_do_not_overwrite_each_other(spark, store):
    pieces = store.load(make_monthly_df(spark, 1, 2)).pieces
    concurrent_dfs = []

    def count_rows(df):
        return df.groupBy("segment", "trade_year").count()

    def count_rows_after_concurrent_job(df):
        if not concurrent_dfs:
            concurrent_dfs.append(store.derived("counts", pieces, count_rows))
        return count_rows(df)

    delayed_df = store.derived("counts", pieces, count_rows_after_concurrent_job)
    for counts_df in (
        *concurrent_dfs,
        delayed_df,
        store.derived("counts", pieces, count_rows),
    ):
        assert_same_rows(counts_df.select("trade_year", "count"), [(2024, 2)])
    assert len(list(Path(store.root).glob("counts/build=*"))) == 2
