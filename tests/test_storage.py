"""Tests for writing tables, reading them back, and recovering from interrupted writes."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrame

from quayside import fact_store, storage
from quayside.operators.filters import between_months
from quayside.queries import dashboard, monthly_views, supply_risk
from quayside.sinks import csv_files, merge
from quayside.sources.tables import read_table
from quayside.store.versions import FactStore
from tests.support.compare import assert_same_rows, get_query_plan
from tests.support.raw_files import read_csv_lines
from tests.support.rows import make_arrow_table, make_df, make_monthly_row


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        ",",
        '"',
        '""',
        '\\"',
        "\r",
        "a\r\nb\n",
        "#",
        "\0",
        "null",
        "a",
        "𠀀",
    ]
    rows = [(a, b, 1) for a in texts for b in texts]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    csv_files.write_csv(df, str(tmp_path))
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), df.schema), df)


def test_csv_is_sorted_across_part_files_and_overwrites_previous_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 7)
    csv_files.write_csv(spark.range(500), str(tmp_path))
    csv_files.write_csv(spark.range(30, 0, -1), str(tmp_path), ["id"])
    assert read_csv_lines(tmp_path) == ["id", *map(str, range(1, 31))]


def test_single_csv_file_is_replaced_atomically(spark, tmp_path):
    path = tmp_path / "report.csv"
    for row_count in (9, 3):
        csv_files.write_csv_file(
            spark.range(row_count, 0, -1), str(path), ["id"], ["No."]
        )
    with pytest.raises(ArithmeticException):
        csv_files.write_csv_file(
            spark.range(9).selectExpr("1 / id id"), str(path), ["id"], ["No."]
        )
    assert path.read_bytes() == "No.\n1\n2\n3\n".encode("utf-8-sig")
    assert list(tmp_path.glob("[!.]*")) == [path]
    with pytest.raises(FileExistsError, match="is a folder"):
        csv_files.write_csv_file(spark.range(1), str(tmp_path), ["id"], ["No."])


def test_fact_table_is_partitioned_by_year_and_sorted_within_files(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    fact_df = read_table(spark, awkward_dir, "monthly_trade")
    previous_df = make_df(
        spark, "monthly_trade", [make_monthly_row("1999-01", "I", "850760", "A", 1)]
    )
    fact_store.write_fact_table(previous_df, str(tmp_path))
    written_df = fact_store.write_fact_table(fact_df, str(tmp_path))
    assert_same_rows(written_df, fact_df)

    part_files = [Path(urlparse(file).path) for file in written_df.inputFiles()]
    expected_partitions = {f"trade_year={year}" for year in (2019, 2023, 2024, 2025)}
    assert {part_file.parent.name for part_file in part_files} == expected_partitions
    for part_file in part_files:
        rows = pq.ParquetFile(part_file).read().to_pylist()
        sort_keys = [
            [(row[name] is None, row[name]) for name in fact_store.FACT_SORT_COLUMNS]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_load_fact_prefers_parquet_falls_back_to_csv_and_raises_if_missing(
    spark, tmp_path
):
    csv_df = make_df(
        spark, "monthly_trade", [make_monthly_row("2024-01", "I", "010121", "", 1)]
    )
    parquet_df = make_df(
        spark, "monthly_trade", [make_monthly_row("2024-01", "I", "010121", "", 2)]
    )
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="Run the monthly load first"):
        fact_store.load_fact(spark, folder)

    fact_store.write_csv_copy(csv_df, folder)
    (tmp_path / "monthly_trade.parquet" / "_temporary").mkdir(parents=True)
    assert_same_rows(fact_store.load_fact(spark, folder), csv_df)

    fact_store.write_fact_table(parquet_df, folder)
    assert_same_rows(fact_store.load_fact(spark, folder), parquet_df)


def test_load_fact_ignores_year_partitions_without_commit_marker(spark, tmp_path):
    rows = [
        make_monthly_row(month, "I", "010121", "A", 1)
        for month in ("2023-01", "2024-01")
    ]
    fact_store.write_csv_copy(make_df(spark, "monthly_trade", rows), str(tmp_path))
    partition_dir = tmp_path / "monthly_trade.parquet" / "trade_year=2023"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("monthly_trade", rows[:1]), partition_dir / "part-0.parquet"
    )
    assert fact_store.load_fact(spark, str(tmp_path)).count() == 2


def test_unpartitioned_external_parquet_needs_no_commit_marker(spark, tmp_path):
    (tmp_path / "monthly_trade.parquet").mkdir()
    arrow_table = make_arrow_table(
        "monthly_trade", [make_monthly_row("2023-01", "I", "010121", "A", 1)]
    )
    pq.write_table(arrow_table, tmp_path / "monthly_trade.parquet" / "0.parquet")
    assert fact_store.load_fact(spark, str(tmp_path)).count() == 1


def test_repeated_interrupted_writes_leave_a_complete_fact_table(
    spark, tmp_path, monkeypatch
):
    def overwrite_fact(value: int) -> None:
        rows = [
            make_monthly_row(month, "I", "010121", "A", value)
            for month in ("2023-01", "2024-01")
        ]
        fact_store.write_fact_table(
            make_df(spark, "monthly_trade", rows), str(tmp_path)
        )
        fact_store.update_csv_copy(FactStore(spark, str(tmp_path)))

    def read_after_interrupted_write(target, writer_name: str, value: int) -> list:
        def write_partial_and_fail(*args, write=getattr(target, writer_name)):
            write(
                *(arg.limit(1) if isinstance(arg, DataFrame) else arg for arg in args)
            )
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, writer_name, write_partial_and_fail)
            overwrite_fact(value)
        return [
            row.value_kusd
            for row in fact_store.load_fact(spark, str(tmp_path)).collect()
        ]

    overwrite_fact(1)
    assert read_after_interrupted_write(FactStore, "write_segment", 2) == [1, 1]
    assert read_after_interrupted_write(fact_store, "write_csv", 3) == [3, 3]
    assert read_after_interrupted_write(FactStore, "write_segment", 4) == [3, 3]
    fact_store.update_csv_copy(FactStore(spark, str(tmp_path)))
    assert [
        ",3.000," in line for line in read_csv_lines(tmp_path / "monthly_trade.csv")
    ] == [0, 1, 1]


@pytest.mark.parametrize("filed_under", [2024, 1999])
def test_date_range_prunes_partitions_unless_a_row_is_mispartitioned(
    spark, tmp_path, filed_under
):
    rows = [make_monthly_row("2024-02", "I", "010121", "A", 1, trade_year=filed_under)]
    fact_store.write_fact_table(make_df(spark, "monthly_trade", rows), str(tmp_path))
    fact_df = fact_store.load_fact(spark, str(tmp_path))
    result_df = between_months(fact_df, date(2024, 1, 1), date(2024, 3, 1))
    assert result_df.count() == 1
    assert ("PartitionFilters" in get_query_plan(result_df)) == (filed_under == 2024)


def test_named_query_falls_back_to_csv_when_fact_table_is_incomplete(spark, tmp_path):
    rows = [
        make_monthly_row(month, "I", "010121", "A", 1)
        for month in ("2023-12", "2024-01")
    ]
    fact_store.write_csv_copy(make_df(spark, "monthly_trade", rows), str(tmp_path))
    make_df(spark, "monthly_trade", rows[:1]).write.parquet(
        f"{tmp_path}/monthly_trade.parquet"
    )
    storage.set_flag(spark, f"{tmp_path}/monthly_trade.parquet.unfinished", True)
    assert monthly_views.trailing_months(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize("filed_under", [2023, 1999])
def test_trailing_window_prunes_partitions_unless_a_row_is_mispartitioned(
    spark, tmp_path, filed_under
):
    rows = [
        make_monthly_row("2019-05", "I", "010121", "A", 1),
        make_monthly_row("2023-02", "I", "010121", "A", 2),
        make_monthly_row("2023-03", "I", "010121", "A", 3, trade_year=filed_under),
        make_monthly_row("2024-02", "I", "010121", "A", 4),
    ]
    fact_store.write_fact_table(make_df(spark, "monthly_trade", rows), str(tmp_path))
    result_df = monthly_views.trailing_months(spark, str(tmp_path))
    assert sorted(row.value_kusd for row in result_df.collect()) == [3, 4]
    assert ("PartitionFilters" in get_query_plan(result_df)) == (filed_under == 2023)


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory) -> str:
    """Write the sample fact table in the library's layout, with the lookups its reports need."""
    folder = str(tmp_path_factory.mktemp("warehouse"))
    fact_store.write_fact_table(read_table(spark, small_dir, "monthly_trade"), folder)
    for name in ("product_groups", "partner_flags"):
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        dashboard.product_scorecard,
        dashboard.top_destinations_12m,
        dashboard.kpi_top_mover,
        dashboard.kpi_material_imports,
        dashboard.headline_kpis,
        supply_risk.align_periods,
    ],
)
def test_recent_month_reports_prune_partitions_without_changing_results(
    spark, small_dir, warehouse, query
):
    result_df = query(spark, warehouse)
    assert re.search(
        r"PartitionFilters: .*trade_year#\d+ >= (year|202[45])",
        get_query_plan(result_df),
    )
    assert_same_rows(result_df, query(spark, small_dir))


def test_merge_interrupted_during_partition_swap_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table_path = tmp_path / "table"

    def merge_rows(*rows):
        changes_df = spark.createDataFrame(list(rows), "name string, year int")
        merge.merge_into(
            changes_df,
            str(table_path),
            "year",
            lambda old, new: old.union(new).distinct(),
        )

    def truncate_partition_and_fail(*_):
        for part_file in table_path.glob("year=2020/*.parquet"):
            part_file.write_bytes(b"")
        raise InterruptedError

    merge_rows(("a", 2020), ("b", 2021))
    untouched_files = list(table_path.glob("year=2021/*"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "replace_partitions", truncate_partition_and_fail)
        merge_rows(("c", 2020))
    merge_rows(("d", 2022))

    expected = [("a", 2020), ("c", 2020), ("b", 2021), ("d", 2022)]
    assert_same_rows(spark.read.parquet(str(table_path)), expected)
    assert list(table_path.glob("year=2021/*")) == untouched_files


def test_staged_rows_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with storage.staged(spark.range(3)) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.is_relative_to(
            urlparse(storage.get_checkpoint_dir(spark)).path
        )
        assert staged_df.count() == 3
    assert not staged_file.parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
