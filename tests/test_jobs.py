"""End-to-end tests that batch jobs write the expected outputs and preserve existing files."""

import csv
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from quayside import fact_store
from quayside.cli import main
from quayside.jobs import dashboard
from quayside.jobs.annual_load import run_annual_load
from quayside.jobs.annual_report import run_annual_report
from quayside.jobs.current_figures import upsert_batch, split_by_arrival_time, backfill
from quayside.jobs.monthly_update import run_monthly_update
from quayside.jobs.period_extract import run_period_extract
from quayside.jobs.restatement import run_restatement
from quayside.jobs.watched_report import run_watched_report
from quayside.plans.revisions import to_versioned_records
from quayside.queries import sql
from quayside.queries.inputs import load_validated_records
from quayside.storage import checkpointed
from tests.support.compare import assert_matches_sql, assert_same_rows, connect
from tests.support.raw_files import read_csv_lines, drop, make_extract, make_workbook
from tests.support.rows import (
    LOOKUPS,
    make_annual_row,
    make_df,
    make_monthly_row,
    write_tables,
)

# The error page and the truncated workbook are synthetic test data.
EXTRACTS = {
    "a.csv": make_extract(
        '進口,113年1月,8507.60.00.00-5,中國大陸,"1,200"', "進口,合計,850760,,9"
    ),
    "_b.csv": make_extract(
        "進口,113年1月,850760,中國大陸,1200",
        "進口,113年1月,850760,,300",
        encoding="utf-8",
    ),
    "e_old.csv": "年月,稅則號別,國家,美元(千元),淨重\n202312,850790,德國,-,2.5\n".encode(
        "utf-8-sig"
    ),
    "error.csv": b"<html>Try again later</html>",
    "empty.csv": b"",
}
WORKBOOKS = {
    "12 month_2024.xlsx": make_workbook(
        ("Китай", "8506", "cells", "40", "2"),
        (None, "8507", "accumulators", "1 500", "60"),
        ("Тайвань", "850790", "parts", "-", "0"),
        (None, "850760", "lithium", "2,000", "10"),
    ),
    "03 month_2025.xlsx": make_workbook(("Китай", "8507", None, "7", "1")),
    "12 month_2023.xlsx": b"PK",
}


def snapshot_files(directory: Path) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def read_file_statuses(spark, path: Path) -> dict:
    return dict(spark.read.parquet(str(path)).select("source_file", "status").collect())


def test_unreadable_fact_table_preserves_existing_reports(spark, lookups, tmp_path):
    drop(
        tmp_path / "fact",
        {"monthly_trade.parquet": b"made up for the test, and not Parquet"},
    )
    drop(tmp_path / "out" / "product_partner_mix", {"earlier": b"report"})
    before = snapshot_files(tmp_path / "out")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        dashboard.run_dashboard(
            spark, str(tmp_path / "fact"), lookups, str(tmp_path / "out")
        )
    assert snapshot_files(tmp_path / "out") == before


def test_monthly_update_handles_interruption_and_invalid_download(
    spark, lookups, tmp_path, monkeypatch
):
    raw_dir = drop(tmp_path / "raw", EXTRACTS)
    out_dir = tmp_path / "out"

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard.dependency, "product_scorecard", raise_interrupted)
        run_monthly_update(spark, raw_dir, lookups, str(out_dir))
    scorecard_df = run_monthly_update(spark, raw_dir, lookups, str(out_dir)).table
    assert_same_rows(
        scorecard_df, [(0, "850760", "8507.60", "電池", "品", 1.5, 80.0, 0.0, "high")]
    )

    before = snapshot_files(out_dir)
    invalid_dir = drop(tmp_path / "useless", {"error.csv": EXTRACTS["error.csv"]})
    assert not run_monthly_update(spark, invalid_dir, lookups, str(out_dir)).published
    assert before.items() <= snapshot_files(out_dir).items()


def test_period_extract_is_written_once_per_direction(spark, tmp_path):
    months = ["2021-12", "2022-01", "2023-12", "2024-01"]
    rows = [
        make_monthly_row(m, d, code, "A", 1)
        for m in months
        for d in "IE?"
        for code in ("850760", "9")
    ]
    input_dir = write_tables(tmp_path / "data", monthly_trade=rows, **LOOKUPS)
    out_dir = tmp_path / "out"

    run_period_extract(
        spark,
        input_dir,
        input_dir,
        str(out_dir),
        directions=["I"],
        as_of=date(2024, 1, 31),
    )
    assert sorted(read_csv_lines(out_dir / "customs_I_202201_202312.csv")[1:]) == [
        "2022-01-01,I,850760,A,1.000,",
        "2023-12-01,I,850760,A,1.000,",
    ]
    before = snapshot_files(out_dir)
    assert (
        run_period_extract(
            spark, input_dir, input_dir, str(out_dir), "202201", "202312"
        ).count()
        == 4
    )
    assert before.items() <= snapshot_files(out_dir).items()
    assert len(read_csv_lines(out_dir / "customs_E_202201_202312.csv")) == 3
    with pytest.raises(ValueError, match="after its end"):
        run_period_extract(
            spark, input_dir, input_dir, str(out_dir), "202401", "202312"
        )


def test_annual_report_writes_all_tables(spark, lookups, tmp_path):
    out_dir = tmp_path / "out"
    country_year_df = run_annual_report(
        spark, drop(tmp_path / "raw", WORKBOOKS), lookups, str(out_dir)
    ).table

    assert_same_rows(
        country_year_df.filter("country = 'Taiwan'").drop("country"),
        [(2024, 2000, 10, 1, 2, False), (2025, 0, 0, None, None, True)],
    )
    assert (
        read_file_statuses(spark, out_dir / "workbook_audit")["12 month_2023.xlsx"]
        == "unreadable"
    )
    assert read_csv_lines(out_dir / "value_by_country_year.csv") == [
        "country,y2024,y2025",
        "China,1500.000,7.000",
        "Taiwan,2000.000,0.000",
    ]
    assert read_csv_lines(out_dir / "ranking_weight.csv")[1:] == [
        "2024,China,60.000,Taiwan,10.000,,,2,10.000",
        "2025,China,1.000,,,,,,0.000",
    ]
    assert read_csv_lines(out_dir / "usd_per_ton.csv") == [
        "country,y2024,overall_usd_per_ton",
        "China,25000,25000",
        "Taiwan,200000,200000",
    ]
    expected_counts = dict(
        annual_trade=3,
        ranking_value=2,
        featured_partner_mix=8,
        featured_partner_trend=4,
    )
    assert {
        name: len(read_csv_lines(out_dir / f"{name}.csv")) - 1
        for name in expected_counts
    } == expected_counts


def test_annual_load_accepts_underscore_prefixed_file_and_example_lookups(
    spark, tmp_path
):
    workbook = make_workbook(
        ("Італiя", "8507", "Акумулятори електричні та сепаратори для них", "7", "1")
    )
    raw_dir = drop(tmp_path / "raw", {"_12 month_2024.xlsx": workbook})
    lookups_dir = str(Path(__file__).parents[1] / "examples" / "lookups")
    fact_df = run_annual_load(spark, raw_dir, lookups_dir, str(tmp_path / "out")).table
    expected = (2024, "Italy", "Electric accumulators and separators therefor")
    assert_same_rows(fact_df.select("trade_year", "country", "description"), [expected])


def test_mirror_report_accepts_custom_heading_partner_and_countries(
    spark, lookups, tmp_path
):
    direct_row = "出口,113年1月,850790,甲國,40"
    transit_row = "出口,113年2月,850790,乙.國,5"
    downloads = {
        "a.csv": make_extract(direct_row, transit_row),
        "b.csv": make_extract(direct_row),
        "empty.csv": b"",
    }
    workbook = make_workbook(
        ("Китай", "850790", None, "90", "3"), (None, "850760", None, "1", "1")
    )
    out_dir = tmp_path / "out"
    command = [
        *("mirror-report", "--lookups", lookups, "--output", str(out_dir)),
        *("--extracts", drop(tmp_path / "monthly", downloads)),
        *(
            "--workbooks",
            drop(
                tmp_path / "annual",
                {"2024.xlsx": workbook, "3 month 2025.xlsx": workbook},
            ),
        ),
        *(
            "--heading",
            "85079",
            "--keyword",
            "Китай",
            "--direct",
            "甲國",
            "--via",
            "丙國",
            "乙.國",
        ),
    ]
    assert main(command) == 0
    assert read_csv_lines(out_dir / "mirror_comparison.csv") == [
        "trade_year,importer_kusd,importer_mt,甲國_kusd,甲國_mt,丙國_kusd,丙國_mt,乙.國_kusd,乙.國_mt",
        "2024,90.000,3.000,40.000,0.000,0.000,0.000,5.000,0.000",
    ]
    assert (
        read_file_statuses(spark, out_dir / "extract_audit")["empty.csv"]
        == "unreadable"
    )


def test_each_report_is_single_csv_with_display_headers(spark, lookups, tmp_path):
    def read_report(name: str) -> str:
        return (
            (out_dir / f"{name}.csv")
            .read_text("utf-8")
            .removeprefix("\N{BYTE ORDER MARK}")
        )

    annual_rows = [
        make_annual_row(2023, 'A, "B"\n', 90, 3),
        make_annual_row(2024, "Taiwan", 20, 4),
    ]
    export_rows = [make_monthly_row("2024-03", "E", "850760", "乙.國", 5, 1)]
    input_dir = write_tables(
        tmp_path / "data", annual_trade=annual_rows, monthly_trade=export_rows
    )
    out_dir = tmp_path / "out"
    command = [
        "report-files",
        "--fact-folder",
        input_dir,
        "--output",
        str(out_dir),
        "--via",
        "乙.國",
    ]
    assert main([*command, "--annual-folder", input_dir]) == 0
    assert read_report("usd_per_ton") == (
        'Country,2023,2024,Overall\nTaiwan,,5000,5000\n"A, ""B""\n",30000,,30000\n'
    )
    assert read_report("comparison").endswith(
        "Export to 乙.國 Weight (t)\n2024,20.000,4.000,0.000,0.000,5.000,1.000\n"
    )
    assert '2023,"A, ""B""\n",3.000,,,,,N/A,0.000\n2024,Taiwan' in read_report(
        "ranking_weight"
    )

    assert main([*command, "--annual-folder", lookups]) == 0
    assert [read_report(path.stem).count("\n") for path in out_dir.glob("[!.]*")] == [
        1
    ] * 6


def test_restatement_recovers_from_interruption_and_is_idempotent(
    spark, lookups, tmp_path, monkeypatch
):
    retired_rows = [make_monthly_row("2020-01", "I", "999999", "A", 7)] * 2
    current_rows = [make_monthly_row("2024-01", "I", "850760", "A", 1, is_focus=True)]
    stale_row = make_monthly_row(
        "2024-01", "I", "850760", "A", 1, en_name="Former name"
    )
    fact_dir = str(tmp_path)
    history_df = make_df(
        spark, "monthly_trade", [*retired_rows, *current_rows, stale_row]
    )
    history_df.write.parquet(f"{fact_dir}/monthly_trade.parquet")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_store.FactStore, "commit", raise_interrupted)
        run_restatement(spark, fact_dir, lookups, ["A"])
    assert_same_rows(fact_store.load_fact(spark, fact_dir), history_df)
    for _ in range(2):
        restated_df = run_restatement(spark, fact_dir, lookups, ["A"])
        assert_same_rows(restated_df, make_df(spark, "monthly_trade", current_rows))
    retired_df = spark.read.parquet(f"{fact_dir}/retired_rows")
    assert_same_rows(retired_df, make_df(spark, "monthly_trade", retired_rows))
    assert len(read_csv_lines(tmp_path / "monthly_trade.csv")) == 2


def test_watched_report_keeps_rows_with_invalid_amounts_and_audits_skipped_files(
    spark, lookups, tmp_path, caplog
):
    raw_dir = drop(tmp_path / "raw", WORKBOOKS)
    out_dir = tmp_path / "out"
    assert not run_watched_report(
        spark, raw_dir, lookups, str(out_dir), keyword="Атлантида"
    ).published
    assert not out_dir.exists() and "12 month_2023.xlsx: unreadable" in caplog.text

    run_watched_report(spark, raw_dir, lookups, str(out_dir))
    assert read_csv_lines(out_dir / "partner_detail.csv")[1:] == [
        "12 month_2024.xlsx,3,2024,12 month,Taiwan,850760,lithium,2000.000,10.000",
        "12 month_2024.xlsx,2,2024,12 month,Taiwan,850790,parts,,0.000",
    ]
    summary = '2024,12 month,2000.000,10.000,"850760, 850790",2.000'
    assert read_csv_lines(out_dir / "partner_summary.csv")[1:] == [summary]
    expected = dict(zip(WORKBOOKS, ["ok", "no_watched_rows", "unreadable"]))
    assert read_file_statuses(spark, out_dir / "partner_audit") == expected


def test_revision_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    records_df = checkpointed(
        to_versioned_records(load_validated_records(spark, awkward_dir))
    )
    path = str(tmp_path / "figures")
    early_df, late_df = split_by_arrival_time(records_df, 2)
    assert 0 < early_df.count() == records_df.count() - late_df.count()

    for batch_df in (late_df, early_df, late_df):
        upsert_batch(batch_df, path)
    actual_df = backfill(early_df, path, batches=1)
    assert_matches_sql(actual_df, connect(awkward_dir), "upsert_revised_figures")
