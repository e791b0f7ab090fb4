"""Tests for monthly vintages: each month's aggregates across fact table versions."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.cli import main
from quayside.jobs import replay
from quayside.store import merging
from quayside.store.versions import FactStore
from quayside.store.vintages import compute_month_vintages
from tests.support.compare import assert_same_rows
from tests.support.rows import FOCUS_COUNTRY, make_df, make_monthly_row


def make_imports_df(spark, *rows: tuple):
    """Build a monthly trade DataFrame of imports from (month, partner, value) tuples."""
    return make_df(
        spark,
        "monthly_trade",
        [make_monthly_row(m, "I", "850760", *rest) for m, *rest in rows],
    )


def test_vintages_match_expected_values_after_compaction_load_and_restore(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_PIECES", 1)
    store = FactStore(spark, str(tmp_path / "fact"))
    assert compute_month_vintages(store).isEmpty()
    store.load(make_imports_df(spark, ("2024-01", "A", 40), ("2024-02", "A", 0)))
    merging.merge_rows(store, make_imports_df(spark, ("2024-01", FOCUS_COUNTRY, 10)))
    store.load(make_imports_df(spark, ("2024-02", FOCUS_COUNTRY, 5)))
    assert compute_month_vintages(store).count() == 5

    # Corrupt the data files so that any attempt to aggregate them again fails.
    assert [
        path.write_bytes(b"not Parquet")
        for path in Path(store.root).glob("rows/**/*.parquet")
    ]
    store.restore(1)
    output_path = str(tmp_path / "vintages")
    assert main(["vintages", "--fact-folder", store.folder, "--save", output_path]) == 0
    vintages_df = spark.read.parquet(output_path).withColumn(
        "trade_date", F.month("trade_date")
    )
    assert_same_rows(
        vintages_df.drop("direction", "label"),
        [
            (1, 0, 1, 1, 40, 0.0, 40, 0.0),
            (1, 1, 2, 2, 50, 20.0, 10, 25.0),
            (1, 2, 3, 0, 0, None, -50, -100.0),
            (1, 3, 4, 1, 40, 0.0, 40, 0.0),
            (2, 0, 1, 1, 0, None, 0, None),
            (2, 1, 3, 1, 5, 100.0, 5, None),
            (2, 2, 4, 1, 0, None, -5, None),
        ],
    )


def test_replay_resumes_from_previous_run_and_batches_by_utc_year(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Taipei")
    history_df = make_imports_df(spark, ("2023-01", "A", 1))
    output_path = str(tmp_path / "fact")

    def make_arrivals_df(value: int, *datetime_parts: int):
        arrived_at = F.lit(datetime(*datetime_parts, tzinfo=UTC))
        reason = F.lit(None).cast("string")
        imports_df = make_imports_df(spark, ("2023-01", "A", value))
        return imports_df.withColumns({"arrived_at": arrived_at, "reason": reason})

    initial_df = make_arrivals_df(2, 2023, 12, 31, 23)
    replay.replay_arrivals(history_df, initial_df, output_path)
    vintages_df = replay.replay_arrivals(
        history_df, initial_df.union(make_arrivals_df(4, 2024, 1, 1)), output_path
    )
    assert_same_rows(
        vintages_df.select("fact_version", "label", "value_kusd"),
        [(1, "history", 1), (2, "arrivals of 2023", 3), (3, "arrivals of 2024", 7)],
    )
