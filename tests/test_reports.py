"""Worked examples of the most error-prone business rules in the reports."""

from datetime import UTC, date, datetime

from quayside.plans import annual_partners, dependency, kpis, mirror, suppliers, trends
from quayside.plans.annual_headings import before_after_shift
from quayside.plans.level_shifts import detect_level_shifts
from quayside.plans.price_index import price_volume_index
from quayside.plans.seasonality import seasonal_adjustment
from quayside.plans.supply_stress import supplier_loss_stress
from quayside.queries import dashboard, extracts
from tests.support.compare import assert_same_rows
from tests.support.raw_files import read_csv_lines
from tests.support.rows import (
    FOCUS_COUNTRY,
    PRODUCT_GROUP_ROWS,
    LOOKUPS,
    make_annual_row,
    make_df,
    make_monthly_row,
    make_extract_record,
    write_tables,
)


def make_partner_years_df(spark, *rows: dict):
    return annual_partners.sum_by_partner_year(
        make_df(spark, "annual_trade", list(rows))
    )


def test_scorecard_window_is_anchored_to_imports_with_no_upper_bound(spark):
    rows = [
        make_monthly_row("2023-12", "I", "850760", FOCUS_COUNTRY, 9000),
        make_monthly_row("2024-01", "I", "850760", FOCUS_COUNTRY, 700),
        make_monthly_row("2024-12", "I", "850760", None, 300),
        make_monthly_row("2024-01", "E", "850760", "德國", 100),
        make_monthly_row("2025-02", "E", "850760", "德國", 400),
        make_monthly_row("2024-06", "E", "850790", "德國", 1),
        make_monthly_row("2019-01", "I", "010121", FOCUS_COUNTRY, 1),
    ]
    fact_df = make_df(spark, "monthly_trade", rows)
    groups_df = make_df(spark, "product_groups", PRODUCT_GROUP_ROWS)
    assert_same_rows(
        dependency.product_scorecard(fact_df, groups_df),
        [
            (0, "850760", "8507.60", "電池", "品", 1.0, 70.0, 0.5, "high"),
            (2, "010121", "0101.21", "原料", "品", 0.0, 0.0, 0.0, "low"),
        ],
    )


def test_top_mover_can_be_the_smallest_decline(spark):
    rows = [
        make_monthly_row("2024-03", "E", "850760", "A", 1000),
        make_monthly_row("2024-04", "E", "850790", "A", 800),
        make_monthly_row("2024-01", "E", "850760", "B", 10_000),
        make_monthly_row("2023-12", "E", "850760", "C", 12_345.9),
        make_monthly_row("2024-06", "?", "010121", "D", 1),
    ]
    fact_df = make_df(spark, "monthly_trade", rows)
    assert_same_rows(kpis.top_mover(fact_df), [("A", 1000, 800, -200)])
    expected_kpis = ("A", "-0.2M USD", "C", "12,345K", "—", "—", "—", "0.02", "—")
    assert_same_rows(kpis.headline_kpis(fact_df), [expected_kpis])


def test_headline_kpis_use_requested_products(spark):
    rows = [
        make_monthly_row("2023-07", "I", "111111", FOCUS_COUNTRY, 1_500_000),
        make_monthly_row("2024-06", "I", "222222", FOCUS_COUNTRY, 5),
        make_monthly_row("2024-06", "I", "333333", "A", -5),
        make_monthly_row("2024-06", "E", "222222", "A", 50),
    ]
    kpis_df = kpis.headline_kpis(
        make_df(spark, "monthly_trade", rows), ["222222"], "111111"
    )
    expected = (
        "A",
        "+0.1M USD",
        "A",
        "50K",
        "—",
        "—",
        "1.50",
        "—",
        "2023-07 – 2024-06",
    )
    assert_same_rows(kpis_df, [expected])


def test_ranking_table_handles_few_suppliers_and_missing_watched_partner(spark):
    df = make_partner_years_df(
        spark, make_annual_row(2020, "B", 5, 1), make_annual_row(2020, "A", 5)
    )
    assert_same_rows(
        annual_partners.ranking_table(df),
        [
            ("value", 2020, "A", 5, "B", 5, None, None, None, 0),
            ("weight", 2020, "B", 1, "A", 0, None, None, None, 0),
        ],
    )


def test_featured_partners_are_selected_from_latest_full_year(spark):
    partial_year_row = make_annual_row(2001, "B", 90, months=3)
    df = make_partner_years_df(
        spark,
        make_annual_row(2000, "A", 2),
        make_annual_row(2000, "B", 1),
        partial_year_row,
    )
    mix_df = annual_partners.featured_partner_mix(df, count=1).filter(
        "measure = 'value'"
    )
    assert_same_rows(
        mix_df.drop("measure", "trade_year"),
        [
            ("2000", "A", 1, 2, 0, 2),
            ("2000", "Others", 2, 1, 2, 3),
            ("2001*", "A", 1, 0, 0, 0),
            ("2001*", "Others", 2, 90, 0, 90),
        ],
    )


def test_no_featured_partners_without_a_full_year(spark):
    df = make_partner_years_df(
        spark,
        make_annual_row(2001, "A", 1, 1),
        make_annual_row(2001, "B", 1, 1, months=3),
    )
    assert annual_partners.featured_partner_mix(df).isEmpty()
    assert annual_partners.featured_partner_trend(df).isEmpty()
    assert annual_partners.non_featured_partners(df, count=1).isEmpty()
    assert annual_partners.unit_values(df).isEmpty()


def make_imports_df(spark, *rows: tuple):
    """Build a monthly fact DataFrame for one product from (month, supplier, value) tuples."""
    return make_df(
        spark,
        "monthly_trade",
        [make_monthly_row(m, "I", "850760", *rest) for m, *rest in rows],
    )


def test_rolling_window_drops_a_month_after_one_year(spark):
    fact_df = make_imports_df(
        spark,
        ("2023-01", FOCUS_COUNTRY, 80),
        ("2023-06", "A", 20),
        ("2024-01", "A", 20),
    )
    assert_same_rows(
        dependency.rolling_dependency(fact_df)
        .filter("trade_date >= '2023-12-01'")
        .drop("hs6"),
        [
            (date(2023, 12, 1), 100, 80, 80.0, "high", "high"),
            (date(2024, 1, 1), 40, 0, 0.0, "low", "high"),
        ],
    )


def test_supplier_with_zero_annual_total_counts_as_lost(spark):
    prior_rows = [("2023-01", "A", 1), ("2023-01", "B", 2), ("2023-01", None, 9)]
    current_rows = [
        ("2024-01", "A", 3),
        ("2024-01", "B", 4),
        ("2024-02", "B", -4),
        ("2024-01", "C", 5),
    ]
    turnover_df = suppliers.supplier_turnover(
        make_imports_df(spark, *prior_rows, *current_rows)
    )
    assert_same_rows(turnover_df, [("850760", 2024, 1, 1, 1, 5, 2)])


def test_year_over_year_uses_calendar_month_not_row_offset(spark):
    fact_df = make_imports_df(
        spark, ("2023-03", "A", 40), ("2024-02", "A", 5), ("2024-03", "A", 50)
    )
    assert_same_rows(
        trends.year_over_year(fact_df).drop(*trends.LANE_KEYS, "trade_date"),
        [(40, None, None, 40), (5, None, None, 5), (50, 40, 25.0, 55)],
    )


def test_before_after_averages_include_missing_years_and_exclude_partial_years(spark):
    before_rows = [make_annual_row(2020, "A", 30), make_annual_row(2021, "B", 10)]
    rows = [
        *before_rows,
        make_annual_row(2022, "B", 8),
        make_annual_row(2023, "A", 99, months=6),
    ]
    assert_same_rows(
        before_after_shift(make_df(spark, "annual_trade", rows)),
        [("8507", "A", 15.0, 0.0, 75.0, 0.0), ("8507", "B", 5.0, 8.0, 25.0, 100.0)],
    )


def test_mirror_reports_compare_importer_and_exporter_data(spark):
    import_rows = [
        make_annual_row(2023, "Taiwan", 90, 3),
        make_annual_row(2024, "Taiwan", 7, months=3),
    ]
    import_rows.append(make_annual_row(2023, "B", 1))
    export_rows = [
        make_monthly_row("2023-01", "E", "850760", "烏克蘭", 30, 1),
        make_monthly_row("2023-02", "E", "850790", "波蘭", 50),
        make_monthly_row("2023-02", "I", "850760", "捷克", 11),
        make_monthly_row("2022-01", "E", "010121", "烏克蘭", 4),
    ]
    fact_dfs = make_df(spark, "annual_trade", import_rows), make_df(
        spark, "monthly_trade", export_rows
    )
    assert_same_rows(
        mirror.mirror_comparison(*fact_dfs), [(2023, 90, 3, 30, 1, 50, 0, 0, 0)]
    )
    assert_same_rows(
        mirror.mirror_gaps(*fact_dfs),
        [
            ("8507", 2023, 90, 30, 60, "both", False),
            ("8507", 2024, 7, 0, 7, "importer", True),
            ("0101", 2022, 0, 4, -4, "exporter", False),
        ],
    )


def test_price_index_chains_across_partial_year_using_matched_items(spark):
    # The price ratio is 50 / 20 (Laspeyres) or 80 / 50 (Paasche); the geometric mean (Fisher) is 2.
    base_rows = [make_annual_row(2020, "A", 10, 10), make_annual_row(2020, "B", 10, 10)]
    partial_rows = [
        make_annual_row(2021, "A", 5, 5),
        make_annual_row(2021, "B", 1, None, months=3),
    ]
    current_rows = [
        make_annual_row(2022, "A", 40, 10),
        make_annual_row(2022, "B", 40, 40),
        make_annual_row(2022, "C", 20, 1),
    ]
    rows = [
        *base_rows,
        *partial_rows,
        *current_rows,
        make_annual_row(2023, "D", 10, 1),
        make_annual_row(2023, "A", 9, 0),
    ]
    assert_same_rows(
        price_volume_index(make_df(spark, "annual_trade", rows)).drop("heading"),
        [
            (2020, None, 0, 20, 100.0, 100.0),
            (2022, 2020, 2, 100, 200.0, 250.0),
            (2023, 2022, 0, 10, 200.0, 25.0),
        ],
    )


def test_level_shifts_include_missing_months_and_break_ties_by_earliest_month(spark):
    months = [f"{2023 + n // 12}-{n % 12 + 1:02}" for n in range(20)]
    steady_rows = [(month, "steady", 3) for month in months]
    step_rows = [(month, "stepped", 5) for month in months[9:]]
    endpoint_rows = [(months[0], "ends", 42), (months[-1], "ends", 42)]
    assert_same_rows(
        detect_level_shifts(
            make_imports_df(spark, *steady_rows, *step_rows, *endpoint_rows)
        ).drop("direction", "hs6"),
        [
            ("stepped", date(2023, 10, 1), 11, 0.0, 5.0, 100.0),
            ("ends", date(2023, 7, 1), 2, 7.0, 3.0, 100 * 67.2 / 3175.2),
        ],
    )


def cells(value: str, code: str = "850760") -> dict:
    return {"年月": "202401", "貨品號列": code, "國家": "A", "美元(千元)": value}


def test_revision_report_orders_by_arrival_and_uses_last_record_per_file(
    spark, tmp_path
):
    later_arrival = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        make_extract_record("z", 0, cells("1")),
        make_extract_record("z", 1, cells("10")),
    ]
    rows.append(make_extract_record("a", 0, cells("14"), later_arrival))
    report_df = extracts.revision_report(
        spark, write_tables(tmp_path, extract_rows=rows, **LOOKUPS)
    )
    assert_same_rows(
        report_df, [(date(2024, 1, 1), "?", "850760", "A", 2, 2, 10, 14, 4, "a")]
    )


def test_direction_is_resolved_from_uppercased_file_name(spark, tmp_path):
    direction_by_file = {"İMPORT.csv": "?", "ımport.csv": "I", "e_1.csv": "E"}
    rows = [make_extract_record(name, 0, cells("1")) for name in direction_by_file]
    result_df = extracts.resolve_direction(
        spark, write_tables(tmp_path, extract_rows=rows, **LOOKUPS)
    )
    assert (
        dict(result_df.select("source_file", "direction").collect())
        == direction_by_file
    )


def test_quarantine_preserves_cells_of_rejected_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "new_workspace", lambda *_: str(tmp_path / "aside"))
    rows = [
        make_extract_record("a", 0, cells("1")),
        make_extract_record("a", 1, cells(" 2 ", "9999")),
    ]
    extracts.quarantine_extract_rows(
        spark, write_tables(tmp_path, extract_rows=rows, **LOOKUPS)
    )
    [quarantined_row] = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert [cell.asDict() for cell in quarantined_row.cells] == rows[1]["cells"]


def test_scorecard_is_exported_in_catalog_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dashboard, "new_workspace", lambda *_: str(tmp_path))
    rows = [
        make_monthly_row("2024-01", "I", code, "A", 1)
        for code in ("010121", "850790", "850760")
    ]
    dashboard.scorecard_display(
        spark, write_tables(tmp_path, monthly_trade=rows, **LOOKUPS)
    )
    codes = [line.split(",")[2] for line in read_csv_lines(tmp_path / "scorecard.csv")]
    assert codes == ["hs_code", "8507.60", "8507.90", "0101.21"]


def test_seasonal_adjustment_decomposes_linear_trend_and_seasonality(spark):
    months = [date(2022 + n // 12, n % 12 + 1, 1) for n in range(24)]
    trend = [100 + 2 * n for n in range(24)]
    seasonal = [11, *[-1] * 11] * 2
    rows = [
        make_monthly_row(f"{m:%Y-%m}", "I", "1", None, t + s)
        for m, t, s in zip(months, trend, seasonal)
    ]
    rows += [
        make_monthly_row("2024-01", "E", "1", None, 7),
        make_monthly_row("2024-02", "E", "2", None, -1),
    ]
    expected_imports = [
        ("I", "1", month, t + s, float(t) if 6 <= n < 18 else None, float(s), float(t))
        for n, (month, t, s) in enumerate(zip(months, trend, seasonal))
    ]
    expected_exports = [
        ("1", date(2024, 1, 1), 7),
        ("1", date(2024, 2, 1), 0),
        ("2", date(2024, 2, 1), -1),
    ]
    assert_same_rows(
        seasonal_adjustment(make_df(spark, "monthly_trade", rows)),
        expected_imports + [("E", *row, None, None, None) for row in expected_exports],
    )


def test_supplier_loss_is_covered_only_by_other_suppliers_peak_capacity(spark):
    rows = [
        make_monthly_row("2024-12", "I", "1", "CHN", 60, is_focus=True),
        make_monthly_row("2024-01", "I", "1", FOCUS_COUNTRY, 100),
        make_monthly_row("2020-01", "I", "1", "A", 130),
        make_monthly_row("2024-06", "I", "1", "A", 30),
        make_monthly_row("2024-06", "I", "1", "B", 10),
        make_monthly_row("2023-12", "I", "1", "B", 5),
        # C's peak 12-month window ends in February 2022, a month in which it shipped nothing.
        make_monthly_row("2021-02", "I", "1", "C", -40),
        make_monthly_row("2021-03", "I", "1", "C", 25),
        make_monthly_row("2019-01", "I", "1", None, 900),
    ]
    assert_same_rows(
        supplier_loss_stress(make_df(spark, "monthly_trade", rows)).drop("hs6"),
        [
            (FOCUS_COUNTRY, 160, 160, 130, 30, 15.0, None),
            ("A", 30, 130, 30, 0, 0.0, 2),
            ("B", 10, 15, 125, 0, 0.0, 1),
        ],
    )
