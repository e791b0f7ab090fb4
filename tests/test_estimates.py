"""Validate approximations against exact results, and models against holdouts or reference fits."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.models import (
    forecast,
    net_weight,
    price_levels,
    rerouting,
    sourcing_clusters,
)
from quayside.models.product_codes import suggest_codes
from quayside.models.transit import (
    student_t_sf,
    estimate_transit_shares,
    estimate_yearly_rerouting,
)
from quayside.operators.filters import trailing_months
from quayside.queries import estimates, sql, supply_risk
from quayside.queries.inputs import annual_trade, monthly_trade
from quayside.storage import checkpointed
from tests.support.compare import assert_same_rows, connect, get_query_plan
from tests.support.rows import (
    FOCUS_COUNTRY,
    LOOKUPS,
    make_annual_row,
    make_df,
    make_monthly_row,
    make_extract_record,
    write_tables,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def month(offset: int) -> str:
    return f"{2020 + offset // 12}-{offset % 12 + 1:02}"


def test_price_quantiles_are_within_rank_tolerance(spark, folder):
    exact = connect(folder).sql(
        "SELECT direction, hs6, trade_year, "
        "list_sort(list(value_kusd::DOUBLE * 1000 / net_weight_mt::DOUBLE)) "
        "FROM monthly_trade WHERE value_kusd > 0 AND net_weight_mt > 0 GROUP BY ALL ORDER BY ALL"
    )
    result = sorted(supply_risk.approx_unit_value_quantiles(spark, folder).collect())
    for row, (*key, prices) in zip(result, exact.fetchall(), strict=True):
        n = len(prices)
        assert row[:4] == (*key, n)
        for q, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            low = max(math.floor((q - 0.01) * n), 1)
            high = min(math.ceil((q + 0.01) * n) + 1, n)
            assert prices[low - 1] <= estimate <= prices[high - 1]


def test_price_levels_match_in_memory_fit(spark, folder):
    log_prices = connect(folder).sql(
        "SELECT trade_year || hs_code[1:4] AS market, country, "
        "ln(sum(value_kusd) / sum(net_weight_mt)) AS y "
        "FROM annual_trade WHERE value_kusd > 0 AND net_weight_mt > 0 GROUP BY ALL"
    )
    log_prices, country_effect = log_prices.df(), 0
    for _ in range(20):
        market_effect = (
            (log_prices.y - country_effect).groupby(log_prices.market).transform("mean")
        )
        country_effect = (
            (log_prices.y - market_effect).groupby(log_prices.country).transform("mean")
        )
    fitted = country_effect.groupby(log_prices.country).agg(["count", "first"])
    price_index = np.exp(fitted["first"] - fitted["first"].mean())
    expected = zip(fitted.index, fitted["count"], price_index)
    assert_same_rows(estimates.partner_price_levels(spark, folder), expected)


def test_price_levels_match_with_and_without_broadcast(spark, awkward_dir, monkeypatch):
    trade_df = annual_trade(spark, awkward_dir)
    broadcast_result = price_levels.estimate_price_levels(trade_df, sweeps=3)
    monkeypatch.setattr(price_levels, "fits_broadcast", lambda _: False)
    assert_same_rows(
        price_levels.estimate_price_levels(trade_df, sweeps=3), broadcast_result
    )


def test_clusters_converge_and_are_tighter_than_focus_share_quintiles(spark, folder):
    lanes = connect(folder).sql(
        "SELECT hs6, country, sum(value_kusd)::DOUBLE AS amount FROM monthly_trade "
        "WHERE direction = 'I' AND country IS NOT NULL AND value_kusd > 0 GROUP BY ALL"
    )
    result = estimates.cluster_sourcing_profiles(spark, folder).toPandas()
    result = result.sort_values(["focus_pct", "hs6"])
    amounts = (
        lanes.df().pivot(index="hs6", columns="country", values="amount").fillna(0)
    )
    assert sorted(result.hs6) == sorted(amounts.index)
    amounts = amounts.loc[result.hs6].to_numpy()
    profiles = amounts / amounts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(assignments):
        labels, indices = np.unique(assignments, return_inverse=True)
        centroids = np.array(
            [profiles[assignments == label].mean(axis=0) for label in labels]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return distances[np.arange(len(indices)), indices], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(
        result.cluster_id.to_numpy()
    )
    baseline_dist, _ = compute_centroid_distances(
        np.arange(len(result)) * 5 // len(result)
    )
    assert set(result.cluster_id) <= set(range(5))
    assert result.total_kusd.astype(float).to_numpy() == pytest.approx(
        amounts.sum(axis=1)
    )
    assert result.distance.to_numpy() == pytest.approx(assigned_dist, abs=1e-7)
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.95
    assert (assigned_dist**2).sum() <= (baseline_dist**2).sum()


def test_products_with_the_same_suppliers_share_a_cluster(spark):
    rows = [
        make_monthly_row("2024-01", "I", f"{n:06}", "AAB"[n % 3], n + 1)
        for n in range(10)
    ]
    result = sourcing_clusters.cluster_by_sourcing(
        make_df(spark, "monthly_trade", rows), groups=2
    )
    assert [row.distance for row in result.collect()] == [0] * 10


def test_backtest_covers_all_known_products_and_beats_seasonal_naive(spark, folder):
    totals = connect(folder).sql(
        "SELECT (hs6, year(trade_date) * 12 + month(trade_date)), sum(value_kusd) "
        "FROM monthly_trade WHERE direction = 'I' GROUP BY ALL"
    )
    totals = dict(totals.fetchall())
    cutoff = max(month_idx for _, month_idx in totals) - 6
    known_products = {hs6 for hs6, month_idx in totals if month_idx <= cutoff}
    result = estimates.forecast_product_imports(spark, folder).collect()

    assert_same_rows(
        [(r.hs6, r.trade_date.year * 12 + r.trade_date.month, *r[2:4]) for r in result],
        [
            (
                hs6,
                month_idx,
                totals.get((hs6, month_idx), 0),
                totals.get((hs6, month_idx - 12), 0),
            )
            for hs6 in known_products
            for month_idx in range(cutoff + 1, cutoff + 7)
        ],
    )
    assert all(0 <= row.forecast_kusd < math.inf for row in result)
    naive_error = sum(abs(row.naive_kusd - row.actual_kusd) for row in result)
    assert (
        sum(abs(row.forecast_kusd - float(row.actual_kusd)) for row in result)
        < naive_error
    )


@pytest.mark.parametrize("months", [24, 30, 33, 36])
def test_forecast_beats_seasonal_naive_on_short_history(spark, data_dir, months):
    series = trailing_months(
        forecast.monthly_imports(monthly_trade(spark, data_dir)), months
    )
    result = forecast.backtest(checkpointed(series)).collect()
    naive_error = sum(abs(row.naive_kusd - row.actual_kusd) for row in result)
    assert (
        sum(abs(row.forecast_kusd - float(row.actual_kusd)) for row in result)
        < naive_error
    )


def test_six_month_forecast_is_written_to_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        estimates, "new_workspace", lambda *_: str(tmp_path / "forecast")
    )
    rows = [
        make_monthly_row(month(n), "I", "850760", FOCUS_COUNTRY, 100) for n in range(12)
    ]
    estimates.forecast_product_imports(
        spark, write_tables(tmp_path, monthly_trade=rows)
    )
    stored_df = spark.read.parquet(str(tmp_path / "forecast"))
    assert_same_rows(
        stored_df, [("850760", date(2021, n, 1), 100.0) for n in range(1, 7)]
    )


def test_forecast_captures_seasonality_and_trend_without_holdout_leakage(spark):
    def compute_value(n: int) -> float:
        return (1000 + 10 * n) * (1 + 0.3 * math.sin(n * math.pi / 6))

    def make_series(holdout_scale: float):
        values = [
            compute_value(n) * (holdout_scale if n >= 54 else 1) for n in range(60)
        ]
        rows = [
            make_monthly_row(month(n), "I", "850760", FOCUS_COUNTRY, v)
            for n, v in enumerate(values)
        ]
        return forecast.monthly_imports(make_df(spark, "monthly_trade", rows))

    predictions = sorted(forecast.forecast_ahead(make_series(1)).collect())
    assert [row.trade_date for row in predictions] == [
        date(2025, n, 1) for n in range(1, 7)
    ]
    expected = [compute_value(n) for n in range(60, 66)]
    assert [row.forecast_kusd for row in predictions] == pytest.approx(
        expected, rel=0.03
    )
    assert_same_rows(
        *(
            forecast.backtest(make_series(scale)).drop("actual_kusd")
            for scale in (1, 50)
        )
    )


def test_forecast_is_robust_to_single_outlier(spark):
    rows = [
        make_monthly_row(
            month(n), "I", "850760", FOCUS_COUNTRY, 100_000 if n == 50 else 100
        )
        for n in range(60)
    ]
    predictions = forecast.forecast_ahead(
        forecast.monthly_imports(make_df(spark, "monthly_trade", rows))
    )
    assert [row.forecast_kusd for row in predictions.collect()] == pytest.approx(
        [100] * 6, rel=0.1
    )


def test_every_missing_or_recent_weight_is_estimated(spark, folder):
    result = estimates.impute_net_weight(spark, folder).collect()
    expected = connect(folder).sql(
        f"SELECT {', '.join(net_weight.ROW_COLUMNS)}, "
        f"if(net_weight_mt > 0, 'test', 'missing') AS kind FROM ({sql.load_sql('aged_rows')}) "
        "WHERE value_kusd > 0 AND (age < 6 OR kind = 'missing')"
    )
    assert_same_rows([row[:-1] for row in result], expected.fetchall())
    assert all(0 < row.estimated_mt < math.inf for row in result)


def test_imputed_weights_beat_product_median_price_baseline(spark, data_dir):
    prices = connect(data_dir).sql(
        f"SELECT hs6, value_kusd / net_weight_mt AS price FROM ({sql.load_sql('aged_rows')}) "
        "WHERE value_kusd > 0 AND net_weight_mt > 0 AND age >= 6"
    )
    prices = prices.df()
    holdout = (
        estimates.impute_net_weight(spark, data_dir)
        .where("row_kind = 'test'")
        .toPandas()
    )
    median_price = holdout.hs6.map(prices.groupby("hs6").price.median()).fillna(
        prices.price.median()
    )

    def compute_error(estimate: pd.Series) -> float:
        return np.log(estimate / holdout.net_weight_mt.astype(float)).abs().median()

    assert compute_error(holdout.estimated_mt) <= 0.7 * compute_error(
        holdout.value_kusd.astype(float) / median_price
    )


def test_imputation_counts_every_row_of_high_volume_lane(spark):
    rows = [make_monthly_row("2023-01", "I", "850760", None, 10, 10)] * 900
    rows += [make_monthly_row("2023-01", "I", "850790", None, 1024, 1)] * 100
    unseen_row = make_monthly_row("2024-12", "I", "010121", None, 50)
    [result] = net_weight.impute_net_weight(
        make_df(spark, "monthly_trade", [*rows, unseen_row])
    ).collect()
    assert result.estimated_mt == pytest.approx(50 / 1024**0.1)


def test_holdout_weights_do_not_leak_into_estimates(spark):
    def estimate_weights(*rows: dict) -> list:
        result = net_weight.impute_net_weight(
            make_df(spark, "monthly_trade", list(rows))
        )
        return [row.estimated_mt for row in result.collect()]

    holdout_row = make_monthly_row("2024-12", "E", "010121", None, 50, 999)
    assert estimate_weights(
        make_monthly_row("2024-06", "I", "850760", "A", 10, 2), holdout_row
    ) == [pytest.approx(10)]
    assert estimate_weights(holdout_row) == [None]


def test_suggested_codes_match_or_beat_description_lookup_baseline(spark, folder):
    records = connect(folder).sql(
        "SELECT source_file, row_idx, "
        f"trim(description, ({sql.load_sql('white_space')})) AS text, "
        "product.hs6, is_tracked, arrived_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' "
        "FROM extract_rows "
        f"JOIN ({sql.load_sql('harmonize_headers')}) USING (source_file, row_idx) "
        f"JOIN ({sql.load_sql('enrich_products')}) AS product USING (source_file, row_idx) "
        "WHERE text <> '' ORDER BY product.hs6"
    )
    counts_by_text = defaultdict(Counter)
    code_counts = Counter()
    expected = {}
    for (
        source_file,
        row_idx,
        text,
        hs6,
        is_tracked,
        is_before_cutoff,
    ) in records.fetchall():
        if is_tracked and is_before_cutoff:
            counts_by_text[text][hs6] += 1
            code_counts[hs6] += 1
        elif is_tracked or not hs6:
            expected[
                source_file, row_idx, "test" if hs6 else "missing", hs6 or None
            ] = text
    baseline_codes = {
        key: counts_by_text.get(text, code_counts).most_common(1)[0][0]
        for key, text in expected.items()
    }
    baseline_correct = sum(code == key[3] for key, code in baseline_codes.items())

    result = estimates.suggest_product_code(spark, folder).collect()
    assert_same_rows([row[:4] for row in result], expected)
    assert {row.suggested_hs6 for row in result} <= set(code_counts)
    assert (
        sum(row.suggested_hs6 == row.actual_hs6 for row in result) >= baseline_correct
    )


def test_code_suggestion_uses_end_of_long_description(spark, tmp_path):
    holdout_time = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        make_extract_record("a", 0, {"貨品號列": "850760", "品名": "乾燥鋰電池"}),
        make_extract_record("a", 1, {"貨品號列": "850760", "品名": "乾燥鋰電池"}),
        make_extract_record("a", 2, {"貨品號列": "850790", "品名": "乾燥隔離膜"}),
        make_extract_record(
            "b",
            0,
            {"貨品號列": "010121", "品名": "備考\n" * 30_000 + "隔離膜"},
            holdout_time,
        ),
        make_extract_record("b", 1, {"貨品號列": "-", "品名": "馬"}, holdout_time),
    ]
    assert_same_rows(
        estimates.suggest_product_code(
            spark, write_tables(tmp_path, extract_rows=rows, **LOOKUPS)
        ),
        [("b", 0, "test", "010121", "850790"), ("b", 1, "missing", None, "850760")],
    )


def test_skewed_description_triggers_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    row_id = F.col("id")
    records_df = spark.range(0, 40_000, 1, 8).select(
        F.lit("a.csv").alias("source_file"),
        row_id.alias("row_idx"),
        F.lit(datetime(2024, 1, 1, tzinfo=UTC)).alias("arrived_at"),
        (row_id < 50).alias("is_tracked"),
        F.when(row_id < 50, "850760").alias("hs6"),
        F.format_string("cell %d", F.least(row_id, F.lit(99))).alias("description"),
    )
    suggestions_df = suggest_codes(records_df)
    assert {row.suggested_hs6 for row in suggestions_df.collect()} == {"850760"}
    assert re.search(
        r"skew=true\).*LeftOuter", get_query_plan(suggestions_df, "simple")
    )


def make_facts_with_gap(spark, routes: dict[str, tuple[float, float]], unrelated: int):
    """Build annual import and monthly export fact tables with a known gap between them.

    ``routes`` maps each country to its domestic demand and the share of the gap it re-exports.
    """
    rng = random.Random(6)
    gaps = dict(zip(range(2018, 2026), [0, 0, 0, 0, 0, 200, 500, 900]))
    import_rows = [
        make_annual_row(year, "Taiwan", 100 + gap) for year, gap in gaps.items()
    ]
    export_rows = [
        make_monthly_row(f"{year}-06", "E", "850760", country, value)
        for year, gap in gaps.items()
        for country, value in {
            "烏克蘭": 100,
            "美國": rng.uniform(4950, 5050),
            None: 70,
            **{
                country: demand + share * gap
                for country, (demand, share) in routes.items()
            },
            **{
                f"{n}": rng.lognormvariate(3, 1) * (rng.random() < 0.7)
                for n in range(unrelated)
            },
        }.items()
    ]
    return make_df(spark, "annual_trade", import_rows), make_df(
        spark, "monthly_trade", export_rows
    )


def get_last_year_shares(facts, via: list[str] | None = None) -> dict:
    result = (
        rerouting.estimate_rerouting(*facts, via=via)
        .where("trade_year = 2025")
        .collect()
    )
    shares = {row.country: row.gap_share_pct for row in result if row.country}
    return shares | {"unexplained": result[0].unexplained_kusd / 9}


def test_rerouting_recovers_known_route_shares(spark):
    facts = make_facts_with_gap(
        spark, {"波蘭": (300, 0.75), "捷克": (0, 0.25)}, unrelated=0
    )
    expected_all = {"波蘭": 75, "捷克": 25, "unexplained": 0}
    expected_filtered = {"捷克": 25, "unexplained": 75}
    assert get_last_year_shares(facts) == pytest.approx(expected_all, abs=2)
    assert get_last_year_shares(facts, ["捷克"]) == pytest.approx(
        expected_filtered, abs=2
    )


def test_rerouting_is_robust_to_unrelated_countries(spark):
    assert (
        get_last_year_shares(make_facts_with_gap(spark, {}, unrelated=200))[
            "unexplained"
        ]
        > 90
    )
    shares = get_last_year_shares(
        make_facts_with_gap(spark, {"波蘭": (300, 0.6)}, unrelated=200)
    )
    assert shares["波蘭"] == pytest.approx(60, abs=6)
    assert shares["unexplained"] == pytest.approx(40, abs=10)


def test_transit_shares_separate_rerouting_from_common_seasonality_and_level_shifts(
    spark,
):
    rng = np.random.default_rng(0)
    months = np.arange(72)
    common_factor = (
        (1 + 0.3 * np.sin(months * np.pi / 6))
        * 1.005**months
        * np.where(months < 40, 1, 1.8)
    )
    export_rows, import_rows = [], []
    for lane in range(12):
        flows = {
            country: 100 * common_factor * rng.lognormal(0, 0.4, 72)
            for country in ["烏克蘭", *"ABCDEFGH"]
        }
        imports = flows["烏克蘭"] + 40 * common_factor * rng.lognormal(0, 0.3, 72)
        if lane == 0:
            imports += 0.6 * flows["A"] + 0.3 * np.roll(flows["B"], 1)
        for country, series in {**flows, None: imports}.items():
            rows = [
                make_monthly_row(
                    month(n), "E", "850760", country, value, exporter=f"{lane}"
                )
                for n, value in enumerate(series.tolist())
            ]
            (export_rows if country else import_rows).extend(rows)
    export_rows.append(
        make_monthly_row("2024-01", "E", "010121", "A", None, exporter="only exports")
    )
    import_rows.append(
        make_monthly_row("2024-01", "I", "010121", None, 5, exporter="only imports")
    )

    mirror_dfs = make_df(spark, "mirror_exports", export_rows), make_df(
        spark, "mirror_imports", import_rows
    )
    result = estimate_transit_shares(*mirror_dfs).collect()
    shares = {
        (row.exporter, row.country): row.transit_pct for row in result if row.country
    }
    assert shares == pytest.approx({("0", "A"): 60, ("0", "B"): 30}, abs=8)
    assert len(result) == 2 + 11 + 2


def test_transit_detects_rerouting_in_short_series_and_flags_insufficient_history(
    spark,
):
    rng = np.random.default_rng(1)
    export_rows = []
    import_rows = []
    for months in (12, 13, 16, 20, 23):
        for n in range(months):
            direct_flow, transit_flow, unrelated_flow = rng.lognormal(
                5, 0.5, 3
            ).tolist()
            imports = direct_flow + 0.5 * transit_flow + rng.normal(0, 0.05)
            for country, value in {
                "烏克蘭": direct_flow,
                "A": transit_flow,
                "B": unrelated_flow,
                None: imports,
            }.items():
                row = make_monthly_row(
                    month(n), "E", "850760", country, value, exporter=f"{months}"
                )
                (export_rows if country else import_rows).append(row)
    mirror_dfs = make_df(spark, "mirror_exports", export_rows), make_df(
        spark, "mirror_imports", import_rows
    )
    result = {row.months: row for row in estimate_transit_shares(*mirror_dfs).collect()}
    assert [result[months].is_fitted for months in (12, 13)] == [False, True]
    assert [result[months].country for months in (12, 16, 20, 23)] == [
        None,
        "A",
        "A",
        "A",
    ]
    assert result[20].transit_pct == pytest.approx(50, abs=0.5)
    yearly_rows = (
        estimate_yearly_rerouting(*mirror_dfs)
        .where("exporter = '20' AND country = 'A'")
        .collect()
    )
    assert [
        row.rerouted_kusd / float(row.gap_kusd) for row in yearly_rows
    ] == pytest.approx([1, 1], 0.01)


@pytest.mark.parametrize(
    ("degrees", "t_value", "chance"),
    [
        (1, 12.706, 0.025),
        (2, 6.965, 0.01),
        (5, 2.015, 0.05),
        (60, 3.460, 0.0005),
        (9, 0, 0.5),
    ],
)
def test_student_t_sf_matches_reference_tables(degrees, t_value, chance):
    assert student_t_sf(t_value, degrees) == pytest.approx(chance, rel=0.002)


def test_yearly_rerouting_matches_totals_and_constant_route_shares(spark, folder):
    totals = connect(folder).sql("""
        WITH flows AS (
            SELECT exporter, hs6, trade_date, country, value_kusd AS sent,
                   if(country = '烏克蘭', -value_kusd, 0) AS gap
            FROM mirror_exports WHERE country IS NOT NULL
            UNION ALL SELECT exporter, hs6, trade_date, '烏克蘭', 0, 0 FROM mirror_exports
            UNION ALL SELECT exporter, hs6, trade_date, '烏克蘭', 0, value_kusd FROM mirror_imports
        )
        SELECT exporter, left(hs6, 4) AS heading, year(trade_date) AS trade_year, country,
               coalesce(sum(sent), 0),
               coalesce(sum(sum(gap)) OVER (PARTITION BY exporter, heading, trade_year), 0)
        FROM flows GROUP BY 1, 2, 3, 4
        """)
    result = estimates.rerouting_estimate(spark, folder).collect()
    assert_same_rows([row[:6] for row in result], totals.fetchall())
    shares, uncapped_totals = {}, Counter()
    for row in result:
        assert (
            shares.setdefault((*row[:2], row.country), row.pass_share) == row.pass_share
        )
        assert 0 <= row.pass_share <= (row.is_fitted and row.country != "烏克蘭")
        uncapped_totals[row[:3]] += row.pass_share * max(float(row.sent_kusd), 0)
    for row in result:
        capped_total = min(uncapped_totals[row[:3]], max(float(row.gap_kusd), 0))
        route_fraction = (
            row.pass_share
            * max(float(row.sent_kusd), 0)
            / (uncapped_totals[row[:3]] or 1)
        )
        expected = (route_fraction * capped_total, float(row.gap_kusd) - capped_total)
        assert (row.rerouted_kusd, row.unexplained_kusd) == pytest.approx(
            expected, abs=1e-6
        )


def test_rerouted_and_unexplained_values_sum_to_gap(spark, data_dir):
    result = estimates.transit_shares(spark, data_dir).toPandas()
    lanes = result.groupby(["exporter", "heading"])
    totals = lanes.rerouted_kusd.sum() + lanes.unexplained_kusd.first()
    assert totals.to_numpy() == pytest.approx(lanes.gap_kusd.first().to_numpy())
    assert (
        result.country.notna().any()
        and (result.rerouted_kusd <= result.exported_kusd).all()
    )


def test_rerouted_value_does_not_exceed_gap_or_exports(spark, folder):
    result = estimates.annual_rerouting_estimate(spark, folder).toPandas()
    assert not result.duplicated(["heading", "trade_year", "country"]).any()
    assert result.rerouted_kusd.between(0, result.exported_kusd + 1e-6).all()
    assert (
        result.groupby(["heading", "trade_year"]).gap_share_pct.sum() <= 100 + 1e-6
    ).all()


@pytest.mark.parametrize(
    "query",
    [
        estimates.annual_rerouting_estimate,
        estimates.cluster_sourcing_profiles,
        estimates.forecast_product_imports,
        estimates.impute_net_weight,
        estimates.partner_price_levels,
        estimates.rerouting_estimate,
        estimates.suggest_product_code,
        estimates.transit_shares,
    ],
)
def test_empty_trade_tables_return_no_estimates(spark, lookups, query):
    assert query(spark, lookups).collect() == []
