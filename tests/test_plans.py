"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from quayside.queries import annual, dashboard, extracts, inputs, supply_risk, workbooks
from tests.support.compare import assert_same_rows, get_query_plan

SINGLE_PASS_QUERIES = [
    dashboard.top_product_trend,
    dashboard.dependency_trend,
    dashboard.product_partner_mix,
    dashboard.destination_mix_monthly,
    supply_risk.approx_heavy_lanes,
    supply_risk.year_over_year,
    supply_risk.trade_balance_rollup,
    annual.before_after_shift,
]
ROW_WISE_QUERIES = [
    extracts.harmonize_headers,
    extracts.resolve_period,
    extracts.resolve_direction,
    workbooks.clean_measures,
]
OTHER_QUERIES = [
    dashboard.product_scorecard,
    dashboard.headline_kpis,
    extracts.conform_schema,
    extracts.revision_report,
    workbooks.partner_detail,
    annual.featured_partner_mix,
    supply_risk.rolling_dependency,
]


@pytest.mark.parametrize(
    "query", SINGLE_PASS_QUERIES + ROW_WISE_QUERIES + OTHER_QUERIES
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_dir, query
):
    plan = get_query_plan(query(spark, small_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", SINGLE_PASS_QUERIES)
def test_ranking_and_detail_share_one_scan(spark, small_dir, query):
    result_df = query(spark, small_dir)
    result_df.collect()
    plan = get_query_plan(result_df, "simple").split("\n+- == Initial Plan")[0]
    assert (
        len(re.findall(r"ColumnarToRow\n.*FileScan parquet \[.*value_kusd", plan)) == 1
    )


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_records_are_cleaned_without_a_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_query_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query", [*ROW_WISE_QUERIES, *OTHER_QUERIES, inputs.screened_files]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, configure, query):
    configure("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(query(spark, small_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("query", [inputs.screened_files, extracts.ingest_preamble_csv])
def test_raw_extracts_are_scanned_once(spark, small_dir, query):
    assert (
        len(
            re.findall(
                "ReadSchema: .*file_bytes", get_query_plan(query(spark, small_dir))
            )
        )
        == 1
    )


def test_filters_and_trailing_window_are_pushed_down(spark, small_dir):
    plan = get_query_plan(dashboard.kpi_top_destination(spark, small_dir))
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert "EqualTo(direction,E)" in pushed_filters and "In(hs6" in pushed_filters
    assert "GreaterThanOrEqual(trade_date" in pushed_filters
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == ["trade_date", "direction", "hs6", "country", "value_kusd"]


@pytest.mark.parametrize(
    "query",
    [
        annual.rank_in_period,
        annual.partner_name_groups,
        supply_risk.unit_value_outliers,
    ],
)
def test_result_survives_executor_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert_same_rows(result_df, expected)
