"""Build and publish the report tables for the dashboard charts."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.defaults import BATTERY_CODES, EXPORT, FINISHED_GOODS_CODE, IMPORT
from quayside.fact_store import load_fact
from quayside.functions.directions import is_export
from quayside.functions.periods import month_label
from quayside.operators.aggregates import sum_by
from quayside.operators.lookups import with_partner_labels
from quayside.plans import dependency, destinations, kpis, suppliers, trends
from quayside.sinks.csv_files import write_csv
from quayside.sinks.tables import overwrite_table, write_concurrently
from quayside.sources.tables import read_lookup
from quayside.storage import read_text_file, staged, write_text_file

# Maps each chart to its (series column, value column).
CHARTS = {
    "import_trend_by_category": ("category", "value_usd"),
    "top_product_trend": ("en_name", "value_usd"),
    "dependency_by_product": ("en_name", "focus_pct"),
    "dependency_trend": ("en_name", "focus_pct"),
    "product_partner_mix": ("partner", "value_usd"),
    "destination_mix_monthly": ("partner", "value_usd"),
    "destination_mix_annual": ("partner", "value_usd"),
    "destination_trend": ("partner", "value_usd"),
    "top_destinations": ("country", "value_usd_bn"),
    "top_destinations_12m": ("country", "value_usd_bn"),
    "product_scorecard": ("risk_band", "focus_pct_12m"),
}

# Charts that prefix partner names with a country flag.
LABELLED_CHARTS = (
    "product_partner_mix",
    "destination_mix_monthly",
    "destination_mix_annual",
    "destination_trend",
)

# Marker file where a job can record the inputs of a completed build. Any later build clears it.
BUILD_INPUTS_MARKER = "build_info/_BASIS"

# Manually maintained lookup tables that the reports depend on.
DISPLAY_LOOKUPS = ("product_groups", "partner_flags")

# All dimensions the reports read. An aggregate at this grain can replace the fact table as input.
PRODUCT_MONTH_KEYS = (
    "trade_date",
    "trade_year",
    "direction",
    "hs6",
    "en_name",
    "category",
    "is_focus",
)
REPORT_KEYS = (*PRODUCT_MONTH_KEYS, "country")


@dataclass(frozen=True)
class Goods:
    """The dashboard's product scope: HS codes of the tracked exports and of the finished good."""

    export_codes: Sequence[str] = BATTERY_CODES
    finished_code: str = FINISHED_GOODS_CODE


def _aggregate_fact(fact: DataFrame, goods: Goods) -> DataFrame:
    """Aggregate the fact table by month and product, and also by partner for tracked exports.

    All reports except ``product_partner_mix`` give the same result on this aggregate as on the
    fact table. Its size depends only on the number of months, products and partners.
    """
    is_tracked_export = is_export() & F.col("hs6").isin(*goods.export_codes)
    return sum_by(
        fact,
        *PRODUCT_MONTH_KEYS,
        F.when(is_tracked_export, F.col("country")).alias("country"),
    )


def _report_builders(
    summary: DataFrame, groups: DataFrame, flags: DataFrame, goods: Goods
) -> dict[str, Callable[[], DataFrame]]:
    exports = destinations.battery_exports(summary, goods.export_codes)
    return {
        "product_scorecard": partial(dependency.product_scorecard, summary, groups),
        "headline_kpis": partial(
            kpis.headline_kpis, summary, goods.export_codes, goods.finished_code
        ),
        "import_trend_by_category": partial(trends.category_trend, summary, IMPORT),
        "export_trend_by_category": partial(trends.category_trend, summary, EXPORT),
        "top_product_trend": partial(trends.top_product_trend, summary),
        "dependency_by_product": partial(dependency.dependency_by_product, summary),
        "dependency_trend": partial(dependency.dependency_trend, summary),
        "top_destinations": partial(destinations.top_destinations, exports, flags),
        "top_destinations_12m": partial(
            destinations.recent_top_destinations, exports, flags
        ),
        "destination_mix_monthly": partial(destinations.monthly_mix, exports),
        "destination_mix_annual": partial(destinations.annual_mix, exports),
        "destination_trend": partial(destinations.destination_trend, exports),
    }


def _publish_display(
    name: str, table: DataFrame, flags: DataFrame, folder: str
) -> None:
    if name in LABELLED_CHARTS:
        overwrite_table(
            with_partner_labels(table, flags, column="partner"), f"{folder}/{name}"
        )
    elif name == "product_scorecard":
        write_csv(
            dependency.scorecard_display(table),
            f"{folder}/scorecard_display.csv",
            ["ord"],
        )


def publish_dashboard(
    fact: DataFrame, lookups: str, output: str, goods: Goods = Goods()
) -> dict[str, DataFrame]:
    """Overwrite each report table under ``output`` and return the tables by name.

    Also writes labelled copies of the partner charts and the formatted scorecard to ``display``.
    The fact table is scanned twice in total, and no table is modified until both scans succeed.
    ``build_info`` is written last, so its timestamp is that of the latest completed build.
    """
    spark = fact.sparkSession
    groups, flags = (read_lookup(spark, lookups, name) for name in DISPLAY_LOOKUPS)
    scans = [
        staged(_aggregate_fact(fact, goods)),
        staged(suppliers.product_partner_mix(fact, groups)),
    ]
    with ExitStack() as stack:
        summary, mix = write_concurrently(
            spark, [partial(stack.enter_context, scan) for scan in scans]
        )
        builders = _report_builders(summary, groups, flags, goods) | {
            "product_partner_mix": lambda: mix
        }
        if read_text_file(spark, marker_path := f"{output}/{BUILD_INPUTS_MARKER}"):
            write_text_file(spark, marker_path, "")

        def publish_report(name: str) -> DataFrame:
            table = overwrite_table(builders[name](), f"{output}/{name}")
            _publish_display(name, table, flags, f"{output}/display")
            return table

        written = write_concurrently(
            spark, [partial(publish_report, name) for name in builders]
        )
    tables = dict(zip(builders, written))
    built_at = F.lit(datetime.now(UTC)).alias("built_at")
    overwrite_table(
        tables["headline_kpis"].select(built_at, "date_range"), f"{output}/build_info"
    )
    return tables


def run_dashboard(
    spark: SparkSession,
    fact_folder: str,
    lookups: str,
    output: str,
    goods: Goods = Goods(),
    version: int | None = None,
) -> dict[str, DataFrame]:
    """Publish the dashboard from the fact table in ``fact_folder``, or from its CSV copy."""
    return publish_dashboard(
        load_fact(spark, fact_folder, version), lookups, output, goods
    )


def _chart_keys(name: str, table: DataFrame) -> list[Column]:
    """Return the report, period and product key columns, with empty strings for missing keys."""
    period = F.lit("")
    if "trade_date" in table.columns:
        period = month_label("trade_date")
    elif "trade_year" in table.columns:
        period = F.col("trade_year").cast("string")
    product = F.col("hs6") if "hs6" in table.columns else F.lit("")
    return [
        F.lit(name).alias("report"),
        period.alias("period_label"),
        product.alias("hs6"),
    ]


def _select_chart_points(name: str, table: DataFrame) -> DataFrame:
    series, amount = map(F.col, CHARTS[name])
    keys = _chart_keys(name, table)
    return table.select(
        *keys, series.alias("series"), amount.cast("double").alias("amount")
    )


def union_chart_points(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all chart points into one long-format table, for front ends that take a single feed."""
    return reduce(
        DataFrame.unionByName,
        (_select_chart_points(name, tables[name]) for name in CHARTS),
    )


def read_labelled_points(spark: SparkSession, output: str) -> DataFrame:
    """Read the labelled charts of the dashboard at ``output`` into one long-format table."""
    display_columns = ("partner", "partner_display", "display_order", "value_usd")
    tables = {
        name: spark.read.parquet(f"{output}/display/{name}") for name in LABELLED_CHARTS
    }
    charts = (
        table.select(*_chart_keys(name, table), *display_columns)
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, charts)
