"""Headline dashboard KPIs. All windows end at the latest month of the unfiltered fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.defaults import BATTERY_CODES, FINISHED_GOODS_CODE, IMPORT
from quayside.functions import display
from quayside.functions.directions import is_export, is_import
from quayside.functions.measures import difference, to_billions, percent, total
from quayside.operators.aggregates import VALUE, focus_share, sum_by
from quayside.operators.filters import (
    drop_null_partners,
    since_month,
    slice_flow,
    traded_months,
    trailing_months,
    window_start,
)
from quayside.operators.ranking import argmax, top_k
from quayside.plans.destinations import battery_exports
from quayside.plans.trends import compare_periods

MONTHS_PER_YEAR = 12
MONTHS_PER_QUARTER = 3


def top_mover(fact: DataFrame, codes: Sequence[str] = BATTERY_CODES) -> DataFrame:
    """Return the destination with the largest dollar increase between the last two quarters.

    If exports fell for every destination, return the one with the smallest decrease.
    """
    exports = drop_null_partners(battery_exports(fact, codes))
    changes = compare_periods(exports, fact, "country", months=MONTHS_PER_QUARTER).drop(
        "presence"
    )
    return top_k(changes, "country", 1, amount="delta_kusd").drop("rank")


def top_destination(fact: DataFrame, codes: Sequence[str] = BATTERY_CODES) -> DataFrame:
    """Return the top destination by export value over the trailing twelve months."""
    exports = trailing_months(
        battery_exports(fact, codes), MONTHS_PER_YEAR, anchor=fact
    )
    return top_k(sum_by(exports, "country"), "country", 1).drop("rank")


def material_imports(
    fact: DataFrame, finished_code: str = FINISHED_GOODS_CODE
) -> DataFrame:
    """Return trailing twelve-month imports and focus share, excluding the finished product."""
    materials = slice_flow(fact, IMPORT, without=[finished_code])
    share = focus_share(trailing_months(materials, MONTHS_PER_YEAR, anchor=fact))
    return share.select(to_billions("total_kusd").alias("import_usd_bn"), "focus_pct")


def finished_goods(
    fact: DataFrame, finished_code: str = FINISHED_GOODS_CODE
) -> DataFrame:
    """Return trailing twelve-month import and export totals for the finished product."""
    return trailing_months(
        fact.filter(F.col("hs6") == finished_code), MONTHS_PER_YEAR, anchor=fact
    ).agg(
        to_billions(total(VALUE, is_import())).alias("import_usd_bn"),
        to_billions(total(VALUE, is_export())).alias("export_usd_bn"),
    )


def _compute_headline_kpis(
    fact: DataFrame, codes: Sequence[str], finished_code: str
) -> DataFrame:
    """Compute all four reports above as one row, in a single pass over the last twelve months."""
    start_date = window_start(fact, MONTHS_PER_YEAR)
    trade_date = F.col("trade_date")
    # Aggregate conditionally instead of filtering, to share a scan with the start date subquery.
    first_import = (
        traded_months(fact).agg(F.min(F.when(is_import(), trade_date))).scalar()
    )
    quarter = F.when(
        trade_date >= F.add_months(start_date, MONTHS_PER_YEAR - MONTHS_PER_QUARTER),
        "current",
    ).when(
        trade_date
        >= F.add_months(start_date, MONTHS_PER_YEAR - 2 * MONTHS_PER_QUARTER),
        "previous",
    )
    recent = since_month(fact, start_date).withColumns(
        {
            "country": F.when(
                is_export() & F.col("hs6").isin(*codes), F.col("country")
            ),
            "quarter": quarter,
            "is_finished": F.col("hs6") == finished_code,
        }
    )
    is_finished = F.col("is_finished")
    flow_conditions = {
        "materials": is_import() & ~is_finished,
        "focus_materials": is_import() & ~is_finished & F.col("is_focus"),
        "finished_imports": is_import() & is_finished,
        "finished_exports": is_export() & is_finished,
    }
    current_total, previous_total = (
        total(VALUE, F.col("quarter") == name) for name in ("current", "previous")
    )
    return (
        sum_by(recent, "country", "quarter", "direction", "is_finished", "is_focus")
        .groupBy("country")
        .agg(
            total(VALUE).alias(VALUE),
            difference(current_total, previous_total).alias("delta_kusd"),
            (F.count("quarter") > 0).alias("has_moved"),
            *(
                total(VALUE, condition).alias(name)
                for name, condition in flow_conditions.items()
            ),
        )
        .agg(
            argmax("country", "delta_kusd", where=F.col("has_moved")).alias("mover"),
            argmax("country").alias("top"),
            *(total(name).alias(name) for name in flow_conditions),
        )
        .withColumn("first_import", first_import)
        .withColumn("last_month", F.add_months(start_date, MONTHS_PER_YEAR - 1))
    )


def _format_billions(kusd_column: str) -> Column:
    return F.when(
        F.col(kusd_column) != 0, display.format_decimal(to_billions(kusd_column), 2)
    )


def headline_kpis(
    fact: DataFrame,
    codes: Sequence[str] = BATTERY_CODES,
    finished_code: str = FINISHED_GOODS_CODE,
) -> DataFrame:
    """Return one row of eight formatted KPIs and the date range, with a dash for missing values."""
    display_columns = {
        "mover_country": F.col("mover.country"),
        "mover_change": display.format_change("mover.delta_kusd"),
        "top_country": F.col("top.country"),
        "top_value": display.format_thousands(f"top.{VALUE}"),
        "material_import_bn": _format_billions("materials"),
        "material_focus_pct": display.format_decimal(
            percent("focus_materials", "materials"), 1
        ),
        "finished_import_bn": _format_billions("finished_imports"),
        "finished_export_bn": _format_billions("finished_exports"),
        "date_range": display.format_month_range("first_import", "last_month"),
    }
    kpis = _compute_headline_kpis(fact, codes, finished_code)
    return kpis.select(
        *(
            display.dash_if_null(column).alias(name)
            for name, column in display_columns.items()
        )
    )
