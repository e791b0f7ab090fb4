"""Basic views of the annual fact table for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession

from quayside.defaults import ANNUAL_OTHERS, HEADING, WATCHED_KEYWORD
from quayside.functions import measures
from quayside.functions.codes import hs_heading
from quayside.operators.aggregates import VALUE, sum_with_code_list
from quayside.operators.filters import (
    in_heading,
    drop_null_keys,
    matches_partner,
    filter_traded,
)
from quayside.operators.ranking import partner_mix, with_stack_offsets
from quayside.plans import annual_partners
from quayside.queries.inputs import annual_trade, load_partner_years
from quayside.schemas import ANNUAL_FACT_SCHEMA
from quayside.sinks.csv_files import read_csv, write_csv
from quayside.storage import new_workspace


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annual fact table as CSV for spreadsheets, then read it back."""
    path = f"{new_workspace(spark, 'annual-export')}/annual_trade.csv"
    write_csv(annual_trade(spark, data_dir), path)
    return read_csv(spark, path, ANNUAL_FACT_SCHEMA)


def filter_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows under the default HS heading."""
    return annual_trade(spark, data_dir).filter(in_heading(HEADING))


def filter_partner_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default heading's rows whose partner name matches the watched keyword."""
    return filter_code_prefix(spark, data_dir).filter(matches_partner(WATCHED_KEYWORD))


def drop_zero_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a positive value or weight."""
    return filter_traded(annual_trade(spark, data_dir))


def partner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched partner's totals and codes in the default heading per year and period."""
    return sum_with_code_list(
        filter_partner_keyword(spark, data_dir), "trade_year", "period_label"
    )


def full_years_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's totals in the default heading, excluding partial years."""
    return annual_partners.full_years_only(load_partner_years(spark, data_dir)).drop(
        "months_covered"
    )


def floor_for_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly supplier values in the default heading, both raw and clamped for a log scale."""
    clamped_value = measures.clamp_for_log_scale(VALUE).alias("plotted_kusd")
    return load_partner_years(spark, data_dir).select(
        "country", "trade_year", VALUE, clamped_value
    )


def top_k_reference_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by value and by weight in the heading's latest full year."""
    return annual_partners.featured_partners(load_partner_years(spark, data_dir))


def append_others_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals for the top ten suppliers, plus one row per year for all others."""
    return annual_partners.featured_and_others(load_partner_years(spark, data_dir))


def stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly stacked bar offsets for each heading's top ten suppliers, then all others."""
    trade = drop_zero_trade(spark, data_dir).withColumn(
        "heading", hs_heading("hs_code")
    )
    mix = partner_mix(
        drop_null_keys(trade, "heading"),
        "trade_year",
        10,
        ANNUAL_OTHERS,
        within=["heading"],
    )
    return with_stack_offsets(mix, ["heading", "trade_year"], VALUE)
