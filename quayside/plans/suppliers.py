"""Yearly supplier mix, concentration and turnover for each product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import MONTHLY_OTHERS
from quayside.functions.measures import to_dollars, to_millions, percent, total
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import filter_imports, drop_null_partners
from quayside.operators.lookups import keep_tracked
from quayside.operators.ranking import argmax, partner_mix


def product_partner_mix(
    fact: DataFrame,
    product_groups: DataFrame,
    count: int = 5,
    others_label: str = MONTHLY_OTHERS,
) -> DataFrame:
    """Return yearly imports per tracked product from its top ``count`` suppliers and all others."""
    tracked_imports = keep_tracked(filter_imports(fact), product_groups)
    mix = partner_mix(
        tracked_imports, "trade_year", count, others_label, within=["hs6"]
    )
    scaled = mix.withColumns(
        {"value_usd": to_dollars(VALUE), "value_usd_m": to_millions(VALUE)}
    )
    return scaled.drop(VALUE)


def _active_suppliers(fact: DataFrame) -> DataFrame:
    """Sum imports by product, year and country, keeping only positive totals."""
    totals = sum_by(
        drop_null_partners(filter_imports(fact)), "hs6", "trade_year", "country"
    )
    return totals.filter(F.col(VALUE) > 0)


def supplier_concentration(fact: DataFrame) -> DataFrame:
    """Return the top supplier and the Herfindahl-Hirschman index per product and year."""
    return (
        _active_suppliers(fact)
        .groupBy("hs6", "trade_year")
        .agg(
            F.count("*").cast("int").alias("supplier_count"),
            total(VALUE).alias("total_kusd"),
            argmax("country").alias("top"),
            F.sum(F.pow(VALUE, 2)).alias("squares"),
        )
        .withColumns(
            {
                "top_country": F.col("top.country"),
                "top_share_pct": percent(f"top.{VALUE}", "total_kusd"),
                "hhi": F.col("squares") / F.pow("total_kusd", 2) * 10_000,
            }
        )
        .drop("top", "squares")
    )


def supplier_turnover(fact: DataFrame) -> DataFrame:
    """Summarize the suppliers retained, gained and lost year over year for each product."""
    year_range_df = filter_imports(fact).agg(
        F.struct(F.min("trade_year").alias("first"), F.max("trade_year").alias("last"))
    )
    year_range = year_range_df.scalar()
    year_offset = F.col("age")
    # Emit each supplier total twice: for its own year, and as the next year's prior-year value.
    year_pairs = (
        _active_suppliers(fact)
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            "hs6", (F.col("trade_year") + year_offset).alias("trade_year"), "country"
        )
        .agg(
            total(VALUE, year_offset == 0).alias("now"),
            total(VALUE, year_offset == 1).alias("before"),
        )
    )
    is_gained = F.col("before") == 0
    is_lost = F.col("now") == 0
    return (
        year_pairs.filter(
            F.col("trade_year").between(year_range["first"] + 1, year_range["last"])
        )
        .groupBy("hs6", "trade_year")
        .agg(
            F.count_if(~is_gained & ~is_lost).cast("int").alias("kept_count"),
            F.count_if(is_gained).cast("int").alias("gained_count"),
            F.count_if(is_lost).cast("int").alias("lost_count"),
            total("now", is_gained).alias("gained_kusd"),
            total("before", is_lost).alias("lost_kusd"),
        )
    )
