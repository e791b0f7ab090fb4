"""Mirror statistics: reconcile imports in the annual source with exports in the monthly source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import HEADING, IMPORTER_NAME, MIRROR_FLOWS, WATCHED_KEYWORD
from quayside.functions.codes import hs_heading
from quayside.functions.directions import is_export
from quayside.functions.measures import difference, zero_if_null, total
from quayside.operators.aggregates import VALUE, WEIGHT
from quayside.operators.filters import in_heading, matches_partner

MEASURE_BY_UNIT = {"kusd": VALUE, "mt": WEIGHT}


def mirror_comparison(
    annual: DataFrame,
    monthly: DataFrame,
    keyword: str = WATCHED_KEYWORD,
    heading: str = HEADING,
    flows: Mapping[str, str] = MIRROR_FLOWS,
) -> DataFrame:
    """Join importer-reported totals to exporter-reported totals for ``flows``, per full year.

    ``flows`` maps each output column prefix to a destination name in the exporter's data.
    """
    importer_totals = (
        annual.filter(in_heading(heading) & matches_partner(keyword))
        .groupBy("trade_year")
        .agg(
            F.min("months_covered").alias("months_covered"),
            *(
                total(measure).alias(f"importer_{unit}")
                for unit, measure in MEASURE_BY_UNIT.items()
            ),
        )
        .filter(F.col("months_covered") >= 12)
        .drop("months_covered")
    )
    flow_aggs = {
        f"{flow}_{unit}": total(measure, F.col("country") == country)
        for flow, country in flows.items()
        for unit, measure in MEASURE_BY_UNIT.items()
    }
    exporter_totals = (
        monthly.filter(is_export() & F.col("hs6").startswith(heading))
        .filter(F.col("country").isin(*flows.values()))
        .groupBy("trade_year")
        .agg(*(amount.alias(name) for name, amount in flow_aggs.items()))
    )
    return importer_totals.join(exporter_totals, "trade_year", "left").withColumns(
        {name: zero_if_null(name) for name in flow_aggs}
    )


def yearly_flows(
    annual: DataFrame,
    monthly: DataFrame,
    countries: Sequence[str],
    keyword: str = WATCHED_KEYWORD,
    heading: str = HEADING,
) -> DataFrame:
    """Unpivot :func:`mirror_comparison` by year and flow: the importer, then ``countries``."""
    destinations = {f"flow{index}": country for index, country in enumerate(countries)}
    flow_structs = [
        F.struct(
            F.lit(name).alias("flow"),
            F.lit(order).alias("flow_order"),
            *(
                F.col(f"{prefix}_{unit}").alias(measure)
                for unit, measure in MEASURE_BY_UNIT.items()
            ),
        )
        for order, (prefix, name) in enumerate(
            {"importer": "importer", **destinations}.items()
        )
    ]
    comparison = mirror_comparison(annual, monthly, keyword, heading, destinations)
    return comparison.select("trade_year", F.inline(F.array(*flow_structs)))


def pivot_flows(flows: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Pivot :func:`yearly_flows` to one row per year, with value and weight columns per flow."""
    return flows.groupBy("trade_year").agg(
        *(
            total(measure, F.col("flow_order") == order).alias(f"{name}_{unit}")
            for order, name in enumerate(["importer", *countries])
            for unit, measure in MEASURE_BY_UNIT.items()
        )
    )


def mirror_gaps(
    annual: DataFrame,
    monthly: DataFrame,
    keyword: str = WATCHED_KEYWORD,
    importer_name: str = IMPORTER_NAME,
) -> DataFrame:
    """Compute importer-reported minus exporter-reported value per heading and year."""
    imports = annual.filter(matches_partner(keyword)).select(
        "hs_code",
        "trade_year",
        VALUE,
        "months_covered",
        F.lit(True).alias("by_importer"),
    )
    exports = monthly.filter(is_export() & (F.col("country") == importer_name)).select(
        F.col("hs6").alias("hs_code"),
        "trade_year",
        VALUE,
        F.lit(False).alias("by_importer"),
    )
    by_importer = F.col("by_importer")
    importer_kusd = total(VALUE, by_importer)
    exporter_kusd = total(VALUE, ~by_importer)
    reported_by = F.when(F.bool_and(by_importer), "importer").when(
        F.bool_or(by_importer), "both"
    )
    return (
        imports.unionByName(exports, allowMissingColumns=True)
        .groupBy(hs_heading("hs_code").alias("heading"), "trade_year")
        .agg(
            importer_kusd.alias("importer_kusd"),
            exporter_kusd.alias("exporter_kusd"),
            difference(importer_kusd, exporter_kusd).alias("gap_kusd"),
            reported_by.otherwise("exporter").alias("reported_by"),
            (F.count_if(F.col("months_covered") < 12) > 0).alias("is_partial"),
        )
    )
