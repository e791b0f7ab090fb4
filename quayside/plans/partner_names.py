"""Entity resolution for partner names across spelling variants and translations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import strip
from quayside.operators.components import connected_components
from quayside.operators.joins import join_summary
from quayside.storage import checkpointed


def _normalize_name(column: str) -> Column:
    """Lowercase a name and replace the Cyrillic homoglyph of "i" with the Latin letter."""
    return F.translate(
        F.lower(column), "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}", "i"
    )


def _name_pairs(
    monthly: DataFrame, annual: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return trimmed pairs of equivalent names. A name with no counterpart is paired with null."""
    country_translations = translations.filter(F.col("name_kind") == "country")
    pairs = (
        annual.select(
            F.col("country_raw").alias("one"), F.col("country").alias("other")
        )
        .union(country_translations.select("source_name", "target_name"))
        .union(monthly.select("country", F.lit(None)))
        .distinct()
    )
    return pairs.select(
        *(F.nullif(strip(column), F.lit("")).alias(column) for column in pairs.columns)
    )


def cluster_partner_names(
    monthly: DataFrame, annual: DataFrame, translations: DataFrame
) -> DataFrame:
    """Label each partner name with its connected component's minimum name and size.

    Names with the same normalized form share a graph node, so they need no edges between them.
    """
    pairs = checkpointed(_name_pairs(monthly, annual, translations))
    edges = pairs.dropna().select(
        *(_normalize_name(column).alias(column) for column in pairs.columns)
    )
    names = (
        pairs.select(F.explode(F.array(*pairs.columns)).alias("partner_name"))
        .dropna()
        .distinct()
        .withColumn("node", _normalize_name("partner_name"))
        .join(connected_components(edges), "node", "left")
        .select("partner_name", F.coalesce("root", "node").alias("root"))
    )
    clusters = names.groupBy("root").agg(
        F.min("partner_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_summary(names, clusters, ["root"]).drop("root")
