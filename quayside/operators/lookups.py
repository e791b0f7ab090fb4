"""Manually maintained lookup tables: product catalog, name dictionary and partner flags.

Each is deduplicated by key before joining, so duplicate entries never cause double counting. The
joins have no broadcast hints: Spark broadcasts tables whose measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, splitting skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import MONTHLY_OTHERS, UNKNOWN
from quayside.functions.display import partner_label
from quayside.functions.text import strip
from quayside.operators.joins import join_summary
from quayside.operators.ordering import with_group_row_numbers

PRODUCT_ATTRIBUTES = ("category", "tw_name", "en_name", "tw_10digit", "note")


def _explode_products(product_groups: DataFrame) -> DataFrame:
    return (
        product_groups.select(
            "category_ord", "category", F.posexplode("products").alias("at", "product")
        )
        .select(F.struct("category_ord", "at").alias("place"), "category", "product.*")
        .filter(F.col("hs6").isNotNull())
    )


def _products(product_groups: DataFrame) -> DataFrame:
    """Deduplicate by code, keeping the first entry's position and the last entry's attributes."""
    return (
        _explode_products(product_groups)
        .groupBy("hs6")
        .agg(
            F.min("place").alias("place"),
            F.max_by(F.struct(*PRODUCT_ATTRIBUTES), "place").alias("last"),
        )
        .select("hs6", "place", "last.*")
    )


def product_catalog(product_groups: DataFrame) -> DataFrame:
    """Return one row per tracked code, with a zero-based ``ord`` in declaration order."""
    catalog = with_group_row_numbers(
        _products(product_groups), [], {"position": [F.col("place")]}
    )
    return catalog.select(
        (F.col("position") - 1).alias("ord"), "hs6", *PRODUCT_ATTRIBUTES
    )


def keep_tracked(df: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Keep rows whose ``hs6`` is in the catalog."""
    return df.join(
        _explode_products(product_groups).select("hs6"), "hs6", "left_semi"
    ).select(df.columns)


def drop_tracked(df: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Drop rows whose ``hs6`` is in the catalog."""
    return df.join(
        _explode_products(product_groups).select("hs6"), "hs6", "left_anti"
    ).select(df.columns)


def with_product_labels(df: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Add ``is_tracked``, ``category`` and both names, which default to the code if untracked."""
    labels = _products(product_groups).select(
        "hs6", F.struct(*PRODUCT_ATTRIBUTES[:3]).alias("listed")
    )
    return join_summary(df, labels, ["hs6"], "left").select(
        *df.columns,
        F.col("listed").isNotNull().alias("is_tracked"),
        F.nvl2("listed", "listed.category", F.lit(UNKNOWN)).alias("category"),
        F.nvl2("listed", "listed.tw_name", "hs6").alias("tw_name"),
        F.nvl2("listed", "listed.en_name", "hs6").alias("en_name"),
    )


def dictionary(translations: DataFrame) -> DataFrame:
    """Return the latest translation for each name kind and trimmed source name."""
    return translations.groupBy(
        "name_kind", strip("source_name").alias("source_name")
    ).agg(F.max_by("target_name", "entry_id").alias("target_name"))


def translate(df: DataFrame, translations: DataFrame, kind: str) -> DataFrame:
    """Trim and translate column ``kind`` (``country`` or ``description``), keeping unmatched values."""
    entries = dictionary(translations).filter(F.col("name_kind") == kind)
    return (
        df.withColumn(kind, strip(kind))
        .join(
            entries.select(F.col("source_name").alias(kind), "target_name"),
            kind,
            "left",
        )
        .withColumn(kind, F.coalesce("target_name", kind))
        .select(df.columns)
    )


def with_partner_labels(
    df: DataFrame,
    flags: DataFrame,
    others_label: str = MONTHLY_OTHERS,
    column: str = "country",
) -> DataFrame:
    """Add ``<column>_display``, the partner name in ``column`` prefixed with its flag."""
    label = partner_label(column, "flag_text", others_label).alias(f"{column}_display")
    joined = df.join(flags.withColumnRenamed("country", column), column, "left")
    return joined.select(*df.columns, label)
