"""Detect and resolve records revised by a later download.

The monthly fact table keeps both original and revised records. These plans identify revisions and
select the latest version for each business key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.defaults import UNKNOWN
from quayside.functions.measures import difference
from quayside.plans.monthly_fact import filter_accepted

BUSINESS_KEYS = ("trade_date", "direction", "tariff_code", "country")
VERSION_ORDER_COLUMNS = ("arrived_at", "source_file", "row_idx")
PAYLOAD_COLUMNS = ("hs6", "value_kusd", "net_weight_mt")


def to_versioned_records(validated: DataFrame) -> DataFrame:
    """Project accepted records onto their business key, version ordering and payload columns."""
    return (
        filter_accepted(validated)
        .fillna({"country": UNKNOWN})
        .select(*BUSINESS_KEYS, *VERSION_ORDER_COLUMNS, *PAYLOAD_COLUMNS)
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest record for each business key. This operation is idempotent."""
    latest = F.max(F.struct(*VERSION_ORDER_COLUMNS, *PAYLOAD_COLUMNS)).alias("latest")
    return (
        records.groupBy(*BUSINESS_KEYS).agg(latest).select(*BUSINESS_KEYS, "latest.*")
    )


def revision_report(records: DataFrame) -> DataFrame:
    """Report business keys whose value differs across files, using the last record per file."""
    version = F.struct("arrived_at", "source_file", "value_kusd")
    versions = records.groupBy(*BUSINESS_KEYS, "source_file").agg(
        F.max_by(version, "row_idx").alias("version")
    )
    return (
        versions.groupBy(*BUSINESS_KEYS)
        .agg(
            F.count("*").alias("file_count"),
            F.count_distinct("version.value_kusd").alias("value_count"),
            F.min("version").alias("first"),
            F.max("version").alias("latest"),
        )
        .filter(F.col("value_count") > 1)
        .select(
            *BUSINESS_KEYS,
            "file_count",
            "value_count",
            F.col("first.value_kusd").alias("first_kusd"),
            F.col("latest.value_kusd").alias("latest_kusd"),
            difference("latest.value_kusd", "first.value_kusd").alias("change_kusd"),
            F.col("latest.source_file").alias("latest_file"),
        )
    )
