"""Transform monthly extracts into typed fact rows, tagging each rejected record with a reason.

Every step is a projection or a catalog lookup join, so records are cleaned without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.defaults import FOCUS_LABELS, UNKNOWN
from quayside.functions import codes, periods
from quayside.functions.directions import direction_from_cell, direction_from_file_name
from quayside.functions.measures import monthly_amount
from quayside.operators.headers import (
    has_field,
    is_ambiguous,
    with_field_values,
    with_layout,
)
from quayside.operators.lookups import with_product_labels
from quayside.schemas import MONTHLY_FACT_SCHEMA
from quayside.sources.extracts import explode_records, record_blocks

LINEAGE_COLUMNS = ("source_file", "row_idx")

# Fact table columns derived from the product code and country.
LABEL_COLUMNS = ("tw_name", "en_name", "category", "is_focus")


def harmonize_rows(extract_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add a column for each standard field to records already parsed into ``cells``."""
    records = extract_rows.withColumns(
        {"headers": F.col("cells.header_text"), "values": F.col("cells.cell_text")}
    )
    return with_field_values(with_layout(records, aliases))


def harmonize_files(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse raw extracts into records with a column for each standard field.

    A file with no records still yields one row, with a null ``row_idx``, so it can be audited.
    """
    return with_field_values(
        explode_records(with_layout(record_blocks(files), aliases))
    )


def _period_source() -> Column:
    return (
        F.when(has_field("date_raw"), "date_raw")
        .when(has_field("ym"), "ym")
        .when(has_field("year") & has_field("month"), "year_month")
    )


def with_period(records: DataFrame) -> DataFrame:
    """Add ``trade_date`` and ``period_source``. The source depends on file headers, not values."""
    source = F.col("period_source")
    period = (
        F.when(source == "date_raw", periods.period_from_date("date_raw"))
        .when(source == "ym", periods.period_from_year_month("ym"))
        .when(source == "year_month", periods.period_from_cells("year", "month"))
    )
    year, month = periods.parse_period("period")
    return (
        records.withColumn("period_source", _period_source())
        .withColumn("period", period)
        .withColumns({"year": year, "month": month})
        .withColumn("year", periods.gregorian_year(F.col("year"), F.col("period")))
        .withColumn("trade_date", periods.month_start(F.col("year"), F.col("month")))
    )


def with_direction(records: DataFrame) -> DataFrame:
    """Add ``direction`` and ``decided_by``, using the file name only if the column is absent."""
    has_direction_column = has_field("direction_raw")
    column_direction = F.when(
        has_direction_column, direction_from_cell("direction_raw")
    )
    return records.withColumns(
        {
            "direction": column_direction.otherwise(
                direction_from_file_name("source_file")
            ),
            "decided_by": F.when(has_direction_column, "column").otherwise("file_name"),
        }
    )


def with_product(records: DataFrame, groups: DataFrame) -> DataFrame:
    """Derive ``code_raw``, ``tariff_code`` and ``hs6`` from the raw code and add catalog labels."""
    normalized = (
        records.withColumnRenamed("hs6", "code_raw")
        .withColumn("tariff_code", codes.normalize_tariff_code("code_raw"))
        .withColumn("hs6", codes.hs_subheading("tariff_code"))
    )
    return with_product_labels(normalized, groups)


def is_focus(labels: Sequence[str] = FOCUS_LABELS) -> Column:
    """Return whether ``country`` exactly matches one of the focus supplier's labels; never null."""
    return F.coalesce(F.col("country").isin(*labels), F.lit(False))


def _file_error() -> Column:
    """Return the file-level rejection reason, or null if the layout is valid."""
    return (
        F.when(F.col("layout").isNull(), "unreadable")
        .when(F.col("period_source").isNull(), "no_period_columns")
        .when(~has_field("hs6"), "no_code_column")
        .when(is_ambiguous(), "ambiguous_header")
    )


def validate_records(
    records: DataFrame, groups: DataFrame, focus_labels: Sequence[str] = FOCUS_LABELS
) -> DataFrame:
    """Add the fact columns and a rejection ``reason`` (null if accepted) to harmonized records."""
    typed = with_direction(with_period(records)).withColumns(
        {
            "file_error": _file_error(),
            "has_value": has_field("value_kusd"),
            "trade_year": F.year("trade_date"),
            "trade_month": F.month("trade_date"),
            "country": F.when(has_field("country"), F.col("country")).otherwise(
                UNKNOWN
            ),
            "is_focus": is_focus(focus_labels),
            "value_kusd": monthly_amount("value_kusd"),
            "net_weight_mt": F.when(
                has_field("net_weight_mt"), monthly_amount("net_weight_mt")
            ),
        }
    )
    record_error = F.when(~F.col("is_tracked"), "untracked_code").when(
        F.col("trade_date").isNull(), "bad_date"
    )
    return with_product(typed, groups).withColumn(
        "reason", F.coalesce("file_error", record_error)
    )


def validate_files(
    files: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    focus_labels: Sequence[str] = FOCUS_LABELS,
) -> DataFrame:
    """Validate raw extracts and select columns for :func:`conform_records` and :func:`audit_files`."""
    validated = validate_records(harmonize_files(files, aliases), groups, focus_labels)
    return validated.select(
        *LINEAGE_COLUMNS,
        *MONTHLY_FACT_SCHEMA.names,
        "file_error",
        "has_value",
        "reason"
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def conform_records(validated: DataFrame) -> DataFrame:
    """Project accepted records onto the fact schema plus the lineage columns."""
    return filter_accepted(validated).select(
        *LINEAGE_COLUMNS, *MONTHLY_FACT_SCHEMA.names
    )


def build_fact_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted records as deduplicated fact rows.

    Identical rows from overlapping downloads count once. A revised record is not an exact duplicate,
    so it is kept alongside the original; :mod:`quayside.plans.revisions` detects and resolves these.
    """
    return filter_accepted(validated).select(MONTHLY_FACT_SCHEMA.names).distinct()


def with_current_labels(
    records: DataFrame, groups: DataFrame, focus_labels: Sequence[str]
) -> DataFrame:
    """Add the current ``LABEL_COLUMNS`` and ``is_tracked`` to unlabelled records."""
    return with_product_labels(records, groups).withColumn(
        "is_focus", is_focus(focus_labels)
    )


def refresh_labels(
    fact: DataFrame, groups: DataFrame, focus_labels: Sequence[str] = FOCUS_LABELS
) -> DataFrame:
    """Recompute the labels of stored fact rows and add ``is_tracked`` and ``is_changed`` flags."""
    labels = F.struct(*LABEL_COLUMNS)
    return (
        with_current_labels(
            fact.withColumn("former", labels).drop(*LABEL_COLUMNS), groups, focus_labels
        )
        .withColumn("is_changed", labels != F.col("former"))
        .drop("former")
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return rejected records with their original cells so they can be corrected."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select(
        *LINEAGE_COLUMNS, "reason", "code_raw", "arrived_at", "cells"
    )


def audit_files(validated: DataFrame) -> DataFrame:
    """Return the load status, severity and record counts for each extract file."""
    counts = validated.groupBy("source_file", "file_error", "has_value").agg(
        F.count("row_idx").alias("record_count"),
        F.count_if(F.col("reason") == "bad_date").alias("bad_date_rows"),
        F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
    )
    matched_count = F.col("bad_date_rows") + F.col("loaded_rows")
    warning = F.when(matched_count == 0, "no_tracked_code").when(
        ~F.col("has_value"), "no_value_column"
    )
    severity = F.when(F.col("file_error").isNotNull(), "error").when(
        warning.isNotNull(), "warning"
    )
    return counts.select(
        "source_file",
        F.coalesce("file_error", warning, F.lit("ok")).alias("status"),
        severity.otherwise("ok").alias("severity"),
        "record_count",
        matched_count.alias("matched_rows"),
        "bad_date_rows",
        "loaded_rows",
    )
