"""Maintain a stored fact table: merge new extracts and refresh downstream outputs."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.defaults import FOCUS_LABELS
from quayside.fact_store import has_csv_copy, load_fact, update_csv_copy
from quayside.jobs.dashboard import (
    BUILD_INPUTS_MARKER,
    REPORT_KEYS,
    DISPLAY_LOOKUPS,
    Goods,
    publish_dashboard,
)
from quayside.jobs.outcome import write_audit
from quayside.jobs.restatement import restate
from quayside.operators.aggregates import sum_by
from quayside.plans import monthly_fact
from quayside.sinks.tables import overwrite_table
from quayside.sources.files import read_files
from quayside.sources.tables import read_lookup
from quayside.store.changes import summarize_version_changes
from quayside.store.merging import merge_rows
from quayside.store.versions import FactStore, Version, deduplicate_fact

log = logging.getLogger(__name__)


def validate_extracts(
    files: DataFrame, lookups: str, focus_labels: Sequence[str]
) -> DataFrame:
    """Parse raw extracts and validate their records against the lookup tables in ``lookups``."""
    aliases = read_lookup(files.sparkSession, lookups, "header_aliases")
    groups = read_lookup(files.sparkSession, lookups, "product_groups")
    return monthly_fact.validate_files(files, aliases, groups, focus_labels)


def merge_records(
    store: FactStore, validated: DataFrame, audit_path: str, label: str | None = None
) -> Version:
    """Audit the source files of ``validated``, then merge accepted records into the fact table."""
    with storage.staged(validated) as records:
        write_audit(monthly_fact.audit_files(records), audit_path)
        return merge_rows(store, monthly_fact.filter_accepted(records), label)


def _table_checksum(table: DataFrame) -> str:
    """Return an order-independent checksum of the rows in ``table``."""
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    return str(table.agg(F.sum(row_hash.cast("decimal(38,0)"))).first()[0])


def publish_latest(store: FactStore, lookups: str, goods: Goods = Goods()) -> None:
    """Update the store's dashboard, and its CSV copy if it has one, to the latest version.

    The dashboard is built from stored per-segment aggregates, so only new rows are read. The build
    is skipped if the version, ``goods`` and lookup tables are unchanged since the last build.
    """
    if has_csv_copy(store):
        update_csv_copy(store)
    version = store.latest()
    output = f"{store.folder}/dashboard"
    checksums = [
        _table_checksum(read_lookup(store.spark, lookups, name))
        for name in DISPLAY_LOOKUPS
    ]
    marker_path = f"{output}/{BUILD_INPUTS_MARKER}"
    build_inputs = f"{version.name} {goods} {checksums}"
    if storage.read_text_file(store.spark, marker_path) == build_inputs:
        log.info("The dashboard already shows version %d.", version.number)
        return
    aggregates = store.derived(
        "sums", version.pieces, lambda df: sum_by(df, "segment", *REPORT_KEYS)
    )
    publish_dashboard(aggregates, lookups, output, goods)
    storage.write_text_file(store.spark, marker_path, build_inputs)


def run_restore(
    spark: SparkSession,
    fact_folder: str,
    lookups: str,
    to_version: int,
    goods: Goods = Goods(),
) -> DataFrame:
    """Roll back a bad load, refresh or restatement by restoring an earlier version as the latest.

    Updates the dashboard and the CSV copy, and returns the fact table. A refresh skips files it has
    already processed, so a corrected download needs a new name. ``retired_rows`` is not rolled back.
    """
    store = FactStore(spark, fact_folder)
    version = store.restore(to_version)
    publish_latest(store, lookups, goods)
    return store.read(version)


def run_upkeep(
    spark: SparkSession,
    fact_folder: str,
    extracts: str,
    lookups: str,
    output: str,
    restated_on: date,
    focus_labels: Sequence[str] = FOCUS_LABELS,
    goods: Goods = Goods(),
) -> DataFrame:
    """Migrate historical data through a catalog change, committing each step as a version.

    Creates four versions in ``output``: it loads the deduplicated fact table from ``fact_folder``,
    merges the ``extracts`` that arrived before ``restated_on`` (UTC), restates the result, and
    merges the remaining extracts. A rerun resumes after the last committed step. Writes the
    dashboard and ``version_changes``, and returns the latter.
    """
    store = FactStore(spark, output)
    files = read_files(spark, extracts)
    groups = read_lookup(spark, lookups, "product_groups")
    is_before_cutoff = F.col("arrived_at") < F.lit(
        datetime.combine(restated_on, time(), UTC)
    )

    def load_history(label: str) -> Version:
        return store.load(deduplicate_fact(load_fact(spark, fact_folder)), label)

    def merge_extracts(batch_files: DataFrame, label: str) -> Version:
        validated = validate_extracts(batch_files, lookups, focus_labels)
        return merge_records(
            store, validated, f"{output}/upkeep_audit/step={label}", label
        )

    steps = {
        "history": load_history,
        "early_extracts": partial(merge_extracts, files.filter(is_before_cutoff)),
        "restatement": partial(restate, store, groups, focus_labels),
        "late_extracts": partial(
            merge_extracts, files.filter(~is_before_cutoff.eqNullSafe(True))
        ),
    }
    committed_labels = {version.label for version in store.history()}
    for label, step in steps.items():
        if label not in committed_labels:
            log.info("Published version %d: %s.", step(label).number, label)
    publish_latest(store, lookups, goods)
    return overwrite_table(
        summarize_version_changes(store), f"{output}/version_changes"
    )
