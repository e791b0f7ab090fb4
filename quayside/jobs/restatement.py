"""Restate the monthly fact table after a catalog change, without reprocessing the raw files."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.defaults import FOCUS_LABELS
from quayside.fact_store import load_fact, update_csv_copy
from quayside.operators.joins import join_summary
from quayside.operators.lookups import drop_tracked
from quayside.plans.monthly_fact import (
    LABEL_COLUMNS,
    with_current_labels,
    refresh_labels,
)
from quayside.schemas import MONTHLY_FACT_SCHEMA
from quayside.sinks.tables import append_missing_rows
from quayside.sources.tables import read_lookup
from quayside.storage import checkpointed
from quayside.store.merging import extended, find_new_rows
from quayside.store.versions import (
    RESTATE,
    RESTATED_ROW_SCHEMA,
    FactStore,
    Piece,
    Version,
    repartition_by_fact_order,
)

# These columns determine the labels, so the long label strings can be left out of the shuffle.
NON_LABEL_COLUMNS = [
    name for name in MONTHLY_FACT_SCHEMA.names if name not in LABEL_COLUMNS
]


def restate(
    store: FactStore,
    groups: DataFrame,
    focus_labels: Sequence[str],
    label: str | None = None,
) -> Version:
    """Publish the deduplicated rows of tracked products, with current labels, as the next version.

    Rows whose codes were removed from the catalog are moved unchanged to ``retired_rows`` in the
    store folder. That table is append-only and written first, so an interruption cannot lose or
    duplicate rows. If the fact table was already restated and is still up to date, no version is
    created unless ``label`` is given.

    Refreshes may run concurrently. Only the rows they add are then restated and merged in, so the
    expensive full rewrite is neither discarded nor repeated.
    """

    def restate_rows(stored: DataFrame) -> DataFrame:
        retired = drop_tracked(stored.select(MONTHLY_FACT_SCHEMA.names), groups)
        append_missing_rows(retired, f"{store.folder}/retired_rows")
        tracked = refresh_labels(stored, groups, focus_labels).filter("is_tracked")
        repartitioned = repartition_by_fact_order(
            tracked.select(*NON_LABEL_COLUMNS, "added_in", "is_changed")
        )
        deduplicated = repartitioned.groupBy(NON_LABEL_COLUMNS).agg(
            F.min("added_in").alias("added_in"),
            F.count_if(~F.col("is_changed")).alias("former_copies"),
        )
        return with_current_labels(deduplicated, groups, focus_labels).select(
            RESTATED_ROW_SCHEMA.names
        )

    def rebase(
        pieces: Collection[Piece], previous: Version, latest: Version
    ) -> Collection[Piece]:
        incoming = checkpointed(
            restate_rows(store.rows_added(previous, latest)).drop("former_copies")
        )
        new_rows = find_new_rows(store, Version(pieces=tuple(pieces)), incoming)
        rows_to_add = join_summary(
            incoming, new_rows, MONTHLY_FACT_SCHEMA.names, "semi"
        )
        return extended(store, pieces, checkpointed(rows_to_add))

    base = store.latest()
    stored = store.rows_of(base.pieces)
    stale_rows = refresh_labels(stored, groups, focus_labels).filter(
        "is_changed OR NOT is_tracked"
    )
    if base.is_restated and not label and stale_rows.isEmpty():
        return base
    pieces = store.write_segment(restate_rows(stored), base.number)
    return store.commit_in_turn(base, RESTATE, pieces, rebase, label)


def run_restatement(
    spark: SparkSession,
    fact_folder: str,
    lookups: str,
    focus_labels: Sequence[str] = FOCUS_LABELS,
) -> DataFrame:
    """Apply the current product labels and focus flag to the fact table in ``fact_folder``.

    An unversioned table is first committed unchanged as version 1. Also updates the CSV copy, and
    returns the restated table.
    """
    store = FactStore(spark, fact_folder)
    groups = read_lookup(spark, lookups, "product_groups")
    if not store.latest().number:
        store.load(load_fact(spark, fact_folder))
    version = restate(store, groups, focus_labels)
    update_csv_copy(store)
    return store.read(version)
