"""Rebuild historical versions of a fact table from the arrival times of its records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.periods import to_utc_date
from quayside.plans.monthly_fact import filter_accepted
from quayside.schemas import MONTHLY_FACT_SCHEMA
from quayside.sinks.tables import overwrite_table
from quayside.store.merging import merge_rows
from quayside.store.versions import FactStore, deduplicate_fact
from quayside.store.vintages import compute_month_vintages

log = logging.getLogger(__name__)


def replay_arrivals(history: DataFrame, validated: DataFrame, output: str) -> DataFrame:
    """Publish one fact table version per arrival year, then write and return the month vintages.

    If ``output`` has no versions yet, it is initialized with the deduplicated ``history``. Accepted
    records in ``validated`` are then merged in order of arrival year (UTC). A year that already has
    a version only gets another if rows are still missing, so the job can be rerun after an
    interruption or with additional records.
    """
    store = FactStore(history.sparkSession, output)
    if not store.latest().number:
        store.load(deduplicate_fact(history), "history")
    committed_labels = {version.label for version in store.history()}

    arrival_year = F.year(to_utc_date("arrived_at")).alias("arrived_in")
    rows = filter_accepted(validated).select(*MONTHLY_FACT_SCHEMA.names, arrival_year)
    with storage.staged(rows.sortWithinPartitions("arrived_in")) as rows:
        for (year,) in (
            rows.select("arrived_in").distinct().orderBy("arrived_in").collect()
        ):
            label, batch = f"arrivals of {year}", rows.filter(
                F.col("arrived_in").eqNullSafe(year)
            )
            version = merge_rows(
                store, batch, None if label in committed_labels else label
            )
            log.info("Version %d has the %s.", version.number, label)
    return overwrite_table(compute_month_vintages(store), f"{output}/month_vintages")
