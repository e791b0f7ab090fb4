"""Result type and audit logging helpers for load jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.sinks.tables import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's main table. If not ``published``, it is empty and existing outputs are unchanged."""

    table: DataFrame
    published: bool = True


def empty_load_result(template: DataFrame, source_path: str) -> LoadResult:
    log.error(
        "No usable rows in %s. Earlier outputs are left as they were.", source_path
    )
    return LoadResult(
        template.sparkSession.createDataFrame([], template.schema), published=False
    )


def write_audit(audit: DataFrame, path: str) -> DataFrame:
    """Write the per-file audit table and log how many files have a ``status`` other than ``ok``."""
    observation = Observation()
    metrics = (
        F.count("*").alias("files"),
        F.count_if(F.col("status") != "ok").alias("flagged"),
    )
    written = overwrite_table(audit.observe(observation, *metrics), path)
    file_count = observation.get["files"]
    flagged_count = observation.get["flagged"]
    level = logging.WARNING if flagged_count else logging.INFO
    log.log(
        level,
        "%d of %d files were skipped or loaded with a warning: %s",
        flagged_count,
        file_count,
        path,
    )
    return written


def log_audit(audit: DataFrame) -> None:
    """Log a warning for each flagged file. Intended for runs that write no output."""
    flagged = audit.filter(F.col("status") != "ok").select("source_file", "status")
    for row in flagged.toLocalIterator():
        log.warning("%s: %s", *row)
