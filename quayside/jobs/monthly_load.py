"""Rebuild the monthly fact table from all raw extracts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.defaults import FOCUS_LABELS
from quayside.fact_store import update_csv_copy, write_fact_table
from quayside.jobs.outcome import LoadResult, empty_load_result, write_audit
from quayside.plans import monthly_fact
from quayside.plans.coverage import fact_profile
from quayside.sinks.tables import overwrite_table, write_concurrently
from quayside.sources.files import read_files
from quayside.sources.tables import read_lookup
from quayside.storage import staged
from quayside.store.versions import FactStore

log = logging.getLogger(__name__)


def _report_fact_profile(fact: DataFrame, path: str) -> None:
    profile = overwrite_table(fact_profile(fact), path).first()
    log.info(
        "Loaded %(row_count)d rows from %(first_date)s to %(last_date)s, "
        "with %(code_count)d codes and %(partner_count)d partners.",
        profile.asDict(),
    )


def run_monthly_load(
    spark: SparkSession,
    extracts: str,
    lookups: str,
    output: str,
    focus_labels: Sequence[str] = FOCUS_LABELS,
) -> LoadResult:
    """Load the files at ``extracts`` into a cleaned, enriched and deduplicated fact table.

    Writes to ``output``: a new version of ``monthly_trade``, its copy ``monthly_trade.csv``,
    ``fact_profile``, and ``extract_audit``, which lists skipped files and the reasons. If there are
    no valid rows, these are all left unchanged and the audit is written to ``failed_load_audit``.
    """
    validated = monthly_fact.validate_files(
        read_files(spark, extracts),
        read_lookup(spark, lookups, "header_aliases"),
        read_lookup(spark, lookups, "product_groups"),
        focus_labels,
    )
    with staged(validated) as records:
        audit = monthly_fact.audit_files(records)
        fact_rows = monthly_fact.build_fact_rows(records)
        if monthly_fact.filter_accepted(records).isEmpty():
            write_audit(audit, f"{output}/failed_load_audit")
            return empty_load_result(fact_rows, extracts)
        fact, _ = write_concurrently(
            spark,
            [
                lambda: write_fact_table(fact_rows, output),
                lambda: write_audit(audit, f"{output}/extract_audit"),
            ],
        )
    write_concurrently(
        spark,
        [
            lambda: update_csv_copy(FactStore(spark, output)),
            lambda: _report_fact_profile(fact, f"{output}/fact_profile"),
        ],
    )
    return LoadResult(fact)
