"""Publish the report for a single supplier under one HS heading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.defaults import HEADING, WATCHED_KEYWORD
from quayside.jobs.annual_load import opened_workbooks
from quayside.jobs.outcome import LoadResult, log_audit, empty_load_result, write_audit
from quayside.operators.aggregates import sum_with_code_list
from quayside.plans import annual_fact
from quayside.sinks.csv_files import read_csv, write_csv
from quayside.sinks.tables import write_concurrently
from quayside.sources.files import read_files
from quayside.sources.tables import read_lookup


def _flag_unmatched(audit: DataFrame) -> DataFrame:
    status = F.col("status")
    is_unmatched = (status == "ok") & (F.col("watched_rows") == 0)
    return audit.withColumn(
        "status", F.when(is_unmatched, "no_watched_rows").otherwise(status)
    )


def run_watched_report(
    spark: SparkSession,
    workbooks: str,
    lookups: str,
    output: str,
    keyword: str = WATCHED_KEYWORD,
    heading: str = HEADING,
) -> LoadResult:
    """Report on the suppliers whose name contains ``keyword`` and return the yearly summary.

    Writes to ``output``: ``partner_detail.csv``, ``partner_summary.csv`` and ``partner_audit``,
    which lists the workbooks that are unusable or have no matching rows. If no rows match at all,
    nothing is written and those workbooks are logged instead.
    """
    translations = read_lookup(spark, lookups, "name_translations")
    detail_path = f"{output}/partner_detail.csv"
    summary_path = f"{output}/partner_summary.csv"
    with opened_workbooks(read_files(spark, workbooks), heading) as (contents, matched):
        detail = annual_fact.partner_detail(matched, translations, keyword)
        summary = sum_with_code_list(detail, "trade_year", "period_label")
        audit = _flag_unmatched(annual_fact.workbook_audit(contents, matched, keyword))
        if detail.isEmpty():
            log_audit(audit)
            return empty_load_result(summary, workbooks)
        write_concurrently(
            spark,
            [
                lambda: write_audit(audit, f"{output}/partner_audit"),
                lambda: write_csv(detail, detail_path, ["trade_year", "hs_code"]),
                lambda: write_csv(summary, summary_path, ["trade_year"]),
            ],
        )
    return LoadResult(read_csv(spark, summary_path, summary.schema))
