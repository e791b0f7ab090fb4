"""Rebuild the annual fact table for one HS heading from all workbooks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.defaults import HEADING, WATCHED_KEYWORD
from quayside.jobs.outcome import LoadResult, empty_load_result, write_audit
from quayside.plans import annual_fact
from quayside.sinks.csv_files import write_csv
from quayside.sinks.tables import overwrite_table, write_concurrently
from quayside.sources.files import read_files
from quayside.sources.tables import read_lookup, table_path
from quayside.sources.workbooks import read_workbook_contents
from quayside.storage import staged


@contextmanager
def opened_workbooks(
    files: DataFrame, heading: str = HEADING
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield workbook contents and the rows matching ``heading``, staged to avoid recomputation."""
    with (
        staged(read_workbook_contents(files)) as contents,
        staged(annual_fact.select_heading_rows(contents, heading)) as heading_rows,
    ):
        yield contents, heading_rows


def run_annual_load(
    spark: SparkSession,
    workbooks: str,
    lookups: str,
    output: str,
    heading: str = HEADING,
    keyword: str = WATCHED_KEYWORD,
) -> LoadResult:
    """Load ``workbooks`` into a fact table of all suppliers for ``heading``, with translated names.

    Writes to ``output``: ``annual_trade.parquet``, its copy ``annual_trade.csv``, and
    ``workbook_audit``, which records each workbook's matching row count or skip reason. If no row
    contains any trade, these are left unchanged and the audit is written to ``failed_load_audit``.
    """
    translations = read_lookup(spark, lookups, "name_translations")
    with opened_workbooks(read_files(spark, workbooks), heading) as (
        contents,
        heading_rows,
    ):
        rows = annual_fact.build_fact_rows(heading_rows, translations)
        audit = annual_fact.workbook_audit(contents, heading_rows, keyword)
        if rows.isEmpty():
            write_audit(audit, f"{output}/failed_load_audit")
            return empty_load_result(rows, workbooks)
        fact, _ = write_concurrently(
            spark,
            [
                lambda: overwrite_table(
                    rows, table_path(output, "annual_trade"), ["trade_year"]
                ),
                lambda: write_audit(audit, f"{output}/workbook_audit"),
            ],
        )
    write_csv(fact, f"{output}/annual_trade.csv")
    return LoadResult(fact)
