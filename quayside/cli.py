"""Command-line interface with one subcommand per job. Options map to the job's parameters."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside import defaults, storage
from quayside.fact_store import load_fact
from quayside.jobs.annual_load import run_annual_load
from quayside.jobs.annual_report import run_annual_report
from quayside.jobs.current_figures import backfill
from quayside.jobs.dashboard import Goods, run_dashboard
from quayside.jobs.mirror_report import run_mirror_report
from quayside.jobs.monthly_load import run_monthly_load
from quayside.jobs.monthly_update import run_monthly_update
from quayside.jobs.outcome import LoadResult
from quayside.jobs.period_extract import run_period_extract
from quayside.jobs.replay import replay_arrivals
from quayside.jobs.report_files import run_report_files
from quayside.jobs.restatement import run_restatement
from quayside.jobs.upkeep import run_restore, run_upkeep
from quayside.jobs.watched_report import run_watched_report
from quayside.plans.revisions import to_versioned_records
from quayside.queries.index import all_queries
from quayside.queries.inputs import load_validated_records
from quayside.schemas import TABLE_SCHEMAS
from quayside.session import get_session
from quayside.sinks.csv_files import write_csv
from quayside.sinks.tables import overwrite_table
from quayside.sources.tables import read_lookup, table_path
from quayside.store.changes import read_commit_log, summarize_version_changes
from quayside.store.versions import FACT_NAME, FactStore
from quayside.store.vintages import compute_month_vintages
from quayside.streaming.extracts import ingest_extracts, refresh_fact
from quayside.streaming.monitor import follow_arrivals
from quayside.streaming.runner import stream_fact, stream_files, stream_table
from quayside.streaming.totals import (
    follow_annual_totals,
    follow_category_totals,
    follow_scorecard,
)

log = logging.getLogger(__name__)

# Streaming reports, as (job, source table, *lookup tables).
INCREMENTAL_REPORTS = {
    "category-totals": (follow_category_totals, "monthly_trade"),
    "scorecard": (follow_scorecard, "monthly_trade", "product_groups"),
    "annual-totals": (follow_annual_totals, "annual_trade"),
    "arrivals": (follow_arrivals, "extract_rows", "header_aliases"),
}


def _check_path_not_exists(spark: SparkSession, save: str | None) -> None:
    if save is not None and storage.exists(spark, save):
        raise FileExistsError(f"{save} exists already. Choose a new path to save to.")


def _save_or_show(result: DataFrame, path: str | None) -> None:
    if path is None:
        result.show(truncate=False)
    elif path.endswith(".csv"):
        write_csv(result, path)
    else:
        overwrite_table(result, path)


def _ingest(spark: SparkSession, extracts: str, output: str, **options) -> None:
    """Append records from the extracts that arrived since the last run."""
    ingest_extracts(stream_files(spark, extracts, output), output=output, **options)


def _refresh(
    spark: SparkSession, extracts: str, fact_folder: str, output: str, **options
) -> None:
    """Merge extracts that arrived since the last run into a fact table and refresh its reports."""
    files = stream_files(spark, extracts, output)
    refresh_fact(files, load_fact(spark, fact_folder), output=output, **options)


def _list_versions(spark: SparkSession, fact_folder: str, save: str | None) -> None:
    """List the versions of a fact table. With --save, write a change summary per version."""
    store = FactStore(spark, fact_folder)
    read_commit_log(store).show(store.latest().number, truncate=False)
    if save is not None:
        _check_path_not_exists(spark, save)
        _save_or_show(summarize_version_changes(store), save)


def _report_vintages(spark: SparkSession, fact_folder: str, save: str | None) -> None:
    """Report how each month's figures changed across versions of a fact table."""
    _check_path_not_exists(spark, save)
    _save_or_show(compute_month_vintages(FactStore(spark, fact_folder)), save)


def _replay(spark: SparkSession, data_dir: str, output: str) -> None:
    """Replay stored extract records, publishing a fact table snapshot after each arrival year."""
    replay_arrivals(
        load_fact(spark, data_dir), load_validated_records(spark, data_dir), output
    )


def _update_report(
    spark: SparkSession, report: str, data_dir: str, output: str
) -> None:
    """Incrementally update a report with rows added to its source table since the last run."""
    job, table, *lookup_names = INCREMENTAL_REPORTS[report]
    if table == FACT_NAME:
        stream = stream_fact(spark, data_dir, output)
    else:
        stream = stream_table(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])
    job(stream, *(read_lookup(spark, data_dir, name) for name in lookup_names), output)


def _apply_revisions(
    spark: SparkSession, data_dir: str, output: str, batches: int
) -> None:
    """Upsert stored extract records into the table holding the latest version of each figure."""
    records = to_versioned_records(load_validated_records(spark, data_dir))
    backfill(records, f"{output}/current_figures", batches)


def _run_query(spark: SparkSession, name: str, data_dir: str, save: str | None) -> None:
    """Run a named query over a folder of tables."""
    _check_path_not_exists(spark, save)
    _save_or_show(all_queries()[name](spark, data_dir), save)


OPTIONS = {
    "extracts": dict(
        required=True, help="folder of CSV extracts, or a .parquet table of them"
    ),
    "workbooks": dict(
        required=True, help="folder of workbooks, or a .parquet table of them"
    ),
    "fact-folder": dict(
        required=True, help="folder that holds the stored monthly fact"
    ),
    "annual-folder": dict(
        required=True, help="folder that holds the stored annual fact"
    ),
    "lookups": dict(
        required=True, help="folder with catalog, aliases, dictionary and flags"
    ),
    "output": dict(required=True, help="folder to write to"),
    "focus-labels": dict(
        nargs="+", default=defaults.FOCUS_LABELS, help="spellings of the focus supplier"
    ),
    "export-codes": dict(
        nargs="+",
        default=defaults.BATTERY_CODES,
        help="codes whose destinations are reported",
    ),
    "finished-code": dict(
        default=defaults.FINISHED_GOODS_CODE, help="code of the finished product"
    ),
    "heading": dict(default=defaults.HEADING, help="start of the codes to keep"),
    "watched": dict(
        default=defaults.WATCHED_PARTNER, help="watched partner's English name"
    ),
    "keyword": dict(
        default=defaults.WATCHED_KEYWORD, help="part of its name in the workbooks"
    ),
    "direct": dict(
        default=defaults.IMPORTER_NAME, help="importer's name in the extracts"
    ),
    "via": dict(
        nargs="*", default=defaults.THIRD_COUNTRIES, help="third countries in them"
    ),
    "start": dict(metavar="YYYYMM", help="first month (default: 24 months ago)"),
    "end": dict(metavar="YYYYMM", help="last month (default: the previous one)"),
    "directions": dict(
        nargs="+", choices=["I", "E"], default=["I", "E"], help="default: both"
    ),
    "as-of": dict(type=date.fromisoformat, metavar="YYYY-MM-DD", help="default: today"),
    "version": dict(type=int, help="number of the fact's version (default: the last)"),
    "to-version": dict(
        required=True, type=int, help="number of the version to bring back"
    ),
    "restated-on": dict(
        required=True,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="day the catalog changed",
    ),
    "name": dict(
        required=True, choices=sorted(all_queries()), metavar="NAME", help="the query"
    ),
    "data-dir": dict(required=True, help="folder of Parquet tables"),
    "save": dict(
        metavar="PATH",
        help="write the result there as Parquet, or as CSV if named .csv",
    ),
    "report": dict(
        required=True, choices=INCREMENTAL_REPORTS, help="the report to keep current"
    ),
    "batches": dict(type=int, default=3, help="number of steps to take the records in"),
}

COMMANDS = {
    "monthly-load": (run_monthly_load, "extracts lookups output focus-labels"),
    "dashboard": (
        run_dashboard,
        "fact-folder lookups output export-codes finished-code version",
    ),
    "monthly-update": (
        run_monthly_update,
        "extracts lookups output focus-labels export-codes finished-code",
    ),
    "extract": (
        run_period_extract,
        "fact-folder lookups output start end directions as-of",
    ),
    "restate": (run_restatement, "fact-folder lookups focus-labels"),
    "upkeep": (
        run_upkeep,
        "fact-folder extracts lookups output restated-on focus-labels export-codes finished-code",
    ),
    "restore": (
        run_restore,
        "fact-folder lookups to-version export-codes finished-code",
    ),
    "versions": (_list_versions, "fact-folder save"),
    "vintages": (_report_vintages, "fact-folder save"),
    "replay": (_replay, "data-dir output"),
    "annual-load": (run_annual_load, "workbooks lookups output heading keyword"),
    "annual-report": (
        run_annual_report,
        "workbooks lookups output heading watched keyword",
    ),
    "watched-report": (run_watched_report, "workbooks lookups output heading keyword"),
    "mirror-report": (
        run_mirror_report,
        "workbooks extracts lookups output heading keyword direct via",
    ),
    "report-files": (
        run_report_files,
        "annual-folder fact-folder output heading watched keyword direct via",
    ),
    "ingest": (_ingest, "extracts lookups output focus-labels"),
    "refresh": (
        _refresh,
        "extracts fact-folder lookups output focus-labels export-codes finished-code",
    ),
    "follow": (_update_report, "report data-dir output"),
    "revise": (_apply_revisions, "data-dir output batches"),
    "query": (_run_query, "name data-dir save"),
}


def _docstring_summary(function) -> str:
    return function.__doc__.splitlines()[0].replace("`", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Customs trade statistics."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")
    for name, (job, options) in COMMANDS.items():
        command = commands.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        for option in options.split():
            command.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if an option is invalid or nothing was published."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    if "export_codes" in options:
        options["goods"] = Goods(
            options.pop("export_codes"), options.pop("finished_code")
        )
    job, _ = COMMANDS[command]
    try:
        result = job(get_session(master), **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return int(isinstance(result, LoadResult) and not result.published)
