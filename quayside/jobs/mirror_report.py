"""Publish a mirror comparison of importer- and exporter-reported trade from the raw files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.defaults import HEADING, IMPORTER_NAME, THIRD_COUNTRIES, WATCHED_KEYWORD
from quayside.jobs.annual_load import opened_workbooks
from quayside.jobs.outcome import LoadResult, empty_load_result, write_audit
from quayside.plans import annual_fact, mirror, monthly_fact
from quayside.sinks.csv_files import write_csv
from quayside.sinks.tables import write_concurrently
from quayside.sources.files import read_files
from quayside.sources.tables import read_lookup
from quayside.storage import checkpointed, staged


def run_mirror_report(
    spark: SparkSession,
    workbooks: str,
    extracts: str,
    lookups: str,
    output: str,
    heading: str = HEADING,
    keyword: str = WATCHED_KEYWORD,
    direct: str = IMPORTER_NAME,
    via: Sequence[str] = THIRD_COUNTRIES,
) -> LoadResult:
    """Compare imports from one supplier with its reported direct and third-country exports.

    ``direct`` is the importer and ``via`` the third countries, as named in the exporter's data.
    Writes to ``output``: ``mirror_comparison.csv``, with one row per full year, plus
    ``workbook_audit`` and ``extract_audit``, which list skipped files. Returns one row per year and
    flow. If no workbook is readable, any existing comparison is left unchanged.
    """
    countries = list(dict.fromkeys([direct, *via]))
    validated = monthly_fact.validate_files(
        read_files(spark, extracts),
        read_lookup(spark, lookups, "header_aliases"),
        read_lookup(spark, lookups, "product_groups"),
    )
    with (
        opened_workbooks(read_files(spark, workbooks), heading) as (contents, matched),
        staged(validated) as records,
    ):
        imports = annual_fact.to_untranslated_fact(matched)
        exports = monthly_fact.build_fact_rows(records)
        yearly = mirror.yearly_flows(imports, exports, countries, keyword, heading)
        workbook_audit = annual_fact.workbook_audit(contents, matched, keyword)
        flows, *_ = write_concurrently(
            spark,
            [
                lambda: checkpointed(yearly),
                lambda: write_audit(workbook_audit, f"{output}/workbook_audit"),
                lambda: write_audit(
                    monthly_fact.audit_files(records), f"{output}/extract_audit"
                ),
            ],
        )
        if contents.filter("is_readable").isEmpty():
            return empty_load_result(flows, workbooks)
    comparison = mirror.pivot_flows(flows, countries).orderBy("trade_year")
    write_csv(comparison, f"{output}/mirror_comparison.csv")
    return LoadResult(flows)
