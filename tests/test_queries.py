"""Check every query that has an exact result against a reference implementation.

Queries over stored rows are compared with their SQL statement. For queries over raw files, the
files are first parsed by brute force, and the SQL for the downstream steps runs on those rows.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from quayside.queries import sql
from quayside.queries.index import all_queries
from quayside.storage import checkpointed
from tests.support import raw_files
from tests.support.compare import assert_same_rows, connect
from tests.support.rows import make_arrow_table, read_rows

QUERIES = all_queries()


@cache
def from_files(folder: str):
    """Build a database whose row and fact tables are derived from the raw files in ``folder``."""
    database = connect(folder)
    extract_rows = raw_files.parse_extract_rows(read_rows(folder, "extract_files"))
    sheet_rows = raw_files.parse_sheet_rows(read_rows(folder, "workbook_files"))
    database.register("extract_rows", make_arrow_table("extract_rows", extract_rows))
    database.register("sheet_rows", make_arrow_table("sheet_rows", sheet_rows))
    database.execute(f"""
        CREATE TABLE history AS FROM monthly_trade;
        CREATE TABLE accepted AS {sql.load_sql("conform_schema")};
        CREATE TABLE translated AS {sql.load_sql("translated_sheet_rows")};
        CREATE OR REPLACE VIEW monthly_trade AS
            SELECT DISTINCT * EXCLUDE (source_file, row_idx) FROM accepted;
        CREATE OR REPLACE VIEW annual_trade AS
            SELECT * EXCLUDE (source_file, row_idx) FROM translated;
        """)
    return database


def derived(statement: str):
    return lambda folder: from_files(folder).sql(statement).fetchall()


def read_files_with_suffix(folder: str, table: str, suffix: str) -> dict[str, bytes]:
    files = read_rows(folder, table)
    return {
        f["file_name"]: f["file_bytes"]
        for f in files
        if f["file_name"].endswith(suffix)
    }


def expected_lines(folder):
    for name, content in read_files_with_suffix(
        folder, "extract_files", ".csv"
    ).items():
        encoding, lines = raw_files.decode_lines(content)
        yield from (
            (name, line_no, encoding, line) for line_no, line in enumerate(lines)
        )


def expected_cells(folder):
    for row in raw_files.parse_extract_rows(read_rows(folder, "extract_files")):
        for col_idx, cell in enumerate(row["cells"]):
            header = cell["header_text"].strip()
            yield row["source_file"], row["row_idx"], col_idx, header, cell["cell_text"]


def expected_extract_audit(folder):
    aliases = dict(derived("FROM header_aliases")(folder))
    loaded_counts = dict(
        derived("SELECT source_file, count(*) FROM accepted GROUP BY 1")(folder)
    )
    tracked_sql = f"FROM ({sql.load_sql('enrich_products')}) WHERE is_tracked"
    matched_counts = dict(
        derived(f"SELECT source_file, count(*) {tracked_sql} GROUP BY 1")(folder)
    )
    for name, content in read_files_with_suffix(
        folder, "extract_files", ".csv"
    ).items():
        headers, *records = raw_files.split_records(content) or [[]]
        fields = [aliases.get(header.strip(), "description") for header in headers]
        used_fields = [field for field in fields if not field.startswith("description")]
        has_period = {"date_raw", "ym"} & set(used_fields) or {"year", "month"} <= set(
            used_fields
        )
        checks = [
            (not headers, "unreadable", "error"),
            (not has_period, "no_period_columns", "error"),
            ("hs6" not in used_fields, "no_code_column", "error"),
            (len(set(used_fields)) < len(used_fields), "ambiguous_header", "error"),
            (name not in matched_counts, "no_tracked_code", "warning"),
            ("value_kusd" not in used_fields, "no_value_column", "warning"),
            (True, "ok", "ok"),
        ]
        _, status, severity = next(check for check in checks if check[0])
        matched, loaded = (
            (0, 0)
            if severity == "error"
            else (matched_counts.get(name, 0), loaded_counts.get(name, 0))
        )
        yield name, status, severity, len(records), matched, matched - loaded, loaded


def expected_workbook_audit(folder):
    periods = {
        name: period
        for name, *period in derived(sql.load_sql("workbook_periods"))(folder)
    }
    audit_rows = []
    for name, content in read_files_with_suffix(
        folder, "workbook_files", ".xlsx"
    ).items():
        year, _, months = periods[name]
        sheet, country, countries = (
            raw_files.read_sheet(content) if year else {},
            "",
            [],
        )
        for _, row in sorted((sheet or {}).items()):
            country = row.get("country_raw", country)
            countries += [country] * row.get("hs_code", "").startswith("8507")
        status = (
            "unreadable" if sheet is None else "ok" if countries else "no_heading_rows"
        )
        counts = (
            len(sheet or {}),
            len(countries),
            sum("Тайвань" in name for name in countries),
        )
        audit_rows.append((name, year, months, status if year else "no_year", *counts))
    loaded_periods = {row[1:3] for row in audit_rows if row[3] == "ok"}
    return [
        (*row, row[3] == "ok" and sum(y == row[1] for y, _ in loaded_periods) > 1)
        for row in audit_rows
    ]


def expected_grid(folder):
    ranks = {
        (c, y): metrics
        for _, y, c, *metrics in derived(sql.load_sql("rank_in_period"))(folder)
    }
    partial_by_year = {
        row[1]: row[4] for row in derived(sql.load_sql("partial_years"))(folder)
    }
    for country in {country for country, _ in ranks}:
        for year in partial_by_year:
            yield country, year, *ranks.get(
                (country, year), (0, 0, None, None)
            ), partial_by_year[year]


def expected_union(folder):
    stored_rows = connect(folder).sql(sql.load_sql("conform_schema")).fetchall()
    return stored_rows + derived("FROM accepted")(folder)


def expected_mirror(folder):
    for year, *measures in derived(sql.load_sql("mirror_comparison"))(folder):
        for flow_idx, flow in enumerate(["importer", "烏克蘭", "波蘭", "捷克"]):
            yield year, flow, flow_idx, *measures[2 * flow_idx : 2 * flow_idx + 2]


REFERENCE_IMPLEMENTATIONS = {
    "mirror_report": expected_mirror,
    "ingest_mixed_encoding": expected_lines,
    "ingest_preamble_csv": expected_cells,
    "ingest_audit": expected_extract_audit,
    "union_extracts": expected_union,
    "build_monthly_fact": derived("FROM monthly_trade"),
    "monthly_update": derived(sql.load_sql("product_scorecard")),
    "incremental_ingest": derived("FROM accepted"),
    "incremental_refresh": derived(
        "SELECT DISTINCT *, false FROM history "
        "UNION ALL SELECT *, true FROM (FROM monthly_trade EXCEPT FROM history)"
    ),
    "ingest_workbooks": derived("FROM sheet_rows"),
    "workbook_audit": expected_workbook_audit,
    "build_annual_fact": derived(
        f"SELECT * EXCLUDE heading FROM ({sql.load_sql('traded_rows')})"
    ),
    "annual_partner_report": expected_grid,
    "watched_partner_report": derived(sql.load_sql("partner_summary")),
}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "lookups"])
def folder(request) -> str:
    """Provide each dataset directory: sample tables, edge cases, and tables with no trade data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since no single query saturates all cores."""
    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            n: pool.submit(lambda n: checkpointed(QUERIES[n](spark, folder)), n)
            for n in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(results, folder, name):
    assert_same_rows(results[name].result(), REFERENCE_IMPLEMENTATIONS[name](folder))
