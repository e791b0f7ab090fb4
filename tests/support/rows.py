"""Builders for small test tables. All figures are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.schemas import TABLE_SCHEMAS

FOCUS_COUNTRY = "中國大陸"
ARRIVAL_TIME = datetime(2024, 6, 1, tzinfo=UTC)

ALIASES = [
    {"header_text": header, "field_name": field}
    for header, field in {
        "進出口別": "direction_raw",
        "日期": "date_raw",
        "年月": "ym",
        "年份": "year",
        "月份": "month",
        "貨品號列": "hs6",
        "稅則號別": "hs6",
        "品名": "description",
        "中文貨名": "description",
        "英文貨名": "description_en",
        "國家": "country",
        "美元(千元)": "value_kusd",
        "淨重": "net_weight_mt",
    }.items()
]


def make_product(hs6: str | None, name: str | None = "品") -> dict:
    return {"hs6": hs6, "tw_name": name, "en_name": name and f"Goods {hs6}", "note": ""}


CATALOG = {"電池 (Cells)": ["850760", "850790"], "原料 (Inputs)": ["010121"]}
PRODUCT_GROUP_ROWS = [
    {
        "category_ord": n,
        "category": category,
        "products": [make_product(code) for code in codes],
    }
    for n, (category, codes) in enumerate(CATALOG.items())
]
TRANSLATIONS = [
    {
        "entry_id": 1,
        "name_kind": "country",
        "source_name": "Китай",
        "target_name": "China",
    },
    {
        "entry_id": 2,
        "name_kind": "country",
        "source_name": "Тайвань ",
        "target_name": "Taiwan",
    },
]
LOOKUPS = {
    "header_aliases": ALIASES,
    "product_groups": PRODUCT_GROUP_ROWS,
    "name_translations": TRANSLATIONS,
    "partner_flags": [{"country": "德國", "flag_text": "DE"}],
}


def amount(number) -> Decimal | None:
    return None if number is None else Decimal(str(number)).quantize(Decimal("0.001"))


def make_monthly_row(
    month: str, direction: str, hs6: str, country, value, weight=None, **overrides
) -> dict:
    """Build a monthly fact table row. ``month`` is formatted as ``YYYY-MM``."""
    trade_date = date.fromisoformat(f"{month}-01")
    return {
        "trade_date": trade_date,
        "trade_year": trade_date.year,
        "trade_month": trade_date.month,
        "direction": direction,
        "hs6": hs6,
        "tw_name": "品",
        "en_name": f"Goods {hs6}",
        "category": "電池 (Cells)",
        "country": country,
        "is_focus": country == FOCUS_COUNTRY,
        "value_kusd": amount(value),
        "net_weight_mt": amount(weight),
        **overrides,
    }


def make_annual_row(
    year: int, country: str, value, weight=None, months: int = 12, **overrides
) -> dict:
    """Build an annual fact table row."""
    return {
        "trade_year": year,
        "months_covered": months,
        "period_label": f"{months:02} month",
        "country_raw": "Тайвань" if country == "Taiwan" else country,
        "country": country,
        "hs_code": "8507",
        "value_kusd": amount(value),
        "net_weight_mt": amount(weight),
        **overrides,
    }


def make_extract_record(
    source_file: str, row_idx: int, cells, arrived_at: datetime = ARRIVAL_TIME
) -> dict:
    """Build an extract record from a dict or a list of (header, cell) pairs."""
    pairs = cells.items() if isinstance(cells, dict) else cells
    return {
        "source_file": source_file,
        "row_idx": row_idx,
        "arrived_at": arrived_at,
        "cells": [{"header_text": header, "cell_text": cell} for header, cell in pairs],
    }


def make_raw_file(name: str, content: bytes) -> dict:
    return {"file_name": name, "arrived_at": ARRIVAL_TIME, "file_bytes": content}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def read_rows(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table in ``TABLE_SCHEMAS`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
