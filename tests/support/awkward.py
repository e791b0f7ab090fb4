"""Small synthetic test tables with many ties, nulls, duplicates and malformed values."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

from tests.support import raw_files
from tests.support.rows import (
    ALIASES,
    FOCUS_COUNTRY,
    make_annual_row,
    make_monthly_row,
    make_product,
    make_raw_file,
    make_extract_record,
)

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
FIXED_SPACE = "\N{NO-BREAK SPACE}"

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
PARTNERS = [
    FOCUS_COUNTRY,
    FOCUS_COUNTRY,
    "CHN",
    None,
    "",
    "其他",
    " 德國",
    "德國",
    "烏克蘭",
    "波蘭",
    "捷克",
    "Ａ",
    "𠀀",
]
SUPPLIERS = ["Taiwan", "Others", "China", "china", " China", 'A, "B"\n', "Іран", "iран"]
SUPPLIERS += ["C", "D", "E", "F", "G", "H", "Ａ", "𠀀"]
HS_CODES = [
    "850760",
    "850760",
    "850790",
    "010121",
    "8507",
    *(f"99000{n}" for n in range(7)),
]
AMOUNTS = [0, 0, 0.5, 1.5, 2.5, 50, 50, 250, 350, -50, -250, 6995, 3005]

NUMBER_CELLS = [
    *("1,200", "1 500", "7,5", "-", "(35)", "NaN", "3d", "2.4E+03", "+.5", "5.", "."),
    *("1.2.3", "１２", "0.0005", "-0.0005", "1e17", "1e"),
    *(f"1{FIXED_SPACE}500", f"{FIXED_SPACE}12\t", "0", "8", None),
]
CELLS = {
    "進出口別": ["進口總值(含復進口)", "出口", "進出口", "進口/出口", "不明", None],
    "日期": [
        *(
            "113年4月",
            "113年4月",
            "２０２４年５月",
            "民國109年12月底",
            "113年 4月",
            "113年13月",
            "2024-04",
        ),
        *("2024/4", "1090101", "167712", "226112", "合計", "99999999999年1月", None),
    ],
    "年月": [
        "202404",
        "20244",
        " 202404",
        "2024 4",
        "２０２４０５",
        "2024-04",
        "0113年4",
        None,
    ],
    "年份": ["2024", f" 2024{WIDE_SPACE}", "113", "2024.0", "2024/4", None],
    "月份": ["4", "04", "５", "0", "+4", None],
    "貨品號列": [
        *("8507.60.00.00-5", "850760", f"0101{WIDE_SPACE}21", "850790"),
        *("8507", "-", "999999", None),
    ],
    "品名": ["鋰離子蓄電池", " 蓄電池零件", '馬,"活"\n', WIDE_SPACE, None],
    "國家": [FOCUS_COUNTRY, f"{FOCUS_COUNTRY} ", "china", "Unknown", None],
    "美元(千元)": NUMBER_CELLS,
    "淨重": NUMBER_CELLS,
}
HEADER_LAYOUTS = [
    ["進出口別", "日期", "貨品號列", "品名", "國家", "美元(千元)", "淨重"],
    [f" 年月{WIDE_SPACE}", "貨品號列\t", "國家", "美元(千元)", "附註", None],
    ["年份", "月份", "貨品號列", "品名", "中文貨名"],
    ["日期", "年月", "貨品號列", "美元(千元)"],
    ["年份", "貨品號列", "國家", "美元(千元)"],
    ["年月", "品名", "國家", "美元(千元)"],
    ["日期", "貨品號列", "稅則號別", "美元(千元)"],
    [],
]
NEW_YEARS_EVE = datetime(2024, 12, 31, 23, tzinfo=UTC)
EXTRACT_NAMES = ["customs_I_", "e_", "export_import ", "出口", "AIB", "100% "]
WORKBOOK_NAMES = [
    *("12 month_2024", "03 month_2024", "12  MONTHS_2023"),
    *("goods_20221", "6month_2025", "x"),
]


def _generate_monthly_trade(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        direction = rng.choice("IIEE?")
        year, month = divmod(
            rng.randrange(2023 * 12, 2025 * 12 + 3 * (direction != "I")), 12
        )
        rows.append(
            make_monthly_row(
                f"{year}-{month + 1:02}",
                direction,
                rng.choice(HS_CODES),
                rng.choice(PARTNERS),
                rng.choice(AMOUNTS),
                rng.choice([None, 0, 0.003, 7, 7, 11, -1]),
                en_name=rng.choice(["Cells", "cells", 'a,"b"\r\n ']),
                category=rng.choice(["電池 (Cells)", "ALL"]),
            )
        )
    zero_sum_rows = [
        make_monthly_row("2024-12", "I", "000001", FOCUS_COUNTRY, value)
        for value in (5, -5)
    ]
    boundary_rows = [
        make_monthly_row("2024-11", "I", "000002", FOCUS_COUNTRY, 0.799),
        make_monthly_row("2024-11", "I", "000002", "德國", 1.201),
    ]
    singleton_rows = [
        make_monthly_row("2019-01", "I", "000003", None, 9),
        make_monthly_row("2024-12", "E", "000004", "德國", 9),
    ]
    return rows + rows[:40] + zero_sum_rows + boundary_rows + singleton_rows


def _generate_annual_trade(rng: random.Random) -> list[dict]:
    periods = [
        (2018, 12),
        (2020, 12),
        (2021, 12),
        (2021, 6),
        (2023, 12),
        (2024, 12),
        (2026, 3),
    ]
    rows = [
        make_annual_row(
            year,
            rng.choice(SUPPLIERS),
            rng.choice([None, *AMOUNTS]),
            rng.choice([None, 0, 0, 200, 1000, -200]),
            months,
            hs_code=rng.choice(["8507", "8507", "850760", "0101", "99"]),
            description=rng.choice([None, "", "cells"]),
        )
        for year, months in rng.choices(periods, k=400)
    ]
    return rows + rows[:20]


def _generate_extract_rows(rng: random.Random) -> list[dict]:
    rows = []
    for file_idx in range(40):
        headers = HEADER_LAYOUTS[file_idx % len(HEADER_LAYOUTS)]
        name = f"{rng.choice(EXTRACT_NAMES)}{file_idx}.csv"
        arrived_at = NEW_YEARS_EVE + timedelta(hours=[0, 1, 12000][file_idx % 3])
        for row_idx in range(30):
            cells = [
                (h, rng.choice(CELLS.get((h or "").strip(), ["x", None])))
                for h in headers
            ]
            rows.append(make_extract_record(name, row_idx, cells, arrived_at))
    return rows


def _generate_extract_files(rng: random.Random) -> list[dict]:
    files = []
    for name, records in groupby(
        _generate_extract_rows(rng), key=lambda row: row["source_file"]
    ):
        cells = [row["cells"] for row in records]
        buffer = io.StringIO()
        buffer.write('篩選：貨品號列,年月,"全部\n\n')
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(cell["header_text"] for cell in cells[0])
        writer.writerows([cell["cell_text"] for cell in row] for row in cells)
        encoding = rng.choice(["cp950", "utf-8", "utf-8-sig"])
        files.append(make_raw_file(name, buffer.getvalue().encode(encoding, "replace")))
    valid_record = "進口,113年4月,850760,CHN,1"
    edge_case_files = {
        "empty.csv": b"",
        "header only.csv": raw_files.make_extract(),
        "untracked.csv": raw_files.make_extract("進口,113年4月,999999,CHN,1"),
        "open quote.csv": raw_files.make_extract(valid_record, '"未完'),
        "overlong.csv": raw_files.make_extract(valid_record, f"{valid_record},"),
        "short.csv": raw_files.make_extract("進口,113年4月,850760", " ", '""')
        + b"\xff",
        "shouted.CSV": raw_files.make_extract(valid_record),
    }
    return files + [make_raw_file(*file) for file in edge_case_files.items()]


def _generate_sheets(rng: random.Random) -> dict[str, list[tuple]]:
    countries = [
        *[None] * 6,
        "Тайвань",
        f"{FIXED_SPACE}Тайвань, провінція",
        "ТАЙВАНЬ",
        "Китай ",
        " ",
    ]
    hs_codes = ["8507", "850760 ", " 8507", "8506", None]
    column_choices = [
        countries,
        hs_codes,
        ["акумулятори ", "інше", None],
        NUMBER_CELLS,
        NUMBER_CELLS,
    ]
    return {
        f"{name}.xlsx": [tuple(map(rng.choice, column_choices)) for _ in range(60)]
        for name in WORKBOOK_NAMES
    }


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    catalog_codes = [None, *HS_CODES[:5], *(f"00000{n}" for n in range(1, 6))]
    translations = [
        ("country", "Китай", "Cathay"),
        ("country", " Китай", "China"),
        ("country", "China", "CHN"),
        ("country", "Тайвань\t", "Taiwan"),
        ("country", " ", "Nowhere"),
        ("description", "акумулятори", "accumulators"),
        ("description", "Китай", "porcelain"),
    ]
    workbooks = {
        name: raw_files.make_workbook(*rows)
        for name, rows in _generate_sheets(rng).items()
    }
    workbooks |= {
        "~$12 month_2024.xlsx": b"lock",
        "09 month_2023.xlsx": raw_files.make_workbook(),
        "12 month_2024.xlsx.bak": workbooks["x.xlsx"],
    }
    return {
        "monthly_trade": _generate_monthly_trade(rng),
        "annual_trade": _generate_annual_trade(rng),
        "extract_rows": _generate_extract_rows(rng),
        "extract_files": _generate_extract_files(rng),
        "workbook_files": [make_raw_file(*file) for file in workbooks.items()],
        "sheet_rows": [
            dict(
                zip(raw_files.SHEET_COLUMNS.values(), row),
                source_file=name,
                row_idx=n * 7000,
            )
            for name, rows in _generate_sheets(rng).items()
            for n, row in enumerate(rows)
        ],
        "header_aliases": ALIASES,
        "product_groups": [
            {
                "category_ord": 9,
                "category": "後（Later）",
                "products": [make_product("850760", None)],
            },
            {"category_ord": 5, "category": "空", "products": []},
            {
                "category_ord": 2,
                "category": f"{WIDE_SPACE}電池 (Cells) (2)",
                "products": [make_product(code) for code in catalog_codes],
            },
        ],
        "name_translations": [
            {
                "entry_id": n,
                "name_kind": kind,
                "source_name": source,
                "target_name": target,
            }
            for n, (kind, source, target) in enumerate(translations)
        ],
        "partner_flags": [
            {"country": name, "flag_text": "⚑"} for name in ("德國", "其他", "")
        ],
    }
