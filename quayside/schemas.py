"""Explicit schemas for the stored tables. Avoiding inference preserves leading zeros in codes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Amounts are decimals so that sums are deterministic regardless of partitioning.
AMOUNT_TYPE = DecimalType(20, 3)
TOTAL_TYPE = DecimalType(30, 3)
TEXT = StringType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MONTHLY_FACT_SCHEMA = nullable_struct(
    trade_date=DateType(),
    trade_year=IntegerType(),
    trade_month=IntegerType(),
    direction=TEXT,
    hs6=TEXT,
    tw_name=TEXT,
    en_name=TEXT,
    category=TEXT,
    country=TEXT,
    is_focus=BooleanType(),
    value_kusd=AMOUNT_TYPE,
    net_weight_mt=AMOUNT_TYPE,
)

ANNUAL_FACT_SCHEMA = nullable_struct(
    trade_year=IntegerType(),
    months_covered=IntegerType(),
    period_label=TEXT,
    country_raw=TEXT,
    country=TEXT,
    hs_code=TEXT,
    description=TEXT,
    value_kusd=AMOUNT_TYPE,
    net_weight_mt=AMOUNT_TYPE,
)

MIRROR_IMPORTS_SCHEMA = nullable_struct(
    trade_date=DateType(), exporter=TEXT, hs6=TEXT, value_kusd=AMOUNT_TYPE
)
MIRROR_EXPORTS_SCHEMA = StructType(
    [*MIRROR_IMPORTS_SCHEMA, StructField("country", TEXT)]
)

RAW_FILES_SCHEMA = nullable_struct(
    file_name=TEXT, arrived_at=TimestampType(), file_bytes=BinaryType()
)

FILE_LISTING_SCHEMA = nullable_struct(
    file_name=TEXT,
    arrived_at=TimestampType(),
    length=LongType(),
    folder_uri=TEXT,
    path=TEXT,
)

LINE_BLOCKS_SCHEMA = nullable_struct(
    source_file=TEXT, encoding=TEXT, first=LongType(), lines=ArrayType(TEXT)
)

RECORD_BLOCKS_SCHEMA = nullable_struct(
    source_file=TEXT,
    headers=ArrayType(TEXT),
    first=LongType(),
    records=ArrayType(ArrayType(TEXT)),
)

EXTRACT_ROWS_SCHEMA = nullable_struct(
    source_file=TEXT,
    row_idx=LongType(),
    arrived_at=TimestampType(),
    cells=ArrayType(nullable_struct(header_text=TEXT, cell_text=TEXT)),
)

SHEET_ROWS_SCHEMA = nullable_struct(
    source_file=TEXT,
    row_idx=LongType(),
    country_raw=TEXT,
    hs_code=TEXT,
    description=TEXT,
    value_raw=TEXT,
    weight_raw=TEXT,
)

PRODUCT_GROUPS_SCHEMA = nullable_struct(
    category_ord=LongType(),
    category=TEXT,
    products=ArrayType(
        nullable_struct(
            hs6=TEXT, tw_name=TEXT, en_name=TEXT, tw_10digit=TEXT, note=TEXT
        )
    ),
)

HEADER_ALIASES_SCHEMA = nullable_struct(header_text=TEXT, field_name=TEXT)

NAME_TRANSLATIONS_SCHEMA = nullable_struct(
    entry_id=LongType(), name_kind=TEXT, source_name=TEXT, target_name=TEXT
)

PARTNER_FLAGS_SCHEMA = nullable_struct(country=TEXT, flag_text=TEXT)

TABLE_SCHEMAS = {
    "monthly_trade": MONTHLY_FACT_SCHEMA,
    "annual_trade": ANNUAL_FACT_SCHEMA,
    "mirror_exports": MIRROR_EXPORTS_SCHEMA,
    "mirror_imports": MIRROR_IMPORTS_SCHEMA,
    "extract_files": RAW_FILES_SCHEMA,
    "extract_rows": EXTRACT_ROWS_SCHEMA,
    "workbook_files": RAW_FILES_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "product_groups": PRODUCT_GROUPS_SCHEMA,
    "header_aliases": HEADER_ALIASES_SCHEMA,
    "name_translations": NAME_TRANSLATIONS_SCHEMA,
    "partner_flags": PARTNER_FLAGS_SCHEMA,
}
