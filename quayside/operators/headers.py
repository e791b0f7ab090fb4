"""Map the varying headers of monthly extracts to canonical fields.

A record has two parallel arrays, ``headers`` and ``values``. :func:`with_layout` encodes the
headers as a string with a one-letter field code per column. This layout distinguishes a missing
column from an empty cell, which the load handles differently.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import WHITE_SPACE, strip
from quayside.operators.joins import join_summary

# Canonical fields and their one-letter layout codes.
FIELD_CODES = {
    "direction_raw": "r",
    "date_raw": "d",
    "ym": "p",
    "year": "y",
    "month": "m",
    "hs6": "h",
    "description": "T",
    "description_en": "E",
    "country": "c",
    "value_kusd": "v",
    "net_weight_mt": "w",
}
IGNORED_CODE = "-"

# Only fields with uppercase codes may have duplicate columns, since no measure depends on them.
_DUPLICATE_FIELD_PATTERN = r"([a-z]).*\1"

# Inline up to this many aliases in the query plan. Larger alias tables are joined instead.
MAX_INLINE_ALIASES = 200


def _layout_by_join(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the layout once per distinct header array and join it back to ``df``."""
    alias_codes = aliases.filter(F.col("field_name").isin(*FIELD_CODES)).replace(
        FIELD_CODES, subset="field_name"
    )
    header_codes = (
        df.select("headers")
        .dropna()
        .distinct()
        .select("headers", F.posexplode_outer("headers").alias("at", "header_text"))
        .withColumn("header_text", strip("header_text"))
        .join(alias_codes, "header_text", "left")
    )
    indexed_code = F.struct(
        "at", F.coalesce("field_name", F.lit(IGNORED_CODE)).alias("letter")
    )
    layout = F.array_join(F.sort_array(F.collect_list(indexed_code))["letter"], "")
    layouts = header_codes.groupBy("headers").agg(layout.alias("layout"))
    return join_summary(df, layouts, ["headers"], "left")


def with_layout(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``layout`` by trimming each of ``headers`` and matching it exactly against ``aliases``."""
    alias_rows = aliases.select("header_text", "field_name").take(
        MAX_INLINE_ALIASES + 1
    )
    if len(alias_rows) > MAX_INLINE_ALIASES:
        return _layout_by_join(df, aliases)
    alias_codes = {
        text: FIELD_CODES.get(field)
        for text, field in alias_rows
        if text == text.strip(WHITE_SPACE)
    }
    code_map = F.from_json(F.lit(json.dumps(alias_codes)), "map<string, string>")

    def lookup_code(header: Column) -> Column:
        """Look up the field code, trying the raw header first since most need no trimming."""
        return F.coalesce(
            *(F.try_element_at(code_map, text) for text in (header, strip(header)))
        )

    return df.withColumn(
        "layout", F.array_join(F.transform("headers", lookup_code), "", IGNORED_CODE)
    )


def with_field_values(records: DataFrame) -> DataFrame:
    """Add a column per field with its first matching value, or null if the field is absent."""
    field_exprs = (
        f"get(`values`, instr(layout, '{code}') - 1) AS `{name}`"
        for name, code in FIELD_CODES.items()
    )
    return records.selectExpr("*", *field_exprs)


def has_field(field: str) -> Column:
    """Return whether the record's source file has a column for ``field``, even if it is empty."""
    return F.col("layout").contains(FIELD_CODES[field])


def present_fields() -> Column:
    """Return the record's distinct field names as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(has_field(field), field) for field in sorted(FIELD_CODES))
    )


def is_ambiguous() -> Column:
    """Return whether multiple columns map to the same field, ignoring description fields."""
    return F.col("layout").rlike(_DUPLICATE_FIELD_PATTERN)
