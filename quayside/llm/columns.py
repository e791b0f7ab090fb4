"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Encode the text column as UTF-8, treating null as empty."""
    return text_or_empty(column).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count() -> Column:
    """Count the words in the text column, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a large array of numbers or comma-free strings from a single literal."""
    joined = ",".join(map(str, values))
    return (F.split(F.lit(joined), ",") if joined else F.array()).cast(
        f"array<{element_type}>"
    )
