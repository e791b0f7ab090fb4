"""Expressions for parsing and filtering on trade direction (import or export)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.defaults import EXPORT, IMPORT, UNKNOWN_DIRECTION
from quayside.functions.text import as_column

# Keywords that identify the direction in a cell.
IMPORT_KEYWORD = "進口"
EXPORT_KEYWORD = "出口"

# Match file names as if uppercased, including Unicode letters whose uppercase contains I or T.
# This avoids Spark's ``upper``, which takes a second to load its case tables in every JVM.
IMPORT_FILE_PATTERN = f"(?i)^[Iı]_|_[Iı]_|[Iıﬁﬃ]MPOR[Tẗ]|{IMPORT_KEYWORD}"
EXPORT_FILE_PATTERN = f"(?i)^E_|_E_|EXPOR[Tẗ]|{EXPORT_KEYWORD}"


def is_import() -> Column:
    return F.col("direction") == IMPORT


def is_export() -> Column:
    return F.col("direction") == EXPORT


def has_direction() -> Column:
    return F.col("direction").isin(IMPORT, EXPORT)


def _resolve_direction(matches_import: Column, matches_export: Column) -> Column:
    return (
        F.when(matches_import, IMPORT)
        .when(matches_export, EXPORT)
        .otherwise(UNKNOWN_DIRECTION)
    )


def direction_from_cell(cell: Column | str) -> Column:
    """Parse a direction cell as ``I``, ``E`` or ``?``. Import takes precedence if both match."""
    cell = as_column(cell)
    return _resolve_direction(
        cell.contains(IMPORT_KEYWORD), cell.contains(EXPORT_KEYWORD)
    )


def direction_from_file_name(name: Column | str) -> Column:
    """Infer ``I``, ``E`` or ``?`` from a file name. Import takes precedence if both match."""
    name = as_column(name)
    return _resolve_direction(
        name.rlike(IMPORT_FILE_PATTERN), name.rlike(EXPORT_FILE_PATTERN)
    )
