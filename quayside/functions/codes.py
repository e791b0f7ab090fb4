"""Harmonized System (HS) product codes, stored as strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import SPACE, as_column


def normalize_tariff_code(raw_code: Column | str) -> Column:
    """The whole code without its separators: ``8507.60.00.00-5`` becomes ``85076000005``."""
    return F.regexp_replace(raw_code, rf"[.\-{SPACE}]", "")


def hs_subheading(code: Column | str) -> Column:
    """Return the six-character HS subheading, which identifies a product internationally."""
    return F.substring(code, 1, 6)


def hs_heading(code: Column | str) -> Column:
    """Return the four-character HS heading, which identifies a product family."""
    return F.substring(code, 1, 4)


def format_hs6(hs6: Column | str) -> Column:
    """Format ``850760`` as ``8507.60``. Codes of other lengths are returned unchanged."""
    formatted = F.concat(hs_heading(hs6), F.lit("."), F.substring(hs6, 5, 2))
    return F.when(F.length(hs6) == 6, formatted).otherwise(as_column(hs6))
