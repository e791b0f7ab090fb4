"""String cleaning helpers with Unicode whitespace support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class.
SPACE = r"\p{IsWhite_Space}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs, non-breaking and full-width spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_digits(text: Column | str) -> Column:
    """Replace full-width digits with ASCII ones."""
    return F.translate(text, "０１２３４５６７８９", "0123456789")


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``; null if unmatched or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
