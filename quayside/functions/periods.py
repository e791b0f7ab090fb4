"""Parse months and years from cells and file names, and build period indexes and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import (
    SPACE,
    as_column,
    normalize_digits,
    regexp_extract_or_null,
)

# Year 1 of the Republic of China (ROC) calendar is 1912. Years below the limit are ROC years.
LOCAL_CALENDAR_OFFSET = 1911
LOCAL_CALENDAR_LIMIT = 1000

# Years outside this range are treated as parse errors. The range also bounds every per-month list.
FIRST_YEAR = 1678
LAST_YEAR = 2261

SECONDS_PER_DAY = 86_400

# Month-count prefix of a workbook file name, as in ``03 month_2026_...``.
MONTHS_PREFIX_PATTERN = rf"(?i)^(([0-9]+){SPACE}*month)"

_DIGIT_PATTERN = "[0-9０-９]"
_CJK_DATE_PATTERN = f"(?<!{_DIGIT_PATTERN})({_DIGIT_PATTERN}++年{_DIGIT_PATTERN}++)月"
_PERIOD_PATTERN = rf"^{SPACE}*+([0-9]++){SPACE}*+[年/]{SPACE}*+([0-9]++){SPACE}*+\z"


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month; null if the year or month is out of range."""
    is_valid = year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)
    return F.when(is_valid, F.make_date(year, month, F.lit(1)))


def period_from_cells(year: Column | str, month: Column | str) -> Column:
    """Combine year and month cells into a ``<year>/<month>`` period string.

    All source date formats are normalized to a period string first, so only one parser is needed.
    """
    return F.concat(year, F.lit("/"), month)


def period_from_year_month(text: Column | str) -> Column:
    """Convert ``YYYYMM`` to a period string."""
    return F.overlay(F.substring(text, 1, 6), F.lit("/"), 5, 0)


def period_from_date(text: Column | str) -> Column:
    """Extract the period from a CJK date, falling back to the first six digits of any date.

    CJK dates such as ``113年4月`` or ``2024年4月`` keep ``年`` as the separator instead of a
    slash, since they may use the ROC calendar.
    """
    digits = F.regexp_replace(text, "[^0-9０-９]", "")
    # Pad with "?" so that dates with fewer than six digits fail to parse.
    return F.coalesce(
        regexp_extract_or_null(text, _CJK_DATE_PATTERN),
        period_from_year_month(F.rpad(digits, 6, "?")),
    )


def parse_period(period: Column | str) -> tuple[Column, Column]:
    """Parse a period into (year, month) with no calendar conversion; null unless both are ints."""
    year, month = (
        regexp_extract_or_null(normalize_digits(period), _PERIOD_PATTERN, group)
        for group in (1, 2)
    )
    return year.try_cast("int"), month.try_cast("int")


def gregorian_year(year: Column, period: Column) -> Column:
    """Convert ``year`` to the Gregorian calendar if ``period`` uses the ROC calendar."""
    is_roc_year = period.contains("年") & (year < LOCAL_CALENDAR_LIMIT)
    return year + F.when(is_roc_year, LOCAL_CALENDAR_OFFSET).otherwise(0)


def file_year(name: Column | str) -> Column:
    """Extract the year (first four consecutive digits) from a workbook name; null if absent."""
    return regexp_extract_or_null(name, "([0-9]{4})").cast("int")


def file_months(name: Column | str) -> Column:
    """Extract the number of months covered from a workbook name, defaulting to 12."""
    months = F.regexp_extract(name, MONTHS_PREFIX_PATTERN, 2)
    return F.when(months == "", 12).otherwise(months.try_cast("int"))


def file_period_label(name: Column | str) -> Column:
    """Extract the period prefix, such as ``03 month``, from a workbook name; ``?`` if absent."""
    return F.coalesce(regexp_extract_or_null(name, MONTHS_PREFIX_PATTERN), F.lit("?"))


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for use in differences and window frames."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def year_label(year: Column | str, is_partial: Column | str) -> Column:
    """Format a year as a string, appending ``*`` for partial years."""
    suffix = F.when(as_column(is_partial), "*").otherwise("")
    return F.concat(as_column(year).cast("string"), suffix)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
