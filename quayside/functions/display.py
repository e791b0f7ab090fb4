"""Display formatting. Reports keep numbers unrounded and apply these functions as a last step."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.defaults import MONTHLY_OTHERS
from quayside.functions.measures import to_millions
from quayside.functions.periods import month_label
from quayside.functions.text import as_column, strip

NULL_PLACEHOLDER = "—"


def format_with_commas(number: Column | str, places: int) -> Column:
    """Format a double as ``1,234.5`` with half-even rounding, regardless of the system locale."""
    return F.format_number(number, places)


def format_decimal(number: Column | str, places: int) -> Column:
    """Format a double as ``1234.5``."""
    return F.replace(format_with_commas(number, places), F.lit(","), F.lit(""))


def format_percent(pct: Column | str) -> Column:
    """Format a percentage as ``12.3%``."""
    return F.concat(format_decimal(pct, 1), F.lit("%"))


def format_change(kusd: Column | str) -> Column:
    """Format a change in thousands of USD as ``+1,234.5M USD`` or ``-0.3M USD``."""
    sign = F.when(as_column(kusd) >= 0, "+").otherwise("")
    return F.concat(sign, format_with_commas(to_millions(kusd), 1), F.lit("M USD"))


def format_thousands(kusd: Column | str) -> Column:
    """Format a value in thousands of USD as ``1,234K``, truncating toward zero."""
    kusd = as_column(kusd)
    return F.concat(format_with_commas(kusd - kusd % 1, 0), F.lit("K"))


def format_month_range(start: Column | str, end: Column | str) -> Column:
    """Format a date range as ``2019-01 – 2026-03``."""
    return F.concat(month_label(start), F.lit(" – "), month_label(end))


def dash_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(NULL_PLACEHOLDER))


def short_category(category: Column | str) -> Column:
    """Return a category's local name without the trailing translation in parentheses."""
    return strip(F.substring_index(category, "(", 1))


def product_label(hs6: Column | str, name: Column | str) -> Column:
    """Build a chart legend label from a product's code and name."""
    return F.concat_ws(" ", hs6, name)


def partner_label(
    country: Column | str, flag: Column | str, others_label: str = MONTHLY_OTHERS
) -> Column:
    """Prefix a partner's name with its flag. The "others" bucket never gets a flag."""
    country_flag = F.when(as_column(country) != others_label, as_column(flag))
    return strip(F.concat_ws(" ", country_flag, country))
