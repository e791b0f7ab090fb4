"""Parsing, aggregation and ratio expressions for trade values and weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.defaults import HIGH_RISK_PCT, MEDIUM_RISK_PCT
from quayside.functions.text import SPACE, as_column, regexp_extract_or_null
from quayside.schemas import AMOUNT_TYPE, TOTAL_TYPE

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Casting expands an exponent digit by digit, so exponents longer than three digits are never cast.
# Such numbers overflow the amount type, unless they are zero or underflow to zero.
_NUMBER_PATTERN = (
    rf"^{SPACE}*+({_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,3}})?){SPACE}*+\z"
)
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^{SPACE}*+(?={_MANTISSA_PATTERN}[eE][+-]?[0-9]++{SPACE}*+\z)"
    r"(?:[+\-0.]++[eE]|.*[eE]-0*+[0-9]{4})"
)


def _remove_separators(separators: str, text: Column | str) -> Column:
    for separator in separators:
        text = F.replace(text, F.lit(separator))
    return as_column(text)


def _parse_decimal(text: Column) -> Column:
    return regexp_extract_or_null(text, _NUMBER_PATTERN).try_cast(AMOUNT_TYPE)


def monthly_amount(text: Column | str) -> Column:
    """Parse an amount for the monthly load, ignoring commas; 0 if invalid."""
    return zero_if_null(_parse_decimal(_remove_separators(",", text)))


def all_partner_amount(text: Column | str) -> Column:
    """Parse an amount for the annual load, ignoring commas and spaces; 0 if invalid."""
    return zero_if_null(_parse_decimal(_remove_separators(", ", text)))


def single_partner_amount(text: Column | str) -> Column:
    """Parse an amount for the watched partner, ignoring commas and spaces; null if invalid."""
    text = _remove_separators(", ", text)
    return F.coalesce(
        _parse_decimal(text), F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), 0)
    )


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount``, optionally filtered by ``where``; 0 if no rows match."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return zero_if_null(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    return (as_column(minuend) - as_column(subtrahend)).cast(TOTAL_TYPE)


def to_dollars(kusd: Column | str) -> Column:
    return (as_column(kusd) * 1000).cast(TOTAL_TYPE)


def to_millions(kusd: Column | str) -> Column:
    return as_column(kusd).cast("double") / 1_000


def to_billions(kusd: Column | str) -> Column:
    return as_column(kusd).cast("double") / 1_000_000


def to_rounded_millions(kusd: Column | str) -> Column:
    """Convert to millions of USD as a decimal, rounded half-even to three places."""
    return F.bround(as_column(kusd) / 1000, 3).cast(TOTAL_TYPE)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``; null if ``whole`` is 0.

    Both totals are scaled to integers first. Rounding then happens only once, so a share that is
    exactly on a threshold compares equal to it.
    """
    numerator = (as_column(part) * 100_000).cast("double")
    return F.try_divide(numerator, (as_column(whole) * 1_000).cast("double"))


def percent_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return :func:`percent` if ``whole`` is positive, otherwise 0."""
    return F.when(as_column(whole) > 0, percent(part, whole)).otherwise(0.0)


def risk_band(
    focus_pct: Column | str,
    medium: float = MEDIUM_RISK_PCT,
    high: float = HIGH_RISK_PCT,
) -> Column:
    """Classify the focus supplier's share as ``low``, ``medium`` or ``high`` risk."""
    share = as_column(focus_pct)
    return (
        F.when(share >= high, "high").when(share >= medium, "medium").otherwise("low")
    )


def usd_per_ton(
    kusd: Column | str = "value_kusd", tons: Column | str = "net_weight_mt"
) -> Column:
    """Return the unrounded price per tonne; null if the weight is 0."""
    return F.try_divide(
        as_column(kusd).cast("double") * 1000, as_column(tons).cast("double")
    )


def rounded_usd_per_ton(kusd: Column | str, tons: Column | str) -> Column:
    """Return the price per tonne rounded half-even to whole dollars; null if the weight is 0.

    Uses the integer quotient and remainder, since decimal division would cause double rounding.
    """
    dollars, tons = to_dollars(kusd), as_column(tons)
    quotient = F.call_function("div", dollars, tons)
    twice_remainder = F.abs(dollars % tons) * 2
    divisor = F.abs(tons)
    round_away = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 != 0)
    )
    adjustment = (
        F.when(~round_away, 0).when((dollars < 0) == (tons < 0), 1).otherwise(-1)
    )
    return F.when(tons != 0, quotient + adjustment)


def clamp_for_log_scale(amount: Column | str) -> Column:
    """Clamp amounts to a minimum of 1 so they can be plotted on a log scale."""
    return F.greatest(amount, F.lit(1))
