"""Monthly import forecasts per product, based on its own level, trend and seasonality.

The model uses capped square roots so that a single large shipment cannot dominate a forecast.
Trend and seasonality are shrunk according to their uncertainty, so a short history has little of
either. Fitting uses window functions per product, so the number of months bounds each partition.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import zero_if_null
from quayside.functions.periods import month_index
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import filter_imports, latest_month
from quayside.operators.series import fill_months

HORIZON = 6
SPIKE_FACTOR = 1.5

# Exponential decay factors: the fraction of its weight an observation retains per month of age.
LEVEL_DECAY = 0.92
TREND_DECAY = 0.97

# Prior standard deviation of the monthly slope, as a fraction of the level (square-root scale).
TREND_PRIOR = 0.004

# Harmonics of one to six cycles a year can represent any monthly pattern. Each is shrunk towards
# zero, and dropped unless its power exceeds NOISE_MARGIN times the power expected from noise.
SEASONAL_HARMONICS = range(1, 7)
NOISE_MARGIN = 2.5

# The harmonics fit twelve months exactly, so only additional months inform the noise estimate. The
# prior adds this many pseudo-observations in which all variation is noise.
NOISE_PRIOR_MONTHS = 6


def monthly_imports(fact: DataFrame) -> DataFrame:
    """Sum import value by product and month to build the series to forecast."""
    return sum_by(filter_imports(fact), "hs6", "trade_date")


def _sum_over_product(expr: Column) -> Column:
    return F.sum(expr).over(Window.partitionBy("hs6"))


def _cap_spikes(monthly: DataFrame, spike_factor: float) -> DataFrame:
    """Cap ``root`` at ``spike_factor`` times the larger of its rolling and same-month medians."""
    rolling_window = Window.partitionBy("hs6").orderBy("trade_date").rowsBetween(-6, 6)
    month_window = Window.partitionBy("hs6", F.month("trade_date"))
    baseline = F.greatest(
        *(
            F.percentile_approx("root", 0.5).over(w)
            for w in (rolling_window, month_window)
        )
    )
    return monthly.withColumn("cap", baseline * spike_factor).withColumn(
        "root",
        F.when(F.col("root") > F.col("cap"), F.col("cap")).otherwise(F.col("root")),
    )


def _with_seasonal_factor(monthly: DataFrame) -> DataFrame:
    """Add ``season``, each calendar month's factor relative to the centred 12-month average."""
    date_window = Window.partitionBy("hs6").orderBy("trade_date")
    root, base = F.col("root"), F.col("base")
    endpoints = F.lag(root, 6).over(date_window) + F.lead(root, 6).over(date_window)
    moving_avg = (F.sum(root).over(date_window.rowsBetween(-5, 5)) + endpoints / 2) / 12

    angle = F.month("trade_date") * (2 * math.pi / 12)
    basis = {
        f"{fn.__name__}{k}": fn(angle * k)
        for k in SEASONAL_HARMONICS
        for fn in (F.cos, F.sin)
    }
    weighted_deviation = (root - base) * base
    fitted = monthly.withColumn("base", moving_avg).withColumns(
        {
            "observed": F.count(base).over(Window.partitionBy("hs6")),
            "scale": _sum_over_product(base * base),
            "spread": _sum_over_product((root - base) ** 2),
            "noise": _sum_over_product(weighted_deviation**2),
            **{
                name: _sum_over_product(weighted_deviation * term)
                for name, term in basis.items()
            },
        }
    )

    # The Nyquist harmonic (k = 6) has no sine term, so it is scaled by 1 instead of 2.
    gain = {
        k: F.try_divide(F.lit(1 if k == 6 else 2), "scale") for k in SEASONAL_HARMONICS
    }
    power = {
        k: F.col(f"cos{k}") ** 2 + F.col(f"sin{k}") ** 2 for k in SEASONAL_HARMONICS
    }
    r_squared = F.try_divide(
        sum(gain[k] * power[k] for k in SEASONAL_HARMONICS), "spread"
    )
    season = 1 + sum(
        gain[k]
        * F.greatest(1 - NOISE_MARGIN * F.try_divide("noise", power[k]), F.lit(0.0))
        * (F.col(f"cos{k}") * basis[f"cos{k}"] + F.col(f"sin{k}") * basis[f"sin{k}"])
        for k in SEASONAL_HARMONICS
    )
    unexplained = (
        F.greatest(1 - r_squared, F.lit(0.0)) * F.col("observed") + NOISE_PRIOR_MONTHS
    )
    residual_dof = F.greatest(F.col("observed") - 12, F.lit(0)) + NOISE_PRIOR_MONTHS
    return (
        fitted.withColumn("noise", F.col("noise") * unexplained / residual_dof)
        .withColumn("season", F.greatest(F.coalesce(season, F.lit(1.0)), F.lit(0.1)))
        .select(*monthly.columns, "season")
    )


def _exp_weighted_mean(expr: Column, decay: float) -> Column:
    """Return the exponentially weighted mean of ``expr`` over a product's observed months."""
    weight = F.when(F.col("ahead") <= 0, F.pow(decay, -F.col("ahead")))
    return _sum_over_product(weight * expr) / _sum_over_product(weight)


def _with_slope(monthly: DataFrame) -> DataFrame:
    """Add ``slope``, the recent trend of the deseasonalized ``plain``, shrunk by its uncertainty."""
    ahead = F.col("ahead")
    deseasonalized = F.col("plain")
    offset = F.col("offset")
    moments = {
        "weight": _sum_over_product(F.when(ahead <= 0, F.pow(TREND_DECAY, -ahead))),
        "mean": _exp_weighted_mean(deseasonalized, TREND_DECAY),
        "square": _exp_weighted_mean(deseasonalized * deseasonalized, TREND_DECAY),
        "span": _exp_weighted_mean(offset * offset, TREND_DECAY),
        "tilt": _exp_weighted_mean(offset * deseasonalized, TREND_DECAY),
    }
    weight, mean, mean_sq, time_var, cov = map(F.col, moments)
    slope = F.try_divide(cov, time_var)
    prior_var = (TREND_PRIOR * mean) ** 2
    slope_var = F.try_divide(
        F.greatest(mean_sq - mean**2 - slope * cov, F.lit(0.0)), weight * time_var
    )
    return (
        monthly.withColumn("offset", ahead - _exp_weighted_mean(ahead, TREND_DECAY))
        .withColumns(moments)
        .withColumn(
            "slope",
            F.zeroifnull(F.try_divide(slope * prior_var, prior_var + slope_var)),
        )
        .drop("offset", *moments)
    )


def _forecast(
    monthly: DataFrame, origin: Column, horizon: int, spike_factor: float
) -> DataFrame:
    """Forecast the ``horizon`` months after ``origin``, using only data through ``origin``."""
    ahead = F.col("ahead")
    prior_year_value = F.lag(VALUE, 12).over(
        Window.partitionBy("hs6").orderBy("trade_date")
    )
    series = (
        fill_months(monthly, "hs6", through=F.add_months(origin, horizon))
        .withColumn("ahead", month_index("trade_date") - month_index(origin))
        .withColumn("root", F.when(ahead <= 0, F.sqrt(F.greatest(VALUE, F.lit(0)))))
        .withColumn("naive_kusd", zero_if_null(prior_year_value))
        .withColumn("history", F.count("root").over(Window.partitionBy("hs6")))
        .filter(F.col("history") > 0)
    )
    seasonal = _with_seasonal_factor(_cap_spikes(series, spike_factor))
    trend = F.col("slope") * ahead
    expected = (
        _exp_weighted_mean(F.col("plain") - trend, LEVEL_DECAY) + trend
    ) * F.col("season")
    return (
        _with_slope(seasonal.withColumn("plain", F.col("root") / F.col("season")))
        .withColumn("forecast_kusd", F.greatest(expected, F.lit(0.0)) ** 2)
        .filter(ahead > 0)
    )


def forecast_ahead(
    monthly: DataFrame, horizon: int = HORIZON, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Forecast the ``horizon`` months after the last month of :func:`monthly_imports`.

    The square root of each month's value is capped at ``spike_factor`` times the product's baseline.
    """
    forecasts = _forecast(monthly, latest_month(monthly), horizon, spike_factor)
    return forecasts.select("hs6", "trade_date", "forecast_kusd")


def backtest(
    monthly: DataFrame, horizon: int = HORIZON, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Hold out the last ``horizon`` months and return their forecasts alongside the actuals.

    ``naive_kusd`` is the seasonal naive baseline: the value of the same month a year earlier.
    """
    origin = F.add_months(latest_month(monthly), -horizon)
    return _forecast(monthly, origin, horizon, spike_factor).select(
        "hs6",
        "trade_date",
        F.col(VALUE).alias("actual_kusd"),
        "naive_kusd",
        "forecast_kusd",
    )
