"""Estimation of the share of third-country exports re-exported to the importer, from monthly data.

A lane is an (exporter, heading) pair. Its reported imports are regressed on direct exports, trend
and seasonality, and third countries are added by forward selection while the best candidate is
significant. With enough months, this detects rerouting far more reliably than annual data can.

Lanes are fitted in parallel. Each is pre-aggregated, so a task receives one short series per
destination regardless of the lane's row count.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.defaults import IMPORTER_NAME
from quayside.functions.codes import hs_heading
from quayside.functions.measures import difference, total
from quayside.functions.periods import month_index
from quayside.operators.aggregates import VALUE, sum_by
from quayside.schemas import TOTAL_TYPE
from quayside.storage import checkpointed

# The importer records goods in the month of export or up to this many months later.
MAX_LAG_MONTHS = 1

# With fewer months, no degrees of freedom remain after fitting the intercept, trend, seasonality,
# direct exports, a level shift and the first route.
MIN_MONTHS = 13

LANE_KEYS = ("exporter", "heading")
SHARES_SCHEMA = (
    "exporter string, heading string, country string, months int, is_fitted boolean, "
    "pass_share double, t_value double"
)


def student_t_sf(t_value: float, dof: int) -> float:
    """Return the probability that Student's t exceeds ``t_value`` (Abramowitz and Stegun, 26.7)."""
    angle = math.atan(t_value / math.sqrt(dof))
    is_odd = dof % 2
    term = math.sin(angle) * math.cos(angle) ** is_odd
    series = 0.0
    for power in range(is_odd, dof - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return (1 - (2 / math.pi * (angle + series) if is_odd else series)) / 2


def _lag_matrix(series: np.ndarray) -> np.ndarray:
    """Stack the columns of ``series`` at each lag from 0 to ``MAX_LAG_MONTHS``."""
    lags = range(MAX_LAG_MONTHS + 1)
    return np.hstack([series[MAX_LAG_MONTHS - lag : len(series) - lag] for lag in lags])


def _residuals(design: np.ndarray, series: np.ndarray) -> np.ndarray:
    return series - design @ np.linalg.lstsq(design, series, rcond=None)[0]


def _with_level_shift(design: np.ndarray, imported: np.ndarray) -> np.ndarray:
    """Append to ``design`` the level shift that explains the most residual variance."""
    steps = np.tri(len(imported))[:, 1:]
    step_resid = _residuals(design, steps)
    explained = (imported @ step_resid) ** 2 / np.maximum(
        (step_resid**2).sum(axis=0), 1e-9
    )
    return np.column_stack([design, steps[:, explained.argmax()]])


def _candidate_t_values(
    design: np.ndarray, imported: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the t-value each candidate would have if it alone were added to ``design``.

    Shared trends or level shifts make unrelated flows spuriously correlated, so the largest level
    shift and lag-1 autocorrelation are removed first. The standard error is floored at the jackknife
    estimate, which a single month cannot deflate. A candidate whose pass-through share is
    significantly above 1 gets 0.
    """
    design = _with_level_shift(design, imported)
    y_resid = _residuals(design, imported)
    if np.linalg.norm(y_resid) <= 1e-9 * np.linalg.norm(imported):
        return np.zeros(candidates.shape[1])
    autocorr = max(y_resid[1:] @ y_resid[:-1] / (y_resid @ y_resid), 0)
    design, imported, candidates = (
        series[1:] - autocorr * series[:-1] for series in (design, imported, candidates)
    )
    y_resid = _residuals(design, imported)
    x_resid = _residuals(design, candidates)

    with np.errstate(divide="ignore", invalid="ignore"):
        sxx = (x_resid**2).sum(axis=0)
        share = y_resid @ x_resid / sxx
        fit_resid = y_resid[:, None] - x_resid * share
        ols_var = (
            (fit_resid**2).sum(axis=0) / (len(y_resid) - design.shape[1] - 1) / sxx
        )
        leverage = np.diag(design @ np.linalg.pinv(design))[:, None] + x_resid**2 / sxx
        jackknife_var = ((x_resid * fit_resid / (1 - leverage) / sxx) ** 2).sum(axis=0)
        std_error = np.sqrt(np.maximum(ols_var, jackknife_var))
        is_feasible = (share - 2 * std_error <= 1) & (
            sxx > 1e-9 * (candidates**2).sum(axis=0)
        )
        return np.where(is_feasible, np.nan_to_num(share / std_error), 0)


def _fit_pass_through_shares(
    imported: np.ndarray, direct: np.ndarray, third_country: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pass-through share and its t-value for each column of ``third_country``."""
    months = np.arange(MAX_LAG_MONTHS, len(imported))
    num_countries = third_country.shape[1]
    harmonics = [
        fn(months * cycles * np.pi / 6) for cycles in (1, 2) for fn in (np.cos, np.sin)
    ]
    design = np.column_stack(
        [months**0, months, *harmonics, _lag_matrix(direct[:, None])]
    )
    imported = imported[MAX_LAG_MONTHS:]
    candidates = _lag_matrix(third_country)
    selected = []
    shares = np.zeros(num_countries)
    t_values = np.zeros(num_countries)

    while num_countries and (dof := len(months) - design.shape[1] - 3) > 0:
        candidate_t = _candidate_t_values(design, imported, candidates)
        if student_t_sf(candidate_t.max(), dof) > alpha / candidates.shape[1]:
            break
        selected.append(candidate_t.argmax() % num_countries)
        t_values[selected[-1]] = max(t_values[selected[-1]], candidate_t.max())
        design = np.column_stack([design, candidates[:, candidate_t.argmax()]])
    if selected:
        coefficients = np.linalg.lstsq(
            _with_level_shift(design, imported), imported, rcond=None
        )[0]
        np.add.at(shares, selected, coefficients[-1 - len(selected) : -1])
    return shares.clip(0, 1), t_values


def _fit_lane(lane: pd.DataFrame, importer_name: str, alpha: float) -> pd.DataFrame:
    """Fit one lane, returning a row per third country and a zero-share row for the direct route."""
    months = range(lane.month.min(), lane.month.max() + 1)
    imported = (
        lane[lane.country.isna()]
        .set_index("month")
        .amount.reindex(months, fill_value=0.0)
    )
    exports = lane.dropna(subset="country").pivot(
        index="month", columns="country", values="amount"
    )
    exports = exports.reindex(months).fillna(0)
    is_fitted = bool(
        len(months) >= MIN_MONTHS and imported.any() and exports.to_numpy().any()
    )
    direct = exports.pop(importer_name) if importer_name in exports else imported * 0

    shares = t_values = np.zeros(exports.shape[1])
    if is_fitted:
        series = (flow.to_numpy(float) for flow in (imported, direct, exports))
        shares, t_values = _fit_pass_through_shares(*series, alpha)
    routes = [(importer_name, 0.0, 0.0), *zip(exports.columns, shares, t_values)]
    key = lane.exporter.iloc[0], lane.heading.iloc[0]
    return pd.DataFrame(
        [(*key, country, len(months), is_fitted, *fit) for country, *fit in routes]
    )


def _sum_by_lane(
    exports: DataFrame, imports: DataFrame, importer_name: str
) -> DataFrame:
    """Sum values by lane, month and destination, which is null for importer-reported rows.

    Exports with no destination only mark their lane as active: they count as direct exports of 0.
    """
    has_destination = F.isnotnull("country")
    exported = exports.withColumn(VALUE, F.when(has_destination, F.col(VALUE)))
    flows = exported.fillna(importer_name, "country").unionByName(
        imports, allowMissingColumns=True
    )
    keys = (
        hs_heading("hs6").alias("heading"),
        month_index("trade_date").alias("month"),
    )
    return checkpointed(sum_by(flows, "exporter", *keys, "country"))


def _fit_flows(
    sums: DataFrame, importer_name: str, alpha: float, *periods: str
) -> DataFrame:
    """Return ``sent_kusd``, the period's ``gap_kusd`` and the fit per lane, period and destination."""
    lanes = sums.select(
        *LANE_KEYS, "month", "country", F.col(VALUE).cast("double").alias("amount")
    )
    shares = lanes.groupBy(*LANE_KEYS).applyInPandas(
        lambda lane: _fit_lane(lane, importer_name, alpha), SHARES_SCHEMA
    )
    country = F.col("country")
    gap = difference(
        total(VALUE, country.isNull()), total(VALUE, country == importer_name)
    )
    # Also assign every row to the direct route, so that it exists in each period and holds the gap.
    routes = F.array_distinct(F.array_compact(F.array(country, F.lit(importer_name))))
    return (
        sums.withColumn("via", F.explode(routes))
        .groupBy(*LANE_KEYS, *periods, "via")
        .agg(total(VALUE, country == F.col("via")).alias("sent_kusd"), gap.alias("gap"))
        .withColumnRenamed("via", "country")
        .join(shares, [*LANE_KEYS, "country"])
        .withColumn(
            "gap_kusd",
            F.sum("gap")
            .over(Window.partitionBy(*LANE_KEYS, *periods))
            .cast(TOTAL_TYPE),
        )
    )


def _rerouted_amount(gap: Column, window: WindowSpec) -> Column:
    """Return exports times pass-through share, scaled down if the ``window`` total exceeds the gap."""
    exported = F.col("sent_kusd").cast("double")
    estimate = F.when(
        (exported > 0) & (gap > 0), F.col("pass_share") * exported
    ).otherwise(0.0)
    return estimate * F.least(F.try_divide(gap, F.sum(estimate).over(window)), F.lit(1))


def estimate_transit_shares(
    exports: DataFrame,
    imports: DataFrame,
    importer_name: str = IMPORTER_NAME,
    alpha: float = 0.01,
) -> DataFrame:
    """Estimate how much of each lane's gap is routed through each transit country.

    ``exports`` are reported by the exporters and ``imports`` by the importer, which appears in
    ``exports`` as ``importer_name``. The gap is reported imports in excess of direct exports. The
    total attributed never exceeds it, and ``unexplained_kusd`` is the remainder. A lane without
    rerouting has one row with a null ``country``. The false positive rate for such lanes is about
    ``alpha``, or a few times that when all flows are correlated. Names must match exactly, and
    exports without a destination are ignored.

    Lanes with fewer ``months`` need stronger evidence. With fewer than ``MIN_MONTHS``, or with data
    from only one side, no test is possible and ``is_fitted`` is false.
    """
    lane_window = Window.partitionBy(*LANE_KEYS)
    is_route = F.col("rerouted_kusd") > 0
    gap = F.greatest(F.col("gap_kusd").cast("double"), F.lit(0))
    explained = F.col("explained")
    return (
        _fit_flows(_sum_by_lane(exports, imports, importer_name), importer_name, alpha)
        .withColumn("rerouted_kusd", _rerouted_amount(gap, lane_window))
        .withColumn("explained", F.sum("rerouted_kusd").over(lane_window))
        .where(is_route | ((explained == 0) & (F.col("country") == importer_name)))
        .select(
            *LANE_KEYS,
            F.when(is_route, F.col("country")).alias("country"),
            F.when(is_route, F.col("sent_kusd").cast("double"))
            .otherwise(0)
            .alias("exported_kusd"),
            (100 * F.col("pass_share")).alias("transit_pct"),
            F.when(is_route, F.col("t_value")).alias("t_value"),
            "rerouted_kusd",
            gap.alias("gap_kusd"),
            F.greatest(gap - explained, F.lit(0)).alias("unexplained_kusd"),
            "months",
            "is_fitted",
        )
    )


def estimate_yearly_rerouting(
    exports: DataFrame,
    imports: DataFrame,
    importer_name: str = IMPORTER_NAME,
    alpha: float = 0.01,
) -> DataFrame:
    """Apply the fit from :func:`estimate_transit_shares` to each lane, year and destination.

    A destination's ``pass_share`` is constant across years. It is 0 for the direct route, which
    always has a row, and in lanes that could not be fitted. In a year with a positive gap, each
    destination is attributed that share of the exports it received, scaled down proportionally if
    the total exceeds the gap. ``unexplained_kusd`` is the remaining gap and may be negative.
    """
    year = F.floor(F.col("month") / 12).cast("int")
    sums = _sum_by_lane(exports, imports, importer_name).withColumn("trade_year", year)
    year_window = Window.partitionBy(*LANE_KEYS, "trade_year")
    gap = F.col("gap_kusd").cast("double")
    return (
        _fit_flows(sums, importer_name, alpha, "trade_year")
        .select(
            *LANE_KEYS,
            "trade_year",
            "country",
            "sent_kusd",
            "gap_kusd",
            "is_fitted",
            "pass_share",
        )
        .withColumn("rerouted_kusd", _rerouted_amount(gap, year_window))
        .withColumn("unexplained_kusd", gap - F.sum("rerouted_kusd").over(year_window))
    )
