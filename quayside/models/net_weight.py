"""Imputation of net weights that are missing from extracts.

A weight is estimated as the row's value divided by an expected price. The log price is the sum of
a product level, a partner premium and a time drift shared by all products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.periods import month_index
from quayside.operators.joins import materialize_for_join
from quayside.storage import checkpointed

# Histogram bin width, which sets the precision of each product's median log price.
MEDIAN_STEP = 1 / 16

# Shrink effects with little data towards 0, as if by one extra row or one extra year of months.
PARTNER_PRIOR_ROWS = 1
DRIFT_PRIOR = 144

ROW_COLUMNS = (
    "trade_date",
    "direction",
    "hs6",
    "country",
    "value_kusd",
    "net_weight_mt",
)


def _median_log_price(training: DataFrame) -> DataFrame:
    """Approximate each product's median log price with a histogram, shuffling only bin counts."""
    window = Window.partitionBy("hs6")
    reaches_median = F.sum("count").over(window.orderBy("step")) * 2 >= F.sum(
        "count"
    ).over(window)
    return (
        training.groupBy("hs6", F.rint(F.col("log_price") / MEDIAN_STEP).alias("step"))
        .count()
        .withColumn("reached", reaches_median)
        .filter("reached")
        .groupBy("hs6")
        .agg((F.min("step") * MEDIAN_STEP).alias("median"))
    )


def _aggregate_lane_statistics(training: DataFrame, max_deviation: float) -> DataFrame:
    """Aggregate the training rows into sufficient statistics per lane (product and partner)."""
    deviation = F.col("log_price") - F.col("median")
    clipped_deviation = F.greatest(
        F.least(deviation, F.lit(max_deviation)), F.lit(-max_deviation)
    )
    return (
        training.join(materialize_for_join(_median_log_price(training)), "hs6")
        .withColumn("excess", clipped_deviation)
        .groupBy("hs6", "country", "median")
        .agg(
            F.count("*").alias("rows"),
            F.avg("excess").alias("excess"),
            F.avg("month").alias("month"),
            F.regr_sxy("excess", "month").alias("covariation"),
            F.regr_sxx("excess", "month").alias("variation"),
        )
    )


def _row_weighted_mean(expr: Column, prior_rows: int = 0) -> Column:
    """Return an aggregate for the mean of ``expr`` across lanes, weighted by row count."""
    return F.sum(F.col("rows") * expr) / (F.sum("rows") + prior_rows)


def _with_estimate(
    to_predict: DataFrame, training: DataFrame, max_deviation: float
) -> DataFrame:
    lane_stats = checkpointed(_aggregate_lane_statistics(training, max_deviation))
    global_stats = lane_stats.agg(
        _row_weighted_mean(F.col("median") + F.col("excess")).alias("level"),
        _row_weighted_mean(F.col("month")).alias("month"),
        (F.sum("covariation") / (F.sum("variation") + DRIFT_PRIOR)).alias("slope"),
    ).first()
    if global_stats.level is None:
        return to_predict.withColumn("estimated_mt", F.lit(None).cast("double"))

    drift = (F.col("month") - global_stats.month) * global_stats.slope
    premium = F.coalesce("premium", F.lit(0.0))
    mean_excess = _row_weighted_mean(F.col("excess") - drift, PARTNER_PRIOR_ROWS)
    partners = materialize_for_join(
        lane_stats.groupBy("country").agg(mean_excess.alias("premium"))
    )
    products = (
        lane_stats.join(partners, "country", "left")
        .groupBy("hs6")
        .agg(
            _row_weighted_mean(
                F.col("median") + F.col("excess") - drift - premium
            ).alias("level")
        )
    )
    log_price = F.coalesce("level", F.lit(global_stats.level)) + premium + drift
    return (
        to_predict.join(materialize_for_join(products), "hs6", "left")
        .join(partners, "country", "left")
        .withColumn(
            "estimated_mt", F.col("value_kusd").cast("double") * F.exp(-log_price)
        )
    )


def impute_net_weight(
    fact: DataFrame, test_months: int = 6, max_deviation: float = 1.5
) -> DataFrame:
    """Impute the weight of every row with a positive value but no weight (``missing``).

    Rows with a weight in the last ``test_months`` months are held out of the fit and also estimated
    (``test``), so that accuracy can be measured.

    Weights reported in the wrong unit are off by a factor of 1,000. The fit therefore clips each log
    price to within ``max_deviation`` of its product's median.
    """
    has_weight = F.col("net_weight_mt") > 0
    last_month = fact.agg(F.max("trade_date")).first()[0]
    is_recent = F.col("trade_date") > F.add_months(F.lit(last_month), -test_months)
    eligible = fact.filter(F.col("value_kusd") > 0).withColumn(
        "month", month_index("trade_date")
    )
    training = eligible.filter(has_weight & ~is_recent).withColumn(
        "log_price", F.log("value_kusd") - F.log("net_weight_mt")
    )
    to_predict = eligible.filter(
        is_recent | ~has_weight | F.col("net_weight_mt").isNull()
    )
    row_kind = F.when(has_weight, "test").otherwise("missing").alias("row_kind")
    estimated = _with_estimate(to_predict, training, max_deviation)
    return estimated.select(*ROW_COLUMNS, row_kind, "estimated_mt")
