"""Change point detection for level shifts in monthly trade by direction, product and partner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.directions import has_direction
from quayside.functions.periods import month_index
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import drop_null_partners
from quayside.plans.trends import LANE_KEYS
from quayside.storage import checkpointed

# Gains within this relative tolerance are treated as tied, to allow for floating-point error.
TIE_TOLERANCE = 1e-14


def _candidate_splits(monthly_totals: DataFrame, min_months: int) -> DataFrame:
    """Return each lane's candidate split points, with ``early_months`` and ``early_sum``.

    Between consecutive months with trade, the prefix sum is constant and the gain is convex in the
    number of months before the split. Only the endpoints of each such interval need to be
    evaluated, so months without trade never have to be filled in.
    """
    month_position = month_index("trade_date") - month_index("first_date") + 1
    # Safe to broadcast: one row per direction.
    date_ranges = (
        monthly_totals.groupBy("direction")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("trade_date"),
        )
        .select("direction", "first_date", month_position.alias("all_months"))
    )
    lane_window = Window.partitionBy(*LANE_KEYS)
    ordered_window = lane_window.orderBy("trade_date")
    lane_months = drop_null_partners(monthly_totals).join(
        F.broadcast(date_ranges), "direction"
    )
    lane_stats = lane_months.withColumns(
        {
            "through": F.sum(VALUE).over(ordered_window),
            "previous": F.lag(month_position, 1, 0).over(ordered_window),
            "next": F.coalesce(
                F.lead(month_position).over(ordered_window), F.col("all_months") + 1
            ),
            "all_sum": F.sum(VALUE).over(lane_window),
            "variance": F.var_pop(VALUE).over(lane_window),
            "months_present": F.count("*").over(lane_window).cast("int"),
        }
    )
    min_split = F.lit(min_months)
    max_split = F.col("all_months") - min_months
    months_before = F.col("early_months")
    sum_before = F.col("through") - F.when(
        months_before < month_position, F.col(VALUE)
    ).otherwise(0)
    return (
        lane_stats.withColumn(
            "early_months",
            F.explode(
                F.array(min_split, month_position - 1, month_position, max_split)
            ),
        )
        .filter(
            months_before.between(min_split, max_split)
            & months_before.between(F.col("previous"), F.col("next") - 1)
        )
        .withColumn("early_sum", sum_before)
    )


def detect_level_shifts(fact: DataFrame, min_months: int = 6) -> DataFrame:
    """Find each lane's best least-squares split into two segments of at least ``min_months``.

    A lane's series spans the full date range of its direction, with missing months treated as 0.
    Ties resolve to the earliest split. Lanes whose segment means are equal at every split are
    excluded. ``explained_pct`` is the percentage of variance explained by the split.
    """
    monthly_totals = checkpointed(
        sum_by(fact.filter(has_direction()), *LANE_KEYS, "trade_date")
    )
    months_before = F.col("early_months")
    total_months = F.col("all_months")
    sum_before, lane_total = (
        F.col(name).cast("decimal(26,3)") for name in ("early_sum", "all_sum")
    )
    contrast = (sum_before * total_months - lane_total * months_before).cast("double")
    # Total sum of squares (SS) = SS within months with trade + SS between those and missing months.
    months_present = F.col("months_present")
    between_ss = (
        lane_total.cast("double") ** 2
        * (total_months - months_present)
        / months_present
        / total_months
    )
    total_ss = F.col("variance") * months_present + between_ss
    gain = F.col("gain")
    lane_window = Window.partitionBy(*LANE_KEYS)
    return (
        _candidate_splits(monthly_totals, min_months)
        .withColumn(
            "gain",
            contrast
            * contrast
            / total_months
            / months_before
            / (total_months - months_before),
        )
        .filter(gain > 0)
        .withColumn(
            "is_best", gain >= F.max(gain).over(lane_window) * (1 - TIE_TOLERANCE)
        )
        .filter("is_best")
        .withColumn("place", F.row_number().over(lane_window.orderBy(months_before)))
        .filter(F.col("place") == 1)
        .select(
            *LANE_KEYS,
            F.add_months("first_date", months_before).alias("shift_date"),
            "months_present",
            (sum_before.cast("double") / months_before).alias("before_avg_kusd"),
            (
                (lane_total - sum_before).cast("double")
                / (total_months - months_before)
            ).alias("after_avg_kusd"),
            (100 * gain / total_ss).alias("explained_pct"),
        )
    )
