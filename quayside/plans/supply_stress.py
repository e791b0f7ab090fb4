"""Supply stress test: the shortfall if one supplier stops and all others return to their peak."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.defaults import FOCUS_LABELS
from quayside.functions.measures import difference, percent, total
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import filter_imports, drop_null_keys, latest_month
from quayside.schemas import TOTAL_TYPE
from quayside.storage import checkpointed

LANE_KEYS = ("hs6", "supplier")
CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)


def _supplier_capacities(fact: DataFrame, months: int, focus_name: str) -> DataFrame:
    """Return the current and peak rolling total over ``months`` months per code and supplier.

    Each monthly total yields two deltas: one when it enters the rolling window and one when it
    expires. The rolling total is evaluated at every delta, which also covers windows that end in a
    month without trade.
    """
    supplier = (
        F.when(F.col("is_focus"), focus_name)
        .otherwise(F.col("country"))
        .alias("supplier")
    )
    monthly_totals = checkpointed(
        sum_by(filter_imports(fact), "hs6", supplier, "trade_date")
    )
    expiry_month = F.add_months("trade_date", months)
    deltas = F.stack(F.lit(2), "trade_date", VALUE, expiry_month, -F.col(VALUE))
    rolling_total = (
        F.sum("step")
        .over(Window.partitionBy(*LANE_KEYS).orderBy("month"))
        .cast(TOTAL_TYPE)
    )
    return (
        drop_null_keys(monthly_totals, "supplier")
        .select(*LANE_KEYS, deltas.alias("month", "step"))
        .filter(F.col("month") <= latest_month(monthly_totals))
        .withColumn("moving", rolling_total)
        .groupBy(*LANE_KEYS)
        .agg(
            F.greatest(total("step"), F.lit(0)).alias("current_kusd"),
            F.greatest(F.max("moving"), F.lit(0)).alias("peak_kusd"),
        )
    )


def _with_replacements(suppliers: DataFrame) -> DataFrame:
    """Add ``replacements``: the fewest other suppliers whose spare capacity covers each supplier.

    ``mark`` is the cumulative spare capacity within a code, largest first. Each supplier's required
    capacity is sorted together with these thresholds and the ones below it are counted, which
    avoids a self-join. If the requirement would draw on the supplier's own spare capacity, that
    amount is added to the requirement and the supplier is excluded from the count.
    """
    uses_own_spare = F.col("mark") - F.col("spare") < F.col("current_kusd")
    required_capacity = F.when(uses_own_spare, F.col("peak_kusd")).otherwise(
        F.col("current_kusd")
    )
    amount_window = (
        Window.partitionBy("hs6")
        .orderBy("amount", "is_mark")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    replacement_count = (
        F.sum("is_mark").over(amount_window) + 1 - uses_own_spare.cast("int")
    )
    return (
        suppliers.select(
            "*",
            F.posexplode(F.array(required_capacity, "mark")).alias("is_mark", "amount"),
        )
        .withColumn("replacements", replacement_count.cast("int"))
        .filter(F.col("is_mark") == 0)
    )


def supplier_loss_stress(
    fact: DataFrame, months: int = 12, focus_name: str = FOCUS_LABELS[0]
) -> DataFrame:
    """Return the import shortfall per code if each current supplier were lost.

    Spare capacity is a supplier's peak rolling total over ``months`` months minus its current one,
    which ends at the fact table's latest import month. Negative totals are clamped to 0. Former
    suppliers also contribute spare capacity. All spellings of the focus supplier are normalized to
    ``focus_name``, and rows without a partner are dropped. ``shortfall_pct`` is relative to the
    code's current imports. ``replacements_needed`` is the minimum number of suppliers that cover
    the loss, or null if their combined spare capacity is insufficient.

    The windows run over aggregated rows: monthly deltas per supplier, or suppliers per code.
    """
    code_window = Window.partitionBy("hs6")
    current_value = F.col("current_kusd")
    cumulative_window = code_window.orderBy(F.desc("spare"), "supplier").rowsBetween(
        *CUMULATIVE_FRAME
    )
    suppliers = (
        _supplier_capacities(fact, months, focus_name)
        .withColumn("spare", difference("peak_kusd", current_value))
        .withColumns(
            {
                "mark": F.sum("spare").over(cumulative_window).cast(TOTAL_TYPE),
                "others_spare_kusd": difference(
                    F.sum("spare").over(code_window).cast(TOTAL_TYPE), "spare"
                ),
                "code_kusd": F.sum(current_value).over(code_window).cast(TOTAL_TYPE),
            }
        )
    )
    shortfall = F.greatest(difference(current_value, "others_spare_kusd"), F.lit(0))
    return (
        _with_replacements(suppliers)
        .filter(current_value > 0)
        .select(
            *LANE_KEYS,
            current_value,
            "peak_kusd",
            "others_spare_kusd",
            shortfall.alias("shortfall_kusd"),
            percent(shortfall, "code_kusd").alias("shortfall_pct"),
            F.when(shortfall == 0, F.col("replacements")).alias("replacements_needed"),
        )
    )
