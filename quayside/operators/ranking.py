"""Ranking and top-k selection.

Rows are ranked by descending amount with ties broken by ascending key, so ranks are unique. Ranks
are computed on aggregates with one row per key, never on raw fact rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import difference
from quayside.operators.aggregates import VALUE, sum_by
from quayside.operators.filters import drop_null_keys
from quayside.operators.ordering import with_row_number, with_group_row_numbers
from quayside.schemas import TOTAL_TYPE


def _ranking_sort_keys(key: str, amount: str) -> list[Column]:
    """Return ascending sort keys for a ranking. Null keys sort last, regardless of amount."""
    return [F.col(key).isNull(), -F.col(amount), F.col(key)]


def with_ranks(
    totals: DataFrame, within: Sequence[str], key: str, **amounts: str
) -> DataFrame:
    """Rank keys from 1 within each group. ``amounts`` maps each output column to its measure."""
    orderings = {
        output_col: _ranking_sort_keys(key, amount)
        for output_col, amount in amounts.items()
    }
    return with_group_row_numbers(totals, within, orderings)


def argmax(key: str, amount: str = VALUE, where: Column | None = None) -> Column:
    """Aggregate to a struct with the top ``key`` and its ``amount``, or null if no row qualifies."""
    is_eligible = (
        F.col(key).isNotNull() if where is None else F.col(key).isNotNull() & where
    )
    return F.min(F.when(is_eligible, F.struct(-F.col(amount), key, amount)))


def top_k(
    totals: DataFrame,
    key: str,
    k: int,
    *,
    within: Sequence[str] = (),
    amount: str = VALUE
) -> DataFrame:
    """Return the top ``k`` non-null keys by ``amount``, overall or per group, with their ``rank``.

    In both cases, each task emits only its local top ``k``.
    """
    sort_keys = _ranking_sort_keys(key, amount)
    if within:
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_keys))
        ranked = totals.withColumn("rank", rank).filter(F.col("rank") <= k)
    else:
        ranked = with_row_number(totals.orderBy(*sort_keys).limit(k), sort_keys, "rank")
    return ranked.filter(F.col(key).isNotNull())


def keep_top_keys(totals: DataFrame, key: str, k: int) -> DataFrame:
    """Keep rows for the top ``k`` keys by total value."""
    totals = drop_null_keys(totals, key)
    return totals.join(F.broadcast(top_k(sum_by(totals, key), key, k).select(key)), key)


def bucket_partners(
    totals: DataFrame,
    top_partners: DataFrame,
    k: int,
    others_label: str,
    *,
    within: Sequence[str] = ()
) -> DataFrame:
    """Add ``partner`` and ``display_order`` from each top partner's name and rank.

    All remaining partners get ``others_label`` and sort last.
    """
    join_keys = [*within, "country"]
    return (
        totals.join(top_partners.select(*join_keys, "rank"), join_keys, "left")
        .withColumn("partner", F.nvl2("rank", "country", F.lit(others_label)))
        .withColumn("display_order", F.coalesce("rank", F.lit(k + 1)))
        .drop("rank")
    )


def partner_mix(
    df: DataFrame,
    period_col: str,
    k: int,
    others_label: str,
    *,
    within: Sequence[str] = ()
) -> DataFrame:
    """Sum value per period for the all-time top ``k`` partners, with one bucket for the rest.

    Totals are preserved. A country whose name equals ``others_label`` occupies a rank but is
    counted in that bucket.
    """
    totals = sum_by(df, *within, period_col, "country")
    top_partners = top_k(
        sum_by(totals, *within, "country"), "country", k, within=within
    )
    top_partners = top_partners.filter(F.col("country") != others_label)
    bucketed = bucket_partners(totals, top_partners, k, others_label, within=within)
    return sum_by(bucketed, *within, period_col, "partner", "display_order")


def with_stack_offsets(
    series: DataFrame, within: Sequence[str], amount: str
) -> DataFrame:
    """Add the stacked bar segment bounds ``stack_lo`` and ``stack_hi``, in ``display_order``."""
    window = Window.partitionBy(*within).orderBy("display_order")
    running_total = (
        F.sum(amount)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast(TOTAL_TYPE)
    )
    return series.select(
        "*",
        difference(running_total, amount).alias("stack_lo"),
        running_total.alias("stack_hi"),
    )
