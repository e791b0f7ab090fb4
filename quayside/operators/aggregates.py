"""Aggregation helpers for sums and shares.

Sums keep their measure's column name, so any operator on fact rows also works on aggregated rows.
Partial aggregation runs before the shuffle, which is why a skewed key costs no more than any
other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import to_rounded_millions, percent, total

VALUE = "value_kusd"
WEIGHT = "net_weight_mt"
MEASURES = {"value": VALUE, "weight": WEIGHT}


def sum_by(
    df: DataFrame, *keys: Column | str, measures: Sequence[str] = (VALUE,)
) -> DataFrame:
    """Group by ``keys`` and sum each measure."""
    return df.groupBy(*keys).agg(*(total(name).alias(name) for name in measures))


def focus_share(df: DataFrame, *keys: str, also: Sequence[Column] = ()) -> DataFrame:
    """Compute ``total_kusd``, ``focus_kusd`` and ``focus_pct`` (null if the total is 0) per key.

    Both sums and any extra aggregates in ``also`` are computed in a single pass.
    """
    return (
        df.groupBy(*keys)
        .agg(
            total(VALUE).alias("total_kusd"),
            total(VALUE, F.col("is_focus")).alias("focus_kusd"),
            *also,
        )
        .withColumn("focus_pct", percent("focus_kusd", "total_kusd"))
    )


def earliest_labels(*labels: str) -> Column:
    """Aggregate to a struct of ``labels`` from the earliest row, breaking ties by smallest label.

    Spark uses sort-based aggregation here, so apply it to aggregated data rather than fact rows.
    """
    return F.min(F.struct("trade_date", *labels))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their occurrence count as ``copies``. Nulls compare as equal."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def sum_with_code_list(df: DataFrame, *keys: str) -> DataFrame:
    """Sum both measures per key, adding the value in millions and sorted, comma-separated codes."""
    per_code = sum_by(df, *keys, "hs_code", measures=(VALUE, WEIGHT))
    return (
        per_code.groupBy(*keys)
        .agg(
            total(VALUE).alias(VALUE),
            total(WEIGHT).alias(WEIGHT),
            F.array_join(F.sort_array(F.collect_list("hs_code")), ", ").alias(
                "hs_codes"
            ),
        )
        .withColumn("value_usd_m", to_rounded_millions(VALUE))
    )


def unpivot_columns(columns: Mapping[str, Column | str]) -> Column:
    """Return a generator column that emits one (label, value) row for each of ``columns``.

    ``DataFrame.unpivot`` is equivalent, but downstream generated code can fail to compile.
    """
    stack_args = (
        arg for label, column in columns.items() for arg in (F.lit(label), column)
    )
    return F.stack(F.lit(len(columns)), *stack_args)


def unpivot_measures(df: DataFrame) -> DataFrame:
    """Unpivot each row into two, with ``measure`` (``value`` or ``weight``) and ``amount``."""
    return df.select("*", unpivot_columns(MEASURES).alias("measure", "amount")).drop(
        VALUE, WEIGHT
    )
