"""Mix sources to target weights using Pareto order sampling.

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4 is
sampled without replacement (Rosén, "On sampling with probability proportional to size", 1997):
documents are ranked by their random odds divided by their inclusion odds, and the lowest ranks are
selected. Unlike with independent draws, the sample size is fixed in advance.

The allocation is computed on a table of document sizes and reduces to one sampling rule per source.
The texts are then only filtered and replicated within their partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import word_count
from quayside.llm.tables import with_exclusive_prefix_sum
from quayside.operators.joins import (
    broadcast_if_small,
    join_summary,
    materialize_for_join,
)
from quayside.operators.ordering import with_group_row_numbers
from quayside.storage import checkpointed


class MixConfig(NamedTuple):
    """Budget and sampling settings for a source mix.

    The mix contains ``budget`` times the corpus word count, with at most ``max_copies`` copies of
    any document. A document's inclusion probability is proportional to its size raised to
    ``length_power``, capped at 1; a power of 0 gives uniform probabilities.

    By default the sample size is fixed at its expected word count, which best matches the target.
    With ``fixed_count`` it is fixed at its expected document count, and the word count varies.
    """

    budget: float = 1.5
    max_copies: int = 2
    length_power: float = 0.5
    fixed_count: bool = False
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order, nulls last."""
    order = [F.col("source").isNull(), F.col("source")]
    ranked = with_group_row_numbers(
        docs.select("source").distinct(), [], {"rank": order}
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), (F.col("rank") - 1) % len(cycle)
    )
    return ranked.select("source", weight.alias("weight"))


def _with_size_and_draw(
    docs: DataFrame, config: MixConfig, passthrough: Column
) -> DataFrame:
    """Select ``passthrough``, ``source``, ``size`` and a ``draw`` that is uniform on (0, 1)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    draw = ((hash_bits + 0.5) / 2**52).alias("draw")
    return docs.select(passthrough, "source", word_count().alias("size"), draw)


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    weight = F.greatest(F.sum(F.col("weight").cast("double")), F.lit(0.0)).alias(
        "weight"
    )
    sources = checkpointed(
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), weight)
        .dropna(subset="source_size")
    )
    cap = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(F.col("weight") * words_per_weight, cap).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = next_words_per_weight


def _sampling_weight(config: MixConfig) -> Column:
    """Return the weight that a document's inclusion probability is proportional to."""
    return F.when(F.col("size") > 0, F.pow("size", config.length_power))


def _inclusion_probability(config: MixConfig) -> Column:
    return F.least(F.zeroifnull(F.col("scale") * _sampling_weight(config)), F.lit(1.0))


def _pareto_rank(config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds: 0 at probability 1, null at probability 0."""
    probability = _inclusion_probability(config)
    draw = F.col("draw")
    return draw / (1 - draw) * F.try_divide(1 - probability, probability)


def _build_sampling_designs(
    sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``whole`` (full copies), ``rest`` (words left to sample) and ``scale`` to ``targets``.

    The scale converts sampling weights to inclusion probabilities whose expected word count equals
    ``rest``. Assuming all documents above a size threshold have probability 1, it is the solution
    of a linear equation. A wrong threshold underestimates the scale, so the maximum is correct.
    """
    full_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_copies * F.col("source_size")
    targets = targets.withColumns({"whole": full_copies, "rest": remainder})
    words_by_size = sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    cumulative_window = Window.partitionBy("source").orderBy("size")
    guaranteed_words = F.col("source_size") - F.sum("words").over(cumulative_window)
    weighted_words = F.sum(F.col("words") * _sampling_weight(config)).over(
        cumulative_window
    )
    return (
        join_summary(words_by_size, broadcast_if_small(targets), ["source"])
        .withColumn(
            "scale", F.try_divide(F.col("rest") - guaranteed_words, weighted_words)
        )
        .groupBy(*targets.columns)
        .agg(F.greatest(F.max("scale"), F.lit(0.0)).alias("scale"))
    )


def _build_sampling_rules(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's sampling design with ``cutoff``, the highest Pareto rank sampled."""
    designs = checkpointed(
        _build_sampling_designs(
            sizes, _allocate_source_targets(sizes, weights, config), config
        )
    )
    sizes_with_design = join_summary(sizes, broadcast_if_small(designs), ["source"])
    ranked = sizes_with_design.select(
        "source", "size", "rest", "draw", _pareto_rank(config).alias("rank")
    )
    if config.fixed_count:
        sample_counts = sizes_with_design.groupBy("source").agg(
            F.rint(F.sum(_inclusion_probability(config))).alias("rest")
        )
        unit_sizes = ranked.drop("rest").withColumn("size", F.lit(1))
        ranked = join_summary(
            unit_sizes, materialize_for_join(sample_counts), ["source"]
        )
    # Duplicate rows share a draw. Pre-aggregate them to sample them as a unit and avoid range skew.
    grouped_by_draw = ranked.dropna(subset="rank").groupBy(
        "source", "rest", "rank", "draw"
    )
    ranked = grouped_by_draw.agg(F.sum("size").alias("size"))
    cutoffs = (
        with_exclusive_prefix_sum(
            ranked, ["source"], ["rank", "draw"], "size", "before"
        )
        .filter(F.col("before") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("rank").alias("cutoff"))
    )
    return materialize_for_join(join_summary(designs, cutoffs, ["source"], "left"))


def _with_copies(sizes: DataFrame, rules: DataFrame, config: MixConfig) -> DataFrame:
    extra_copy = F.when(_pareto_rank(config) <= F.col("cutoff"), 1).otherwise(0)
    return join_summary(sizes, rules, ["source"]).withColumn(
        "copies", F.col("whole") + extra_copy
    )


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's copy count: ``doc_id, source, size, source_size, target, copies``.

    Sizes are in words, and ``weights`` has ``source`` and ``weight`` columns. Unless
    ``fixed_count`` is set, each source's selected word count is within half a document of its
    target. The result is deterministic.

    Null text has zero words, and null is treated as a regular source. Multiple weights for a source
    are summed, and a source without a positive weight contributes nothing. Rows with the same id
    and text are all counted but sampled together, so they act as one document for the bound above.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    sizes = checkpointed(_with_size_and_draw(docs, config, F.col("doc_id")))
    allocated = _with_copies(
        sizes, _build_sampling_rules(sizes, weights, config), config
    )
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`allocate_copies` assigns."""
    rules = _build_sampling_rules(
        checkpointed(_with_size_and_draw(docs, config, F.col("doc_id"))),
        weights,
        config,
    )
    allocated = _with_copies(
        _with_size_and_draw(docs, config, F.struct("*").alias("doc")), rules, config
    )
    # A plain explode would make Spark infer a filter that recomputes the word count.
    copy_flag = F.explode_outer(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return (
        allocated.select("doc", copy_flag.alias("taken"))
        .filter("taken")
        .select("doc.*")
    )
