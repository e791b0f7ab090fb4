"""Prediction of a tracked product code from a record's description.

A description seen in training gets its most frequent code. Others are classified by character
n-grams, which need no word boundaries: each n-gram votes for its most frequent code, weighted by
confidence. The cost therefore scales with total text length, with no pairwise comparisons.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import strip
from quayside.operators.joins import join_summary
from quayside.operators.ranking import argmax
from quayside.storage import checkpointed

TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
NGRAM_SIZES = (2, 3, 4, 5)

# Confidence is raised to this power so that one distinctive n-gram outweighs many ambiguous ones.
VOTE_POWER = 4


def _explode_char_ngrams(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per distinct character n-gram (``run``) and drop it."""
    ngrams = (
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in NGRAM_SIZES
    )
    return texts.withColumn("run", F.explode(F.array_distinct(F.concat(*ngrams)))).drop(
        "text"
    )


def _select_best_code(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Select the ``hs6`` with the highest total ``score`` per key as its ``suggestion``."""
    sums = scores.groupBy(*keys, "hs6").agg(F.sum("score").alias("score"))
    return sums.groupBy(*keys).agg(argmax("hs6", "score")["hs6"].alias("suggestion"))


def _compute_ngram_votes(examples: DataFrame) -> DataFrame:
    """Return each n-gram's top code and vote ``score``, an integer so that sums are exact."""
    top_code = argmax("hs6", "count")
    confidence = top_code["count"] / (F.sum("count") + 1)
    return (
        _explode_char_ngrams(examples.select("text", "hs6"))
        .groupBy("run", "hs6")
        .count()
        .groupBy("run")
        .agg(
            top_code["hs6"].alias("hs6"),
            F.ceil(confidence**VOTE_POWER * 1e9).alias("score"),
        )
    )


def _prepare_descriptions(records: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Select the records for training or prediction, with their trimmed ``text`` and its hash."""
    row_kind = (
        F.when(
            F.col("is_tracked") & (F.col("arrived_at") < F.lit(training_cutoff)),
            "training",
        )
        .when(F.col("is_tracked"), "test")
        .when(F.coalesce("hs6", F.lit("")) == "", "missing")
    )
    return (
        records.withColumn("text", strip("description"))
        .withColumn("row_kind", F.when(F.col("text") != "", row_kind))
        .filter(F.col("row_kind").isNotNull())
        .select("source_file", "row_idx", "row_kind", "hs6", "text")
        .withColumn("text_id", F.unhex(F.sha2("text", 256)))
    )


def suggest_codes(
    records: DataFrame, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a code for each record that has a description but no code (``missing``).

    ``records`` must be harmonized and include product columns. Tracked records that arrived before
    ``training_cutoff`` are the training set; later ones get a suggestion for evaluation (``test``).
    """
    descriptions = checkpointed(_prepare_descriptions(records, training_cutoff))
    to_predict = descriptions.filter(F.col("row_kind") != "training")
    examples = (
        descriptions.filter(F.col("row_kind") == "training")
        .groupBy("text_id", "text", "hs6")
        .agg(F.count("*").alias("score"))
    )

    known_codes = _select_best_code(examples, ["text_id"])
    unseen = (
        to_predict.select("text_id", "text")
        .distinct()
        .join(known_codes, "text_id", "left_anti")
    )
    votes = join_summary(
        _explode_char_ngrams(unseen), _compute_ngram_votes(examples), ["run"]
    )
    ngram_codes = _select_best_code(votes, ["text_id"])
    most_frequent_code = _select_best_code(examples, []).scalar()
    return join_summary(
        to_predict, known_codes.unionByName(ngram_codes), ["text_id"], "left"
    ).select(
        "source_file",
        "row_idx",
        "row_kind",
        F.when(F.col("row_kind") == "test", F.col("hs6")).alias("actual_hs6"),
        F.coalesce("suggestion", most_frequent_code).alias("suggested_hs6"),
    )
