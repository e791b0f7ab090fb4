"""Bloom filters stored as DataFrames, built by an aggregation and probed by a join.

These are blocked Bloom filters (Putze, Sanders and Singler, 2007): a digest maps to one block,
stored as one row, and sets two bits in each of its words. Only the prefilter has to fit in memory,
so other filters can be any size. Input rows need a 64-bit ``digest`` column and a ``blocks`` column
with their filter's block count.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_summary, materialize_for_join

WORD_COLUMNS = tuple(f"word{i}" for i in range(8))

# Keeps the false positive rate below 1 in 100,000.
BITS_PER_DIGEST = 32

# The prefilter is broadcast, so cap its block count: 32 MB, enough for 8 million digests.
PREFILTER_BLOCKS = 2**19


def required_blocks(num_digests: int) -> int:
    """Return the number of blocks needed to hold ``num_digests`` digests."""
    return max(math.ceil(num_digests * BITS_PER_DIGEST / (64 * len(WORD_COLUMNS))), 1)


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.pmod("digest", "blocks"))


def _bit_mask(word: str) -> Column:
    word_hash = F.xxhash64("digest", F.lit(WORD_COLUMNS.index(word)))
    positions = (
        F.shiftright(word_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    return first_bit.bitwiseOR(second_bit)


def _might_contain() -> Column:
    return reduce(
        and_,
        (
            F.col(word).bitwiseAND(_bit_mask(word)) == _bit_mask(word)
            for word in WORD_COLUMNS
        ),
    )


def build_filters(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one Bloom filter per group, returning ``keys``, ``block`` and the word columns."""
    words = (F.bit_or(_bit_mask(word)).alias(word) for word in WORD_COLUMNS)
    return _with_block(df).groupBy(*keys, "block").agg(*words)


def probe_filters(df: DataFrame, filters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows that pass the Bloom filter for their ``keys``, including any false positives."""
    probed = join_summary(
        filters, materialize_for_join(_with_block(df)), [*keys, "block"]
    )
    return probed.filter(_might_contain()).select(df.columns)


def bloom_prefilter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Return rows of ``probe_df`` whose digest may be in ``build_df``, without shuffling them.

    ``build_df`` should be checkpointed. An over-capacity filter yields more false positives, but
    never false negatives.
    """
    num_blocks = F.lit(min(required_blocks(build_df.count()), PREFILTER_BLOCKS))
    bloom_filter = build_filters(build_df.withColumn("blocks", num_blocks), [])
    probed = _with_block(probe_df.withColumn("blocks", num_blocks)).join(
        F.broadcast(bloom_filter), "block"
    )
    return probed.filter(_might_contain()).select(probe_df.columns)
