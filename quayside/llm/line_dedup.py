"""Boilerplate removal: drop lines that appear on many sites.

A HyperLogLog sketch estimates each line's distinct site count. Sketches are merged before the
shuffle, so a line that appears in every document costs one small sketch per task. Exact counts are
computed only for estimates too close to the threshold to trust. Lines are shuffled as 128-bit
hashes.

The boilerplate hashes are then broadcast, so the texts are cleaned without a shuffle. If there are
too many hashes to broadcast, the documents are instead joined with the line positions to remove.
"""

import math
from hashlib import md5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import utf8_bytes, let, unique_column_name
from quayside.llm.tables import use_small_batches
from quayside.operators.joins import broadcast_if_small, fits_broadcast, join_summary
from quayside.storage import checkpointed

# Low enough for a corpus with few sources. Lines on only 2-3 sites are mostly from copied articles.
MIN_SITES = 4

LINE_WHITESPACE = " \t\r\x0b\x0c"

# Estimates within this many standard errors of the threshold are verified with an exact count.
DOUBT = 6


def _sortable_document_key(site: str) -> Column:
    """Build a document key that tolerates null or duplicate ids. Null ids sort last."""
    content_hash = F.xxhash64("text", F.isnull(site), site).alias("content")
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", content_hash)


def _explode_line_hashes(docs: DataFrame, site: str) -> DataFrame:
    """Return ``doc, site, position, line_hash`` for each non-blank line."""
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    trimmed_line = F.btrim("line", F.lit(LINE_WHITESPACE))
    return (
        docs.select(
            _sortable_document_key(site).alias("doc"), F.col(site).alias("site"), "text"
        )
        .select("doc", "site", lines)
        .filter(trimmed_line != "")
        .select(
            "doc", "site", "position", F.unhex(F.md5(trimmed_line)).alias("line_hash")
        )
    )


def _find_boilerplate(lines: DataFrame, min_sites: int, sketch_bits: int) -> DataFrame:
    """Return each ``line_hash`` on at least ``min_sites`` sites, with its ``first`` document."""
    margin = math.ceil(DOUBT * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    # Hash the site so that nulls and empty strings are counted; the sketch would ignore them.
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits))
    site_estimates = lines.groupBy("line_hash").agg(
        estimate.alias("estimate"), F.min("doc").alias("first")
    )
    candidates = checkpointed(
        site_estimates.filter(F.col("estimate") >= min_sites - margin)
    )
    borderline = candidates.filter(F.col("estimate") <= min_sites + margin).select(
        "line_hash"
    )
    false_positives = (
        join_summary(
            lines.select("line_hash", "site"),
            broadcast_if_small(borderline),
            ["line_hash"],
        )
        .groupBy("line_hash")
        .agg(F.count_distinct(F.struct("site")).alias("sites"))
        .filter(F.col("sites") < min_sites)
    )
    return checkpointed(
        candidates.join(false_positives, "line_hash", "anti").drop("estimate")
    )


def _lookup_boilerplate_positions(
    boilerplate: DataFrame, site: str, keep_first: bool
) -> Column:
    """Find each row's boilerplate line positions by broadcast lookup; null if there are none."""
    use_small_batches(boilerplate)
    lookup_columns = (
        boilerplate.select("line_hash", F.xxhash64("first")).toArrow().to_pydict()
    )
    broadcast_lookup = boilerplate.sparkSession.sparkContext.broadcast(
        dict(zip(*lookup_columns.values()))
    )

    @F.arrow_udf("array<int>")
    def find_positions(texts: pa.Array, doc_hashes: pa.Array) -> pa.Array:
        first_docs = broadcast_lookup.value
        whitespace = LINE_WHITESPACE.encode()
        matches = []
        for text, doc_hash in zip(texts.to_pylist(), doc_hashes.to_pylist()):
            hashes = (
                md5(line.strip(whitespace)).digest() for line in text.split(b"\n")
            )
            matches.append(
                [
                    i
                    for i, line_hash in enumerate(hashes)
                    if first_docs.get(line_hash, doc_hash) != doc_hash
                ]
            )
        return pa.array(
            [positions or None for positions in matches], pa.list_(pa.int32())
        )

    doc_hash = (
        F.xxhash64(_sortable_document_key(site))
        if keep_first
        else F.lit(None).cast("long")
    )
    # Mark the UDF nondeterministic so that a filter on the cleaned text does not re-evaluate it.
    return find_positions.asNondeterministic()(utf8_bytes(), doc_hash)


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split("text", "\n"), join_remaining_lines)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
    count_as: str = "removed_lines",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``.

    The ``count_as`` column holds the number of lines removed from each row. Lines are split on line
    feeds and trimmed before comparison. Blank lines and lines repeated within only one site are
    kept. With ``keep_first``, each boilerplate line is kept in the document with the lowest id, so
    one copy of a widely syndicated article is retained. Null ids sort last, and ties are broken by
    a hash of text and site. Each sketch has ``2**sketch_bits`` registers.

    Every row is returned, even if its text becomes empty; null text stays null. A null site counts
    as one site. Rows with null or duplicate ids are cleaned normally. Texts are never truncated.
    An existing ``count_as`` column is overwritten, other columns pass through, and empty input
    produces empty output.
    """
    lines = checkpointed(_explode_line_hashes(docs, site))
    boilerplate = _find_boilerplate(lines, min_sites, sketch_bits)
    key_col = unique_column_name(docs, "doc")
    positions_col = unique_column_name(docs, "positions")
    if fits_broadcast(boilerplate):
        annotated = docs.withColumn(
            positions_col, _lookup_boilerplate_positions(boilerplate, site, keep_first)
        )
    else:
        matches = join_summary(lines, boilerplate, ["line_hash"])
        matches = (
            matches.filter(F.col("doc") != F.col("first")) if keep_first else matches
        )
        removals = (
            matches.groupBy("doc")
            .agg(F.collect_set("position"))
            .toDF(key_col, positions_col)
        )
        annotated = docs.withColumn(key_col, _sortable_document_key(site)).join(
            checkpointed(removals), key_col, "left"
        )

    is_unchanged = F.col(positions_col).isNull()
    text = F.when(is_unchanged, F.col("text")).otherwise(
        _remove_lines(F.col(positions_col))
    )
    removed_count = (
        F.when(is_unchanged, 0).otherwise(F.size(positions_col)).cast("long")
    )
    return annotated.withColumns({"text": text, count_as: removed_count}).drop(
        key_col, positions_col
    )
