"""Near-duplicate text detection using SimHash and meet-in-the-middle matching.

Two fingerprints are within Hamming distance ``2r`` if and only if some variant is within distance
``r`` of both. Each distinct fingerprint therefore emits the variants in its Hamming ball, the
variants are shuffled, and fingerprints that share a variant are linked.

A ball of radius 2 has 2,081 variants, which would be more data than the text itself, so variants
are shuffled in compressed form. A variant's bucket is the XOR of its ``width``-bit slices, and one
``(bucket, fingerprint)`` row represents all variants of that fingerprint in that bucket: 79 rows
per fingerprint at width 12. The task that receives a bucket expands the variants and finds matches.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.chunks import WHOLE_BYTES, word_chunks
from quayside.llm.columns import WORD, utf8_bytes, document_key, unique_column_name
from quayside.llm.graph import EDGE_SCHEMA, components, reduce_to_stars
from quayside.llm.tables import use_small_batches
from quayside.operators.joins import (
    broadcast_if_small,
    join_summary,
    materialize_for_join,
)
from quayside.storage import checkpointed

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
WORD_PATTERN = re.compile(WORD.encode())

MIN_WIDTH = 12

# Approximate limit on variants buffered per task. Buckets are sized to average a quarter of this.
MAX_BUFFERED_VARIANTS = 2**21

# Odd multiplier that mixes the differences between variants into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the shingle hashes, as a signed long."""
    text = text.lower()
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    is_long = len(text) > WHOLE_BYTES
    for words, _ in (
        word_chunks(WORD_PATTERN, text, shingle_words - 1)
        if is_long
        else [(text.split(), 0)]
    ):
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return np.packbits(bit_counts > num_shingles // 2).view("<i8").item()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text, lowercasing A-Z and splitting on ASCII whitespace.

    Text shorter than a shingle is treated as one shingle. Null, empty and blank text hash to zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], "int64"
        )

    return simhash_udf(utf8_bytes())


class HammingBall:
    """All masks with at most ``radius`` bits set, grouped by their XOR shift of the bucket id."""

    def __init__(self, radius: int, width: int):
        groups = defaultdict(list)
        for num_flips in range(radius + 1):
            for bits in combinations(range(64), num_flips):
                shift = reduce(xor, (1 << bit % width for bit in bits), 0)
                groups[shift].append(sum(1 << bit for bit in bits))
        self.width = width
        self.shifts = np.array(sorted(groups))
        self.sizes = np.array([len(groups[shift]) for shift in self.shifts])
        self.masks = np.array(
            [mask for shift in self.shifts for mask in groups[shift]], np.uint64
        )

    def bucket(self, value: Column) -> Column:
        slices = (
            F.shiftrightunsigned(value, start) for start in range(0, 64, self.width)
        )
        return reduce(lambda a, b: a.bitwiseXOR(b), slices).bitwiseAND(
            2**self.width - 1
        )

    def unfold(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each fingerprint's mask group and return the variants and source fingerprints."""
        sizes = self.sizes[groups]
        offsets = np.repeat(self.sizes.cumsum()[groups] - sizes.cumsum(), sizes)
        sources = np.repeat(fingerprints, sizes)
        return sources ^ self.masks[np.arange(len(sources)) + offsets], sources

    def variants(
        self, rows: pa.Table, buffer_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand ``rows`` in chunks of about ``buffer_size``, keeping equal variants together."""
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        groups = np.searchsorted(self.shifts, rows["shift"].to_numpy())
        num_chunks = math.ceil(self.sizes[groups].sum() / buffer_size)
        if num_chunks == 1:
            yield self.unfold(fingerprints, groups)
            return
        for chunk_id in range(num_chunks):
            buffer = []
            for batch in zip(
                np.array_split(fingerprints, num_chunks),
                np.array_split(groups, num_chunks),
            ):
                variants, sources = self.unfold(*batch)
                in_chunk = (variants * HASH_MULTIPLIER >> 32) % num_chunks == chunk_id
                buffer.append((variants[in_chunk], sources[in_chunk]))
            yield tuple(map(np.concatenate, zip(*buffer)))


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by bucket so that no bucket is split across tables."""
    buffer = []
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_bucket_start]])
            buffer = []
        buffer.append(batch[last_bucket_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_duplicate_candidates(variants: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate variants, possibly with a few false positives.

    Packing the index into the low bits allows a plain sort, many times faster than argsort.
    """
    bits = len(variants).bit_length()
    keys = np.sort(
        variants * HASH_MULTIPLIER >> bits << bits
        | np.arange(len(variants), dtype=np.uint64)
    )
    hash_matches = np.flatnonzero((keys[1:] ^ keys[:-1]) >> bits == 0)
    return keys[np.union1d(hash_matches, hash_matches + 1)] & (1 << bits) - 1


def _links(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each variant's source fingerprints to its nearest source, if within ``max_distance``.

    Two fingerprints within ``max_distance`` both pass this check at a variant midway between them,
    so these edges give the same connected components as an all-pairs comparison.
    """
    candidates = _find_duplicate_candidates(variants)
    variants = variants[candidates]
    sources = sources[candidates]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    is_match = (sources != nearest) & (
        np.bitwise_count(sources ^ nearest) <= max_distance
    )
    return pa.record_batch(
        {"node": sources[is_match].view("i8"), "root": nearest[is_match].view("i8")}
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    buffer_size: int = MAX_BUFFERED_VARIANTS,
) -> DataFrame:
    """Return ``node, root`` edges that connect distinct fingerprints as all-pairs matching would."""
    radius = math.ceil(max_distance / 2)
    num_variants = fingerprints.count() * sum(
        math.comb(64, num_flips) for num_flips in range(radius + 1)
    )
    ball = HammingBall(
        radius, max(MIN_WIDTH, (4 * num_variants // buffer_size).bit_length())
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for rows in _rebatch_by_bucket(batches)
            for chunk in ball.variants(rows, buffer_size)
        )
        return reduce_to_stars(_links(*chunk, max_distance) for chunk in chunks)

    base_bucket = ball.bucket(F.col("fingerprint"))
    return (
        fingerprints.select("fingerprint", F.explode(F.lit(ball.shifts)).alias("shift"))
        .select("fingerprint", base_bucket.bitwiseXOR(F.col("shift")).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .withColumn("shift", base_bucket.bitwiseXOR(F.col("bucket")))
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``doc``), ``fingerprint`` and component's minimum one (``root``)."""
    use_small_batches(docs)
    fingerprints = checkpointed(
        docs.select(
            document_key().alias("doc"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    # Each fingerprint explodes into many rows, so preserve the input's partition count.
    num_partitions = max(fingerprints.rdd.getNumPartitions(), 1)
    distinct = checkpointed(
        fingerprints.select("fingerprint").distinct().repartition(num_partitions)
    )
    roots = components(link_similar_fingerprints(distinct, max_distance))
    roots = broadcast_if_small(roots.withColumnRenamed("node", "fingerprint"))
    with_roots = join_summary(fingerprints, roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no
    false negatives. Null, empty and blank texts have fingerprint zero and are linked like any
    other. Each input row produces one output row. Null or duplicate ids do not create links, and a
    component with only null ids has a null ``component_id``. Texts are never truncated and other
    columns are ignored. Empty input produces an empty result.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    assignments = assignments.select("doc.doc_id", "fingerprint", "root")
    groups = assignments.groupBy("root").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    labelled = join_summary(
        assignments,
        materialize_for_join(groups.filter(F.col("rows") > 1)),
        ["root"],
        "left",
    )
    return labelled.select(
        "doc_id", "fingerprint", F.nvl("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each component of :func:`find_near_duplicate_texts`.

    Null ids sort last. Ties on id are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. All columns are preserved.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    canonical_key = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))["doc"].alias(
        "best"
    )
    groups = (
        assignments.groupBy("root")
        .agg(canonical_key, F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    # Find non-canonical keys to drop, and canonical keys with multiple rows to deduplicate.
    duplicate_keys = checkpointed(
        join_summary(assignments, materialize_for_join(groups), ["root"])
        .groupBy("doc", (F.col("doc") == F.col("best")).alias("wins"))
        .count()
        .filter(~F.col("wins") | (F.col("count") > 1))
    )

    key_col = unique_column_name(docs, "doc")
    keyed_docs = docs.withColumn(key_col, document_key())
    result = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(F.col("doc").alias(key_col))),
        key_col,
        "anti",
    )
    keys_to_dedupe = duplicate_keys.filter("wins").select(F.col("doc").alias(key_col))
    if keys_to_dedupe.count():
        deduplicated = keyed_docs.join(
            broadcast_if_small(keys_to_dedupe), key_col, "semi"
        ).dropDuplicates([key_col])
        result = result.unionByName(deduplicated)
    return result.drop(key_col)
