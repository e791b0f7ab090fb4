"""Split documents into shards of equal byte size using histogram sort.

Documents are ordered by position, a sort key of 32 hex digits made of their key followed by their
id. A probe is a prefix of a position. Each pass over the positions counts the exact bytes and rows
below its probes, and the next pass refines only the ranges where a splitter is still out of
tolerance. The documents themselves are shuffled once, after the splitters are known. Only SQL
functions are used.
"""

import math
from bisect import bisect_right
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import utf8_bytes, constant_array, unique_column_name
from quayside.llm.tables import shuffle_partitions
from quayside.storage import checkpointed

KEY_DIGITS = 16
MIN_LONG = -(2**63)

# Each pass uses at most this many probes, or 16 per unresolved splitter if that is greater.
PROBES = 2**14


class KeyRange(NamedTuple):
    """Statistics for the documents between two adjacent probes."""

    first: str
    last: str
    size: int
    rows: int
    size_below: int
    rows_below: int

    def miss(self, target: float) -> float:
        """Return the distance in bytes from ``target`` to the nearest end of the range."""
        return min(target - self.size_below, self.size_below + self.size - target)

    def splitter(self, target: float) -> tuple[str, int]:
        """Return the range boundary nearest to ``target`` and the number of rows below it."""
        if target - self.size_below <= self.size / 2:
            return self.first, self.rows_below
        return self.last + "0", self.rows_below + self.rows

    @property
    def shared_digits(self) -> int:
        return len(commonprefix([self.first, self.last]))


class ShardBoundaries(NamedTuple):
    """Splitters between all partitions, with ``per_shard`` partitions in each shard.

    ``tied`` is true if rows with the same position keep a splitter out of tolerance.
    """

    per_shard: int
    splitters: list[tuple[str, int]]
    tied: bool


def document_size() -> Column:
    """Return the UTF-8 byte length of the text, plus one for a terminator."""
    return F.length(utf8_bytes()).cast("long") + 1


def _to_sortable_digits(number: Column) -> Column:
    """Encode a long as 16 order-preserving hex digits, with nulls first."""
    unsigned = F.coalesce(number.cast("long").bitwiseXOR(F.lit(MIN_LONG)), F.lit(0))
    return F.lpad(F.hex(unsigned), KEY_DIGITS, "0")


def _range_aggregates() -> list[Column]:
    return [F.min("position"), F.max("position"), F.sum("size"), F.count("*")]


def _refine_ranges(sizes: DataFrame, ranges: set[KeyRange]) -> list[KeyRange]:
    """Run one histogram pass to split ``ranges`` into subranges, in ascending order."""
    depth = min(key_range.shared_digits for key_range in ranges)
    next_depth = depth + max(1, int(math.log(PROBES / len(ranges), 16)))
    if depth < KEY_DIGITS:
        next_depth = min(next_depth, KEY_DIGITS)
    # The ranges come from the same pass, so their prefixes are unique and match no other documents.
    offsets = {r.first[:depth]: (r.size_below, r.rows_below) for r in ranges}
    if depth:
        prefix_col = F.explode(constant_array(offsets, "string")).alias("prefix")
        prefixes = F.broadcast(sizes.sparkSession.range(1).select(prefix_col))
        sizes = sizes.join(
            prefixes, F.substring("position", 1, depth) == F.col("prefix"), "semi"
        )
    histogram = sizes.groupBy(F.substring("position", 1, next_depth)).agg(
        *_range_aggregates()
    )

    subranges = []
    for probe, first, last, size, num_rows in sorted(histogram.collect()):
        size_below, rows_below = offsets[probe[:depth]]
        offsets[probe[:depth]] = size_below + size, rows_below + num_rows
        subranges.append(KeyRange(first, last, size, num_rows, size_below, rows_below))
    return subranges


def _find_boundaries(
    docs: DataFrame,
    position_col: str,
    num_shards: int,
    tolerance: float,
    part_bytes: int,
) -> ShardBoundaries:
    """Refine the probes until each splitter is within tolerance or cannot be improved."""
    sizes = checkpointed(
        docs.select(position_col, document_size()).toDF("position", "size")
    )
    *range_stats, max_doc_size = sizes.agg(*_range_aggregates(), F.max("size")).first()
    full_range = KeyRange(*range_stats, size_below=0, rows_below=0)
    if not full_range.rows:
        return ShardBoundaries(per_shard=1, splitters=[], tied=False)

    per_shard = math.ceil(
        max(full_range.size / part_bytes, shuffle_partitions(docs)) / num_shards
    )
    num_partitions = num_shards * per_shard
    shard_tol = tolerance * full_range.size / num_shards
    partition_tol = max(shard_tol, full_range.size / num_partitions / 8)
    tolerances = {
        full_range.size
        * n
        / num_partitions: partition_tol if n % per_shard else shard_tol
        for n in range(1, num_partitions)
    }

    def exceeds_tolerance(target: float, key_range: KeyRange) -> bool:
        is_single_key = key_range.shared_digits >= KEY_DIGITS
        max_error = (
            max(tolerances[target], max_doc_size / 2)
            if is_single_key
            else tolerances[target]
        )
        return key_range.miss(target) > max_error

    def needs_refinement(target: float, key_range: KeyRange) -> bool:
        return key_range.first != key_range.last and exceeds_tolerance(
            target, key_range
        )

    ranges = dict.fromkeys(tolerances, full_range)
    while targets := [
        target for target in ranges if needs_refinement(target, ranges[target])
    ]:
        subranges = _refine_ranges(sizes, {ranges[target] for target in targets})
        for target in targets:
            ranges[target] = subranges[
                bisect_right(subranges, target, key=lambda r: r.size_below) - 1
            ]
    splitters = [key_range.splitter(target) for target, key_range in ranges.items()]
    return ShardBoundaries(
        per_shard,
        splitters,
        tied=any(exceeds_tolerance(*item) for item in ranges.items()),
    )


def _bisect_right(sorted_values: list[str], value: Column) -> Column:
    """Count the entries of ``sorted_values`` that are at most ``value``, using binary search."""
    values = constant_array(sorted_values, "string")
    steps = constant_array(
        (2**bit for bit in reversed(range(len(sorted_values).bit_length()))), "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(values, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.001,
    part_bytes: int = 2**28,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the document's index within its shard. Both are zero-based.

    Shards and slots are ordered by the integer ``key``, then by ``doc_id``. The default key is a
    hash of the text, which randomizes the corpus order and keeps identical texts adjacent.

    Each boundary deviates from its ideal offset by at most ``tolerance`` times the mean shard size,
    or half the largest document if that is greater. Documents with the same key are split only when
    needed to meet that bound. Each shard is sorted in partitions of up to about ``part_bytes``, so
    parallelism stays high even with few shards.

    Null text has the same size as empty text. Null keys and ids sort first. Rows with the same key
    and id each get a slot, and the bound still holds: if they must be split, the documents are
    first given unique row ids and checkpointed. Some shards may be empty if there are very few
    documents or one is larger than a shard. Existing ``shard`` and ``slot`` columns are replaced
    and other columns are preserved. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.xxhash64(utf8_bytes()) if key is None else key
    position_col = unique_column_name(docs, "position")
    partition_col = unique_column_name(docs, "part")
    keyed_docs = docs.withColumn(
        position_col,
        F.concat(_to_sortable_digits(key), _to_sortable_digits(F.col("doc_id"))),
    )
    per_shard, splitters, has_ties = _find_boundaries(
        keyed_docs, position_col, num_shards, tolerance, part_bytes
    )
    if has_ties:
        # Break ties with a unique row id, and checkpoint so that it stays stable across scans.
        unique_position = F.concat(
            position_col, _to_sortable_digits(F.monotonically_increasing_id())
        )
        keyed_docs = checkpointed(keyed_docs.withColumn(position_col, unique_position))
        per_shard, splitters, _ = _find_boundaries(
            keyed_docs, position_col, num_shards, tolerance, part_bytes
        )

    num_partitions = len(splitters) + 1
    row_offsets = [0, *(offset for _, offset in splitters)]
    slot_offsets = (
        row_offsets[n] - row_offsets[n - n % per_shard] for n in range(num_partitions)
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(position_col, "text")
        )
        - 1
    )
    slot = F.get(constant_array(slot_offsets, "long"), F.col(partition_col)) + row_index
    return (
        keyed_docs.withColumn(
            partition_col,
            _bisect_right([boundary for boundary, _ in splitters], F.col(position_col)),
        )
        .repartitionById(num_partitions, partition_col)
        .withColumns(
            {
                "shard": F.floor(F.col(partition_col) / per_shard).cast("int"),
                "slot": slot,
            }
        )
        .drop(position_col, partition_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, **options) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded = assign_shards(docs, num_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)
