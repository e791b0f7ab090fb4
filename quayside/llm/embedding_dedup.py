"""Find near-duplicate embeddings using spherical k-means cells and blocked cosine similarity.

Each vector is assigned to the cell of its nearest centroid (its home cell) and replicated to every
cell whose boundary is within a margin. A margin of half the threshold distance misses no pairs, but
replicates high-dimensional vectors to nearly every cell. The margin is therefore estimated from the
data to meet the target recall.

Cells have two levels. Replicating to a coarse cell adds shuffle volume, so coarse cells are as
large as a task can hold. Oversized cells are split into blocks, and a tile is a pair of blocks. A
task that receives a large tile clusters it into fine cells, which needs no shuffle. Tasks emit link
counts and one edge per vector, never the full list of pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.graph import components, union_nodes
from quayside.llm.tables import bounded_sample
from quayside.llm.vectors import (
    has_unique_ids,
    select_id_and_vector,
    is_finite,
    to_normalized_matrix,
)
from quayside.operators.joins import join_summary, materialize_for_join
from quayside.storage import checkpointed

KMEANS_STEPS = 8

# Target recall for pairs exactly at the threshold. More similar pairs have higher recall.
RECALL = 0.9999

# The minimum and the sufficient number of sample rows per centroid.
LEAST_ROWS_PER_CELL, AMPLE_ROWS_PER_CELL = 8, 32

# Maximum number of elements in a block of vectors or a similarity matrix.
MAX_MATRIX_ELEMENTS = 2**21

# The replication factor assumed when sizing coarse cells, and the minimum cells for parallelism.
EXPECTED_VISITS, LEAST_CELLS = 8, 32

# Up to this many pairs, brute-force comparison is cheaper than fitting fine cells to prune them.
MAX_BRUTE_FORCE_PAIRS = 2**25

# A skewed cell is split into up to this many blocks, even if it would fit in one task.
SKEWED_CELL_BLOCKS = 8

# Upper bound on the rounding error in the squared distance between two unit vectors.
ROUNDING_TOLERANCE = 1e-9

# Margin estimation uses TRIAL_PAIRS synthetic pairs and holds out 1 / TRIAL_SHARE of the sample.
TRIAL_PAIRS, TRIAL_SHARE = 32_768, 8


def _row_slices(rows: int, columns: int) -> list[slice]:
    """Split the rows of a similarity matrix into chunks to bound memory use."""
    chunk_rows = max(MAX_MATRIX_ELEMENTS // columns, 1)
    return [slice(start, start + chunk_rows) for start in range(0, rows, chunk_rows)]


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near duplicates of earlier centroids, which would only split a duplicate group."""
    duplicate_masks = [
        np.tril(centroids[chunk] @ centroids.T >= threshold, chunk.start - 1).any(
            axis=1
        )
        for chunk in _row_slices(len(centroids), len(centroids))
    ]
    return centroids[~np.concatenate(duplicate_masks)]


def spherical_kmeans(sample: np.ndarray, cells: int, threshold: float) -> np.ndarray:
    """Fit at most ``cells`` unit centroids. ``sample`` must hold unit vectors in random order."""
    centroids = _deduplicate_centroids(sample[:cells], threshold)
    for _ in range(KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        for chunk in _row_slices(len(sample), len(centroids)):
            np.add.at(sums, (sample[chunk] @ centroids.T).argmax(axis=1), sample[chunk])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return _deduplicate_centroids(centroids, threshold)


def _border_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and its distance to that cell's boundary with every cell."""
    cosines = vectors @ centroids.T
    home_cells = cosines.argmax(axis=1)
    # Boundary distance is the drop in cosine similarity divided by the distance between centroids.
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, ROUNDING_TOLERANCE)
    )
    return (
        home_cells,
        (cosines.max(axis=1, keepdims=True) - cosines) / centroid_distances,
    )


def _min_pair_margins(
    left: np.ndarray, right: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return, per pair, the smallest margin that puts either vector in the other's home cell."""
    left_cells, left_distances = _border_distances(left, centroids)
    right_cells, right_distances = _border_distances(right, centroids)
    pair_indices = np.arange(len(left))
    return np.minimum(
        left_distances[pair_indices, right_cells],
        right_distances[pair_indices, left_cells],
    )


def estimate_margin(
    holdout: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> float:
    """Estimate the margin that achieves ``recall`` for pairs exactly at the threshold.

    ``holdout`` contains unit vectors not used to fit the centroids. They are paired with synthetic
    neighbours at the threshold, offset along differences between holdout vectors to follow the data
    distribution. The margin must also cover real matches within the holdout set, which accounts for
    near duplicates that vary in other directions.
    """
    rng = np.random.default_rng(0)
    synthetic_margins = []
    observed_margin = 0.0
    sample_indices = rng.integers(len(holdout), size=(3, TRIAL_PAIRS))
    for chunk in _row_slices(TRIAL_PAIRS, max(centroids.shape)):
        anchors, heads, tails = holdout[sample_indices[:, chunk]]
        offsets = heads - tails
        offsets -= (offsets * anchors).sum(axis=1, keepdims=True) * anchors
        offsets /= np.maximum(
            np.linalg.norm(offsets, axis=1, keepdims=True), ROUNDING_TOLERANCE
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * offsets
        synthetic_margins.append(_min_pair_margins(anchors, neighbours, centroids))
    for chunk in _row_slices(len(holdout), max(len(holdout), *centroids.shape)):
        cosines = holdout[chunk] @ holdout.T
        farthest_matches = np.where(
            cosines >= threshold - ROUNDING_TOLERANCE, cosines, np.inf
        ).argmin(axis=1)
        observed_margin = max(
            observed_margin,
            _min_pair_margins(
                holdout[chunk], holdout[farthest_matches], centroids
            ).max(),
        )
    return max(
        np.quantile(np.concatenate(synthetic_margins), recall, method="higher"),
        observed_margin,
    )


def fit_cells(
    sample: np.ndarray, cells: int, threshold: float, recall: float
) -> tuple[np.ndarray, float]:
    """Fit centroids and a replication margin to unit vectors given in random order."""
    lossless_margin = math.sqrt(2 - 2 * threshold + ROUNDING_TOLERANCE) / 2
    holdout, train = np.split(sample, [len(sample) // TRIAL_SHARE if recall < 1 else 0])
    centroids = spherical_kmeans(train, cells, threshold)
    if len(np.unique(holdout, axis=0)) < AMPLE_ROWS_PER_CELL:
        return centroids, lossless_margin
    return centroids, min(
        estimate_margin(holdout, centroids, threshold, recall), lossless_margin
    )


class FineCells:
    """Cell index for one tile: each vector's home cell and a ``near`` mask of cells in its margin."""

    def __init__(
        self, vectors: np.ndarray, cells: int, threshold: float, recall: float
    ):
        self.vectors, self.threshold = vectors, threshold
        self.homes = np.zeros(len(vectors), int)
        self.near = np.ones((len(vectors), 1), bool)
        if cells > 1:
            order = np.random.default_rng(0).permutation(len(vectors))
            sample = vectors[order[: cells * AMPLE_ROWS_PER_CELL]]
            centroids, margin = fit_cells(sample, cells, threshold, recall)
            self.near = np.empty((len(vectors), len(centroids)), bool, order="F")
            for chunk in _row_slices(len(vectors), max(centroids.shape)):
                self.homes[chunk], distances = _border_distances(
                    vectors[chunk], centroids
                )
                self.near[chunk] = distances <= margin

    def _products(
        self, left: np.ndarray, right: np.ndarray, width: int
    ) -> Iterator[tuple]:
        right_matrix = self.vectors[right].T
        for chunk in _row_slices(len(left), max(len(right), width)):
            is_match = self.vectors[left[chunk]] @ right_matrix >= self.threshold
            if (has_match := is_match.any(axis=0)).any():
                yield left[chunk], right[has_match], is_match[:, has_match]

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, width: int = 1
    ) -> Iterator[tuple]:
        """Yield chunks of ``left`` indices, ``right`` indices and their match mask.

        Each pair is reported at most once: in the left vector's home cell if possible, otherwise in
        the right vector's. Chunks are sized so the caller can hold ``width`` values per left vector.
        """
        for cell, is_near in enumerate(self.near.T):
            is_home = self.homes == cell
            yield from self._products(left[is_home[left]], right[is_near[right]], width)
            replicas = left[is_near[left] & ~is_home[left]]
            for rows, columns, is_match in self._products(
                replicas, right[is_home[right]], width
            ):
                yield rows, columns, is_match & ~self.near[
                    columns, self.homes[rows, None]
                ]


def _with_cells(vectors: DataFrame, centroids: np.ndarray, margin: float) -> DataFrame:
    """Add ``home`` (the nearest cell) and ``cells`` (the home cell and all within ``margin``)."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("home long, cells array<long>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        local_centroids = broadcast_centroids.value
        assignments = []
        for chunk in _row_slices(len(embeddings), max(local_centroids.shape)):
            unit_vectors = to_normalized_matrix(
                embeddings[chunk], local_centroids.shape[1]
            )
            home_cells, distances = _border_distances(unit_vectors, local_centroids)
            is_near = distances <= margin
            cells = pa.ListArray.from_arrays(
                np.r_[0, is_near.sum(axis=1).cumsum()], is_near.nonzero()[1]
            )
            assignments.append(
                pa.StructArray.from_arrays(
                    [pa.array(home_cells), cells], ["home", "cells"]
                )
            )
        return pa.concat_arrays(assignments)

    return vectors.withColumn("place", assign_cells("embedding")).select(
        *vectors.columns, "place.*"
    )


def _assign_tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Emit one row per vector for each ``cell`` and block pair ``low, high`` that it belongs to.

    Replicas (``visitors``) are only compared with home vectors (``residents``), so they go in
    separate blocks that are never paired with each other. A home block is compared ``with_itself``
    in the tile that pairs it with the first replica block.
    """
    is_home = F.col("home") == F.col("cell")
    members = assigned.withColumn("cell", F.explode("cells"))
    cell_sizes = members.groupBy("cell").agg(
        F.count_if(is_home).alias("residents"), F.count_if(~is_home).alias("visitors")
    )

    def count_blocks(size_column: str) -> Column:
        size = F.col(size_column)
        avg_size = cell_sizes.agg(F.greatest(F.avg(size_column), F.lit(1))).scalar()
        skew_blocks = F.least(size / (2 * avg_size), F.lit(SKEWED_CELL_BLOCKS))
        return F.ceil(F.greatest(size / block_rows, skew_blocks))

    block_counts = cell_sizes.filter(F.col("residents") > 0).select(
        "cell",
        count_blocks("residents").alias("own"),
        count_blocks("visitors").alias("visiting"),
    )
    home_blocks = F.col("own")
    replica_blocks = F.col("visiting")
    node_hash = F.xxhash64("node")
    block = F.when(is_home, F.pmod(node_hash, home_blocks)).otherwise(
        home_blocks + F.pmod(node_hash, replica_blocks)
    )
    paired_blocks = F.when(is_home, home_blocks + replica_blocks).otherwise(home_blocks)
    # Only the home row's cell list is read. Copying it to every replica would take quadratic space.
    members = members.withColumn("cells", F.when(is_home, F.col("cells")))
    return (
        join_summary(members, materialize_for_join(block_counts), ["cell"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .filter((F.col("low") != F.col("high")) | (replica_blocks == 0))
        .withColumn(
            "with_itself",
            (F.col("high") == home_blocks) | (F.col("low") == F.col("high")),
        )
        .drop("digest", "own", "visiting", "other")
    )


def _union_close_pairs(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, is_match: np.ndarray
) -> None:
    """Union matching pairs, starting with one per column to avoid enumerating dense groups."""
    has_match = is_match.any(axis=0)
    union_nodes(roots, rows[is_match.argmax(axis=0)[has_match]], columns[has_match])
    left, right = np.nonzero(is_match & (roots[rows, None] != roots[columns]))
    union_nodes(roots, rows[left], columns[right])


def _compare_tile(
    tile: pa.Table,
    shape: tuple[int, int],
    threshold: float,
    recall: float,
    direct_pairs: int,
) -> pa.Table:
    """Return each matched vector's ``links`` count and smallest connected node within the tile."""
    cell_count, dimensions = shape
    tile = tile.sort_by("node").combine_chunks()
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, copies, home_cells, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "home", "block")
    )
    vectors = to_normalized_matrix(tile["embedding"], dimensions)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    def is_owned_pair(home_rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Mask the pairs this cell counts. A pair found in both home cells counts in the lower one."""
        cells = tile["cells"].take(home_rows)
        membership = np.zeros((len(home_rows), cell_count), bool)
        membership[
            pc.list_parent_indices(cells).to_numpy(), pc.list_flatten(cells).to_numpy()
        ] = True
        in_lower_cell = (home_cells[other_rows] < cell) & membership[
            :, home_cells[other_rows]
        ]
        return np.where(
            home_cells[other_rows] == cell,
            home_rows[:, None] < other_rows,
            ~in_lower_cell,
        )

    block_pairs = {
        (low, high),
        (high, low),
        (low, low if tile["with_itself"][0].as_py() else high),
    }
    comparisons = [
        (
            np.flatnonzero((home_cells == cell) & (blocks == home_block)),
            np.flatnonzero(blocks == other_block),
        )
        for home_block, other_block in block_pairs
    ]
    is_large = (
        sum(len(home_rows) * len(other_rows) for home_rows, other_rows in comparisons)
        > direct_pairs
    )
    fine_cells = FineCells(
        vectors, math.isqrt(len(tile)) // 2 if is_large else 1, threshold, recall
    )
    for home_rows, other_rows in comparisons:
        for rows, columns, is_match in fine_cells.close_pairs(
            home_rows, other_rows, cell_count
        ):
            is_match &= is_owned_pair(rows, columns)
            link_counts[rows] += is_match @ copies[columns]
            link_counts[columns] += copies[rows] @ is_match
            _union_close_pairs(roots, rows, columns, is_match)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _fit_coarse_cells(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    sample_values: int,
    block_values: int,
) -> tuple[np.ndarray, float]:
    """Fit the centroids and margin used to partition the vectors across tasks."""
    row_count, dimensions = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not row_count:
        return np.ones((1, 1)), 0.0
    sample_rows = min(sample_rows, max(sample_values // dimensions, 1))
    target_cells = max(
        EXPECTED_VISITS * row_count * dimensions / block_values, LEAST_CELLS
    )
    cells = math.ceil(
        min(target_cells, min(row_count, sample_rows) / LEAST_ROWS_PER_CELL)
    )
    # Even with few cells, the sample must be large enough to estimate the margin.
    sample_rows = min(sample_rows, max(cells * AMPLE_ROWS_PER_CELL, TRIAL_PAIRS // 4))
    sample = bounded_sample(vectors, "vec_id", sample_rows, row_count)
    sample = sample.select(F.xxhash64("vec_id").alias("draw"), "embedding").toArrow()
    shuffled = to_normalized_matrix(sample.sort_by("draw")["embedding"], dimensions)
    return fit_cells(shuffled, cells, threshold, recall)


def _find_duplicate_groups(
    rows: DataFrame, fit: Callable, compare: Callable, block_values: int
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for rows with unique ``vec_id`` values."""
    is_valid = is_finite() & F.exists("embedding", lambda x: x != 0)
    digest = F.struct(
        F.xxhash64("embedding"), F.xxhash64(F.lit("second half"), "embedding")
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))
    vectors = rows.filter(is_valid)
    centroids, margin = fit(vectors)
    shape = centroids.shape

    distinct = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    assigned = checkpointed(_with_cells(distinct, centroids, margin))
    matches = checkpointed(
        _assign_tiles(assigned, math.ceil(block_values / shape[1]))
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tile: compare(tile, shape), "node long, links long, root long"
        )
    )

    totals = (
        matches.drop("root")
        .unionByName(components(matches), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    linked = assigned.join(totals, "node", "left").select(
        "digest",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    linked = materialize_for_join(linked.filter(F.col("n_links") > 0))
    return join_summary(rows.drop("embedding"), linked, ["digest"], "left").withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )


def _merge_groups_by_id(
    rows: DataFrame, groups: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``groups`` on rows with duplicate or null ids, then merge the groups that share an id."""
    distinct = rows.distinct().withColumnRenamed("vec_id", "node")
    with_surrogate_ids = checkpointed(
        distinct.withColumn("vec_id", F.monotonically_increasing_id())
    )
    grouped = checkpointed(
        groups(with_surrogate_ids).select("node", "n_links", "component_id").dropna()
    )
    min_ids = grouped.groupBy("component_id").agg(F.min("node").alias("root"))
    roots = components(join_summary(grouped, min_ids, ["component_id"]))
    totals = grouped.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return totals.join(roots, "node", "left").select(
        F.col("node").alias("vec_id"),
        "n_links",
        F.coalesce("root", "node").alias("component_id"),
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = RECALL,
    sample_rows: int = 131_072,
    sample_values: int = 2**25,
    block_values: int = MAX_MATRIX_ELEMENTS,
    direct_pairs: int = MAX_BRUTE_FORCE_PAIRS,
) -> DataFrame:
    """Group vectors with cosine similarity of at least ``threshold`` and mark one per group as kept.

    Returns ``vec_id``, ``n_links`` (the number of other vectors it matches), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether the two ids are equal).

    Coarse centroids are fitted on at most ``sample_rows`` vectors with at most ``sample_values``
    elements in total. The centroids are broadcast and take at most an eighth of that size: 32 MB by
    default, even for high-dimensional vectors. A task fits fine centroids when it would otherwise
    compare more than ``direct_pairs`` pairs. All vectors are assigned to cells and compared.

    There are no false positives. ``recall`` is the fraction of pairs exactly at the threshold that
    are found, as estimated on the sample; it would be lower for near duplicates that differ only
    along the few directions of highest variance. With ``recall=1``, or too few vectors for an
    estimate, the result equals that of an all-pairs comparison, and for uniformly distributed
    high-dimensional vectors so does the cost.

    Identical vectors are deduplicated before comparison, and a task holds about two blocks of
    ``block_values`` elements at a time.

    Vectors that are null, empty or zero, or have a null or non-finite element, match nothing.
    Shorter vectors are zero-padded. Rows with the same id and vector count once. If an id has
    several distinct vectors, all are compared, their link counts are summed and their groups are
    merged. Vectors with a null id are matched normally but omitted from the output. Other columns
    are ignored, and empty input produces empty output.
    """
    # A pair must share a cell at both levels, so each level targets the square root of the recall.
    level_params = {"threshold": threshold, "recall": math.sqrt(recall)}
    sample_limits = {"sample_rows": sample_rows, "sample_values": sample_values}
    find_groups = partial(
        _find_duplicate_groups,
        fit=partial(
            _fit_coarse_cells,
            **level_params,
            **sample_limits,
            block_values=block_values,
        ),
        compare=partial(_compare_tile, **level_params, direct_pairs=direct_pairs),
        block_values=block_values,
    )
    rows = select_id_and_vector(embeddings)
    grouped = (
        find_groups(rows)
        if has_unique_ids(rows)
        else _merge_groups_by_id(rows, find_groups)
    )
    is_representative = (F.col("vec_id") == F.col("component_id")).alias("kept")
    return grouped.select("vec_id", "n_links", "component_id", is_representative)
