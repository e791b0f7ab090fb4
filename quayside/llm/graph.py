"""Group near-duplicate pairs into connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.operators.components import connected_components

EDGE_SCHEMA = "node long, root long"

# The number of edges a task buffers before reducing and emitting them.
MAX_BUFFERED_EDGES = 2**20


def union_nodes(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]`` in place, rooting each component at its smallest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_nodes(roots, *np.split(endpoints, 2))
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def reduce_to_stars(links: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's stream of edges to star graphs using a bounded buffer."""

    def reduce_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )

    buffer, edge_count = [], 0
    for batch in filter(len, links):
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= MAX_BUFFERED_EDGES:
            yield reduce_batches(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield reduce_batches(buffer)


def components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Edges that share a root are reduced together first, which resolves most near-duplicate groups
    and leaves few steps for the iterative algorithm. Spark splits the edges of a high-degree node
    across tasks.
    """
    rebalanced = links.select("node", "root").hint("rebalance", "root")
    return connected_components(rebalanced.mapInArrow(reduce_to_stars, EDGE_SCHEMA))
