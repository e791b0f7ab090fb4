"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, and long chains converge in few iterations. Each neighbourhood is aggregated to its minimum
and joined back, so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_summary
from quayside.storage import checkpointed


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Orient edges from the larger node ``high`` to ``low``, dropping self-loops and duplicates."""
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with the minimum of that node and its neighbours."""
    min_neighbours = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    new_low = F.coalesce("least", "low").alias("low")
    return join_summary(links, min_neighbours, ["low"], "left").select("high", new_low)


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(
        join_summary(links, min_neighbours, ["high"]).select(
            new_high.alias("moved"), "least"
        )
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    edges = checkpointed(_orient_edges(pairs))
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
