import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import graph, queries
from quayside.llm.tables import bounded_sample, with_exclusive_prefix_sum
from tests.llm.support import find_connected_components
from tests.support.compare import assert_same_rows


def test_finds_connected_components_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    src, dst = np.random.default_rng(0).integers(0, 300, (2, 200))
    adjacency = np.zeros((300, 300), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    edges_df = spark.createDataFrame(pa.table({"node": src, "root": dst}))
    roots = dict(graph.components(edges_df).collect())
    assert [roots.get(node, node) for node in range(300)] == find_connected_components(
        adjacency
    )


def test_converts_long_chain_to_star_graph():
    nodes = np.random.default_rng(1).permutation(5_000) - 7
    star_edges = graph.to_star_edges(nodes[:-1], nodes[1:]).to_pydict()
    assert star_edges == {"node": list(range(-6, 4_993)), "root": [-7] * 4_999}


def test_prefix_sum_accumulates_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300).withColumn("group", F.when(F.col("id") % 10 == 0, "few"))
    for row in with_exclusive_prefix_sum(
        df, ["group"], ["id"], "id", "before"
    ).collect():
        assert row.before == sum(
            n for n in range(row.id) if (n % 10 == 0) == (row.id % 10 == 0)
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 9_000, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert (
        len(single_partition_sample) == 50
        and single_partition_sample == multi_partition_sample
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.packed_sequences,
        queries.simhash_near_duplicates,
    ],
)
def test_result_survives_executor_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert_same_rows(result_df, expected)
