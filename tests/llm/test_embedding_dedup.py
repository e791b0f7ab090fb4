import numpy as np
import pytest

from quayside.llm import embedding_dedup, queries
from quayside.llm.embedding_dedup import find_near_duplicate_vectors, spherical_kmeans
from tests.llm.support import (
    with_conflicting_columns,
    make_embeddings_df,
    find_connected_components,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng, axis_scales=1):
    """Return a neighbor of each unit vector at the given cosine. ``axis_scales`` weights the offset per axis."""
    offsets = axis_scales * rng.normal(size=vectors.shape)
    offsets = l2_normalize(
        offsets - (offsets * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * offsets


def collect_near_duplicates(spark, vectors, **options):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    return sorted(find_near_duplicate_vectors(embeddings_df, **options).collect())


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def assert_equals_brute_force(rows, vectors):
    adjacency = brute_force_adjacency(vectors)
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == find_connected_components(adjacency)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_full_recall_counts_every_pair_once_across_cells_and_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(700, 5))
    vectors = np.concatenate([vectors, vectors[:50], vectors[:20] * 3])
    assert_equals_brute_force(
        collect_near_duplicates(spark, vectors, recall=1, block_values=200), vectors
    )


def test_fine_cells_count_every_pair_once_at_full_recall(spark):
    vectors = np.random.default_rng(7).normal(size=(3_000, 6))
    vectors = np.concatenate([vectors, vectors[:50]])
    assert_equals_brute_force(
        collect_near_duplicates(spark, vectors, recall=1, direct_pairs=0), vectors
    )


@pytest.mark.parametrize("dimensions, decay", [(64, 0), (64, 1), (768, 0), (768, 1)])
def test_fine_cells_preserve_recall_with_fewer_dot_products(dimensions, decay):
    rng = np.random.default_rng(8)
    axis_scales = np.arange(1, dimensions + 1) ** (-decay / 2)
    originals = l2_normalize(axis_scales * rng.normal(size=(5_000, dimensions)))
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(originals, 0.9501, rng, axis_scales)]
    )
    fine_cells = embedding_dedup.FineCells(vectors, 90, 0.95, embedding_dedup.RECALL)
    batches = fine_cells.close_pairs(np.arange(5_000), np.arange(5_000, 10_000))
    num_matches = sum(
        (close & (left[:, None] + 5_000 == right)).sum()
        for left, right, close in batches
    )
    dot_product_fraction = 2 * fine_cells.near.mean()
    assert 0.998 * 5_000 <= num_matches <= 5_000 and dot_product_fraction < 1 / 3


def test_recall_of_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    above_threshold = make_vectors_at_cosine(originals[:1_500], 0.9501, rng)
    below_threshold = make_vectors_at_cosine(originals[1_500:], 0.9499, rng)
    vectors = np.concatenate([originals, above_threshold, below_threshold])
    actual = np.array(
        [
            row.n_links
            for row in collect_near_duplicates(spark, vectors, sample_rows=1_500)
        ]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()


@pytest.mark.parametrize("dimensions, decay", [(64, 0), (768, 0), (768, 1), (768, 2)])
def test_recall_is_robust_to_variance_distribution(spark, dimensions, decay):
    rng = np.random.default_rng(5)
    axis_scales = np.arange(1, dimensions + 1) ** (-decay / 2)
    originals = l2_normalize(axis_scales * rng.normal(size=(600, dimensions)))
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(originals, 0.9501, rng, axis_scales)]
    )
    assert_equals_brute_force(
        collect_near_duplicates(spark, vectors, recall=1), vectors
    )
    num_links = sum(row.n_links for row in collect_near_duplicates(spark, vectors))
    assert num_links >= 0.995 * brute_force_adjacency(vectors).sum()


@pytest.mark.parametrize("dimensions, decay", [(64, 0), (64, 1), (768, 0), (768, 1)])
def test_estimated_margin_preserves_recall_with_few_probes(dimensions, decay):
    rng = np.random.default_rng(6)
    axis_scales = np.arange(1, dimensions + 1) ** (-decay / 2)
    vectors = l2_normalize(axis_scales * rng.normal(size=(12_000, dimensions)))
    calibration, held_out, training = np.split(vectors, [1_000, 5_000])
    centroids = spherical_kmeans(training, 450, 0.95)
    margin = embedding_dedup.estimate_margin(
        calibration, centroids, 0.95, embedding_dedup.RECALL
    )
    neighbors = make_vectors_at_cosine(held_out, 0.9501, rng, axis_scales)
    assert (
        embedding_dedup._min_pair_margins(held_out, neighbors, centroids) <= margin
    ).mean() >= 0.999
    _, distances = embedding_dedup._border_distances(held_out, centroids)
    assert (distances <= margin).sum(axis=1).mean() < 25


def test_links_pair_at_max_distance_from_cell_boundary(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "spherical_kmeans", lambda *_: np.eye(768)[:3])
    angles = np.pi / 4 + np.arccos(0.95 + 1e-12) * np.array([-0.5, 0.5])
    vectors = np.c_[np.cos(angles), np.sin(angles), np.zeros((2, 766))]
    assert [row.n_links for row in collect_near_duplicates(spark, vectors)] == [1, 1]


def test_probe_vectors_are_sent_only_to_blocks_of_home_vectors(spark):
    rows = [(0, 0, [0]), *((node, 1, [0, 1, 2]) for node in range(1, 101))]
    assignments_df = spark.createDataFrame(
        rows, "node long, home long, cells array<long>"
    )
    probes = (
        embedding_dedup._assign_tiles(assignments_df, 10)
        .filter("cell != home")
        .collect()
    )
    assert sorted((row.node, row.cell) for row in probes) == [
        (node, 0) for node in range(1, 101)
    ]


def test_vector_is_shuffled_once_per_assigned_cell(spark):
    rows = [(0, 0, [0, 1]), (1, 1, [1]), (2, 1, [1]), (3, 2, [1, 2])]
    assignments_df = spark.createDataFrame(
        rows, "node long, home long, cells array<long>"
    )
    actual = sorted(
        (row.node, row.cell)
        for row in embedding_dedup._assign_tiles(assignments_df, 10).collect()
    )
    assert actual == [(node, cell) for node, _, cells in rows for cell in cells]


def test_skewed_cluster_preserves_all_links(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(1_000, 64)))
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(np.tile(originals[7], (500, 1)), 0.995, rng)]
    )
    assert_equals_brute_force(
        collect_near_duplicates(spark, vectors, block_values=3_200), vectors
    )


def test_high_dimensional_vectors_reduce_sample_size_and_preserve_links(
    spark, monkeypatch
):
    sizes = []

    def kmeans_spy(sample, *args):
        centroids = spherical_kmeans(sample, *args)
        sizes.append((sample.size, centroids.size))
        return centroids

    monkeypatch.setattr(embedding_dedup, "spherical_kmeans", kmeans_spy)
    rng = np.random.default_rng(4)
    originals = l2_normalize(rng.normal(size=(300, 512)))
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(originals[:100], 0.99, rng)]
    )
    assert_equals_brute_force(
        collect_near_duplicates(spark, vectors, sample_values=2**15), vectors
    )
    ((sample_size, broadcast_size),) = sizes
    assert sample_size <= 2**15 and broadcast_size <= 2**15 / 8


def test_spherical_kmeans_recovers_orthogonal_centroids():
    rng = np.random.default_rng(3)
    sample = make_vectors_at_cosine(np.tile(np.eye(8)[:3], (100, 1)), 0.9, rng)
    assert spherical_kmeans(sample, 3, 0.95) == pytest.approx(np.eye(8)[:3], abs=0.06)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300]),
        (12, [1e-300, 0.0, 0.0]),
        (13, [1.0, 0.0]),
        (13, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    assert sorted(map(tuple, result.collect())) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (10, 4, 10, True),
        (11, 4, 10, False),
        (12, 4, 10, False),
        (13, 4, 10, False),
    ]


def test_duplicate_and_null_ids_preserve_links(spark):
    angles = [
        (5, 0),
        (None, 0.3),
        (6, 0.6),
        (1, 2),
        (7, 2.1),
        (7, 4),
        (2, 4.1),
        (3, 5),
        (None, 3),
    ]
    rows = [
        (vec_id, [float(np.cos(angle)), float(np.sin(angle))])
        for vec_id, angle in angles
    ]
    assert sorted(
        map(
            tuple,
            find_near_duplicate_vectors(make_embeddings_df(spark, rows)).collect(),
        )
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 2, 1, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_valid_vectors(spark, rows):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, rows)).filter(
        "kept"
    ).count() == len(rows)


def test_query_matches_brute_force(spark, data_dir):
    input_rows = queries.read_embeddings(spark, data_dir).orderBy("vec_id").collect()
    result = sorted(queries.embedding_near_duplicates(spark, data_dir).collect())
    assert_equals_brute_force(result, np.array([row.embedding for row in input_rows]))
