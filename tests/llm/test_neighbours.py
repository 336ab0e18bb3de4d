from collections import defaultdict

import numpy as np
import pytest

from takthouse.llm.jobs import nearest_embeddings
from takthouse.llm.kdtree import KdTree
from takthouse.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.comparison import values
from tests.llm.corpora import rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    neighbours_df, rows: list[tuple], every: int, k: int = 5
) -> float:
    """Assert that ranks, scores and row counts are correct, and return recall@k against brute-force search."""
    vectors = {vec_id: np.array(vector or [0], float) for vec_id, vector in rows}
    unit_vectors = {
        vec_id: v / np.linalg.norm(v)
        for vec_id, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    }
    results = defaultdict(list)
    for query_id, rank, vec_id, score in values(
        neighbours_df, "query_id", "rank", "vec_id", "score"
    ):
        results[query_id].append((-score, vec_id))
        assert rank == len(results[query_id]) and score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
    assert results.keys() == {vec_id for vec_id in unit_vectors if vec_id % every == 0}
    ids = np.array(list(unit_vectors))
    matrix = np.array(list(unit_vectors.values()))
    hits = 0
    for query_id, neighbours in results.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        ranked_ids = ids[
            np.lexsort((ids, -np.round(matrix @ unit_vectors[query_id], 12)))
        ]
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (k * len(results)) if results else 1.0


def test_recall_against_brute_force(spark, corpus):
    rows = rows_of(corpus, "embeddings", "vec_id", "embedding")
    assert (
        validate_and_compute_recall(nearest_embeddings(spark, corpus), rows, every=50)
        >= 0.95
    )


@pytest.mark.parametrize("clusters", [0, 40], ids=["uniform", "clustered"])
def test_recall_holds_across_cells(spark, clusters):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((6000, 32))
    if clusters:
        vectors += (
            4 * rng.standard_normal((clusters, 32))[rng.integers(clusters, size=6000)]
        )
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert (
        validate_and_compute_recall(
            nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 5), rows, every=20
        )
        >= 0.97
    )


def test_breaks_ties_by_id_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (4, [1.0, 0.0]),
        (3, [0.0, 1e300]),
        (2, [0.0, -1e-300]),
        (1, [-2.0]),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(df, df.filter("vec_id = 4"), 5)
    assert values(neighbours_df, "rank", "vec_id", "score") == [
        (1, 2, 0.0),
        (2, 3, 0.0),
        (3, 1, -1.0),
    ]


def test_returns_smallest_ids_among_many_parallel_vectors(spark):
    vectors = np.random.default_rng(7).standard_normal((1800, 16))
    vectors[::3] = vectors[0] * 2.0 ** np.arange(-300, 300)[:, None]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(df, df.filter("vec_id IN (3, 1500)"), 2)
    assert values(neighbours_df, "query_id", "rank", "vec_id") == [
        (3, 1, 0),
        (3, 2, 6),
        (1500, 1, 0),
        (1500, 2, 3),
    ]


def test_kdtree_radius_search_misses_no_points_and_prunes_most_leaves():
    points, centres = np.split(
        np.random.default_rng(6).standard_normal((2050, 3)), [2000]
    )
    tree = KdTree.fit(points, 100)
    query_indices, leaf_ids, squared_distances = tree.leaves_within(
        centres, np.full(50, 0.25)
    )
    lower_bounds = np.full((50, tree.leaves), 0.25)
    lower_bounds[query_indices, leaf_ids] = squared_distances
    assert (
        lower_bounds[:, tree.locate(points)]
        <= ((centres[:, None] - points) ** 2).sum(axis=2)
    ).all()
    assert len(query_indices) < 0.2 * lower_bounds.size


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 10, 23.209)],
)
def test_chi_square_quantiles_match_tabulated_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)
