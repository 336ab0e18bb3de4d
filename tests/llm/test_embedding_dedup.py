from itertools import product

import numpy as np
import pytest

from takthouse.llm.cap_filters import CapFilters
from takthouse.llm.embedding_dedup import embedding_components
from takthouse.llm.jobs import near_duplicate_embeddings
from takthouse.llm.vectors import normalize_rows
from tests.comparison import values
from tests.llm.corpora import rows_of, min_connected_ids, random_vector_at_cosine

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    vectors = [np.array(vector or [0], float) for _, vector in rows]
    valid_indices = [
        i
        for i, vector in enumerate(vectors)
        if np.isfinite(vector).all() and vector.any()
    ]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    if valid_indices:
        unit_vectors = normalize_rows(np.array([vectors[i] for i in valid_indices]))
        adjacency[np.ix_(valid_indices, valid_indices)] = (
            unit_vectors @ unit_vectors.T >= 0.9
        )
        np.fill_diagonal(adjacency, False)
    return sorted(
        zip(ids, adjacency.sum(axis=1).tolist(), min_connected_ids(ids, adjacency))
    )


def test_edge_counts_and_components_match_brute_force(spark, corpus):
    actual = values(
        near_duplicate_embeddings(spark, corpus),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    expected = brute_force_dedup(rows_of(corpus, "embeddings", "vec_id", "embedding"))
    assert actual == [(*row, row[0] == row[2]) for row in expected]


@pytest.mark.parametrize("dimension", [3, 64])
def test_counts_each_pair_once_in_loose_clusters_and_chains(
    spark, tiny_batches, dimension
):
    rng = np.random.default_rng(7)
    centre, *vectors = rng.standard_normal((41, dimension))
    vectors += [
        random_vector_at_cosine(rng, vector, cosine)
        for vector, cosine in zip(vectors, [0.899999, 0.900001] * 20)
    ]
    for _ in range(20):
        vectors.append(random_vector_at_cosine(rng, vectors[-1], 0.92))
    vectors += [
        random_vector_at_cosine(rng, centre, rng.uniform(0.88, 1)) for _ in range(120)
    ]
    rows = list(
        zip(
            rng.permutation(999).tolist(),
            (vector.tolist() for vector in [*vectors, *vectors[::7]]),
        )
    )
    components_df = embedding_components(
        spark.createDataFrame(rows, VECTOR_SCHEMA), recall=1 - 1e-7, tile_rows=16
    )
    assert values(
        components_df, "vec_id", "n_links", "component_id"
    ) == brute_force_dedup(rows)


def test_list_decoding_matches_brute_force_threshold_check():
    filters = CapFilters(dimension=66, blocks=3, words=9, codes=3, seed=1)
    unit_vectors = normalize_rows(np.random.default_rng(8).standard_normal((200, 66)))
    directions = np.array(
        [
            sum(codewords)
            for code in range(3)
            for codewords in product(*filters.codebook(code))
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    assert sorted(zip(*filters.passed(unit_vectors))) == list(
        zip(*np.nonzero(unit_vectors @ directions.T >= filters.height))
    )


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**9])
def test_calibrated_filters_have_high_recall_at_similarity_threshold(vectors):
    rng = np.random.default_rng(9)
    filters = CapFilters.calibrated(vectors, 64, 0.9, recall=0.998, seed=42)
    left = normalize_rows(rng.standard_normal((1000, 64)))
    right = np.array([random_vector_at_cosine(rng, vector, 0.9) for vector in left])
    left_entries = set(zip(*filters.passed(left)))
    assert (
        len({row for row, _ in left_entries & set(zip(*filters.passed(right)))}) >= 990
    )
    assert len(left_entries) < 200 * len(left)
