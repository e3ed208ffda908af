"""Tests for nearest-neighbour search and embedding deduplication against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from leasetally.llm.embedding_dedup import find_embedding_duplicates, compute_num_passes
from leasetally.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    quantise,
    build_rotation_matrix,
)
from leasetally.llm.queries import near_duplicate_vectors, nearest_vectors
from leasetally.llm.vectors import normalise_rows
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support.tables import to_multiset, read_rows, settings

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0], 1),
    (0, [1.0, 0.0], 1),
    (1, [3.0, 0.125], 1),
    (2, [1.0, -0.0], 1),
    (3, [1.0, 0.0], 2),
    (4, [1.0, 0.0], None),
    (5, [-1.0, 0.0], None),
    (6, None, 1),
    (7, [0.0, 0.0], 1),
    (8, [1.0, None], 1),
    (9, [1.0, math.nan], 1),
    (10, [math.inf, 0.0], 1),
    (11, [], 1),
    (12, [1.0, 0.0, 0.0], 1),
    (None, [1.0, 0.0], 1),
]


def make_embeddings_df(spark, matrix, labels):
    return spark.createDataFrame(
        list(zip(range(len(matrix)), matrix.tolist(), labels)), EMBEDDING_SCHEMA
    )


def compute_recall(rows, matrix, query_ids, k):
    """Return recall@k, asserting that the scores are exact and ranked in order."""
    hits = 0
    for query_id in query_ids:
        scores = matrix.astype(float) @ matrix[query_id].astype(float)
        scores[query_id] = -math.inf
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores.round(9), kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def brute_force_clusters(matrix, labels):
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels), 1
        )
    ).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = find_connected_components(range(len(matrix)), edges)
    return [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(matrix))
    ]


def generate_vectors_at_cosine(rng, matrix, cosine):
    """Return a random unit vector for each row, with the given cosine similarity to that row."""
    unit_vectors, _ = normalise_rows(matrix)
    noise = rng.normal(size=matrix.shape)
    orthogonal, _ = normalise_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def load_sample_vectors(sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    return np.array([row["embedding"] for row in rows]), [row["label"] for row in rows]


def test_neighbour_recall_on_sample_data(spark, sample_dir):
    matrix, _ = load_sample_vectors(sample_dir)
    assert (
        compute_recall(
            nearest_vectors(spark, sample_dir).collect(),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.98
    )


def test_neighbour_recall_across_blocks_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = (
        (rng.normal(size=(3000, 24)) + 0.5) * rng.lognormal(0, 0.4, (3000, 1))
    ).astype(np.float32)
    matrix[::3] = 3 * matrix[0]
    vectors_df = make_embeddings_df(spark, matrix, [0] * 3000)
    index = build_index(vectors_df, block_values=64 * 700)
    result_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 10, block_values=64 * 60
    )
    assert (
        index.blocks.count() == 5
        and compute_recall(result_df.collect(), matrix, range(0, 3000, 20), 10) >= 0.98
    )


def test_quantised_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    residuals = rng.normal(size=(4000, 64)) * 3
    query = np.eye(64)[0]
    rotation = build_rotation_matrix(64, 128, 0)
    codes, scales, errors = quantise(residuals, rotation)
    z_scores = (
        (np.unpackbits(codes, axis=1) * 2.0 - 1) @ (query @ rotation) * scales
        - residuals @ query
    ) / errors
    assert (
        codes.shape == (4000, 16)
        and abs(z_scores.mean()) < 0.05
        and 0.9 < z_scores.std() < 1.1
    )


def test_neighbour_search_handles_edge_case_rows(spark):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_VECTORS, EMBEDDING_SCHEMA)
    )
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 5"), 20
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (0, 1, 1, 3.0),
            (0, 2, 2, 1.0),
            (0, 3, 3, 1.0),
            (0, 4, 4, 1.0),
            (0, 5, 5, -1.0),
        ]
    )


def test_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    assert to_multiset(near_duplicate_vectors(spark, sample_dir)) == to_multiset(
        brute_force_clusters(*load_sample_vectors(sample_dir))
    )


def test_finds_duplicates_in_clusters_chains_and_pairs(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(900, 32))
    cluster = base_vectors[0] + rng.normal(size=(500, 32)) * 0.11
    angles = np.arange(25)[:, None] * 0.12
    chain = np.cos(angles) * base_vectors[1] + np.sin(angles) * base_vectors[2]
    pairs = base_vectors[100:250] + rng.normal(size=(150, 32)) * 0.19
    matrix = rng.permutation(
        np.vstack([base_vectors, cluster, chain, pairs, [base_vectors[3]] * 200])
    ).astype(np.float32)
    labels = (rng.random(len(matrix)) < 0.1).astype(int).tolist()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = to_multiset(
            find_embedding_duplicates(
                make_embeddings_df(spark, matrix, labels),
                window=32,
                miss_rate=1e-8,
                block_vectors=120,
            )
        )
    assert actual == to_multiset(brute_force_clusters(matrix, labels))


@pytest.mark.parametrize(
    "mutual_cosine", [0.93, 0.965], ids=["dense cluster", "loose crowd"]
)
def test_finds_duplicates_in_cluster_much_larger_than_window(spark, mutual_cosine):
    rng = np.random.default_rng(3)
    cluster = generate_vectors_at_cosine(
        rng, np.ones((3000, 64)), math.sqrt(mutual_cosine)
    )
    tight_cluster = generate_vectors_at_cosine(rng, cluster[[0] * 200], 0.999)
    near_duplicates = generate_vectors_at_cosine(
        rng, np.vstack([cluster[:400], tight_cluster[:50]]), 0.9805
    )
    matrix = rng.permutation(
        np.vstack([cluster, tight_cluster, near_duplicates, rng.normal(size=(500, 64))])
    ).astype(np.float32)
    labels = (rng.random(len(matrix)) < 0.1).astype(int).tolist()
    assert to_multiset(
        find_embedding_duplicates(make_embeddings_df(spark, matrix, labels))
    ) == to_multiset(brute_force_clusters(matrix, labels))


def test_deduplication_handles_edge_case_rows(spark):
    result_df = find_embedding_duplicates(
        with_conflicting_columns(
            spark.createDataFrame(EDGE_CASE_VECTORS, EMBEDDING_SCHEMA)
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(3, 13)]
    assert to_multiset(result_df) == to_multiset(
        [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), *singletons]
    )


def test_num_passes_grows_with_vector_count():
    assert [
        compute_num_passes(count, 0.98, 64, 0.0001) for count in (0, 10**5, 10**9)
    ] == [4, 14, 40]
    assert compute_num_passes(10**9, 1, 64, 0.0001) == 1


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df, 5).collect() == []
    assert find_embedding_duplicates(empty_df).collect() == []
