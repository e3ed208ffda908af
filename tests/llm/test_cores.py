"""Large near-duplicate clusters get exact link counts without pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from leasetally.llm import embedding_dedup, jaccard
from tests.llm import test_embeddings, test_jaccard
from tests.llm.support import documents
from tests.support.tables import to_multiset, settings


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that spies on a module's function and records its return values in a list."""

    def spy_on(module, name):
        results, original = [], getattr(module, name)

        def wrapper(*args):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy_on


def generate_near_duplicates(count, length, max_edits, prefix="w"):
    rng = random.Random(count)
    for _ in range(count):
        words = [f"{prefix}{i}" for i in range(length)]
        for _ in range(rng.randint(1, max_edits)):
            words[rng.randrange(length)] = f"edit{rng.randrange(5)}"
        yield " ".join(words)


def test_tight_text_cluster_skips_pairwise_comparison(spark, results_of):
    tile_assignments = results_of(jaccard, "_seats")
    result_df = jaccard.jaccard_join(
        documents(spark, generate_near_duplicates(20_000, 200, 2))
    )
    assert to_multiset(
        result_df.groupBy("component_id", "n_links").count()
    ) == to_multiset([(0, 19_999, 20_000)])
    assert tile_assignments[0].isEmpty()


def test_text_clusters_with_core_and_border_members_match_brute_force(
    spark, results_of
):
    cores = results_of(jaccard, "shingle_cores")
    texts = [
        *generate_near_duplicates(400, 150, 5),
        *generate_near_duplicates(300, 180, 3),
        *generate_near_duplicates(250, 100, 2, "v"),
    ]
    texts += texts[::7]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = to_multiset(
            jaccard.jaccard_join(documents(spark, texts), shard_postings=10_000)
        )
    assert actual == to_multiset(test_jaccard.all_pairs(texts, 0.75, 5))
    core_count, member_count = (
        cores[0].agg(count_distinct("core"), F.count("*")).first()
    )
    assert core_count >= 2 and 200 < member_count < 800


def test_tight_vector_cluster_skips_pairwise_comparison(spark, results_of):
    blocks = results_of(embedding_dedup, "_blocks")
    matrix = (1 + np.random.default_rng(0).normal(size=(5000, 16)) * 0.02).astype(
        np.float32
    )
    result_df = embedding_dedup.find_embedding_duplicates(
        test_embeddings.make_embeddings_df(spark, matrix, [0] * 5000)
    )
    assert to_multiset(
        result_df.groupBy("component_id", "n_links").count()
    ) == to_multiset([(0, 4999, 5000)])
    assert [blocks_df.isEmpty() for blocks_df in blocks] == [True, True]


def test_vector_cluster_with_core_and_border_members_matches_brute_force(
    spark, results_of
):
    cores = results_of(embedding_dedup, "vector_cores")
    rng = np.random.default_rng(1)
    cluster = (
        1 + rng.normal(size=(600, 32)) * rng.uniform(0.01, 0.16, (600, 1))
    ) * rng.lognormal(size=(600, 1))
    matrix = np.vstack([cluster, cluster[::5]]).astype(np.float32)
    labels = [0] * 720
    result_df = embedding_dedup.find_embedding_duplicates(
        test_embeddings.make_embeddings_df(spark, matrix, labels), block_vectors=100
    )
    assert to_multiset(result_df) == to_multiset(
        test_embeddings.brute_force_clusters(matrix, labels)
    )
    assert 200 < cores[0].count() < 500
