"""The Jaccard join finds exactly the same links as a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasetally.llm import divide_skip
from leasetally.llm.jaccard import drop_near_duplicates, jaccard_join
from leasetally.llm.queries import near_duplicate_texts
from leasetally.llm.shingles import compute_shingle_sets
from leasetally.statements import load_statement
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    WORD_PATTERN,
    documents,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
)
from tests.support.tables import assert_matches_sql, to_multiset


def build_shingles(text, width=5):
    words = [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def all_pairs(texts, threshold, width):
    shingle_sets = [build_shingles(text, width) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_overlapping_texts():
    """Return a shuffled corpus: a near-duplicate cluster, an edit chain, two templates, shared passages and exact duplicates."""
    rng = random.Random(0)

    def apply_edits(words, num_edits):
        words = words[: len(words) - rng.randrange(4)]
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return words

    base_words = generate_text(90, 1).split()
    chain = [generate_text(140, 2).split()]
    for _ in range(25):
        chain.append(apply_edits(chain[-1], 1))
    texts = [
        " ".join(words)
        for words in chain
        + [apply_edits(base_words, rng.randrange(4)) for _ in range(150)]
    ]
    texts += [f"{generate_text(30, 3)} page {i}" for i in range(40)]
    texts += [f"{generate_text(24, 4)} {generate_text(5, 100 + i)}" for i in range(20)]
    texts += [
        generate_text(24, 5),
        *(f"{generate_text(24, 5)} {generate_text(5, 200 + i)}" for i in range(20)),
    ]
    texts += [f"{generate_text(60, 6)} {generate_text(i, 300 + i)}" for i in range(60)]
    texts += [generate_text(50, 7)] * 100 + ["one two", "ONE\ttwo", "two one", "é", "É"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "shard_postings"), [(0.75, 5, 2000), (0.5, 2, 10**6)]
)
def test_overlapping_texts_match_brute_force(spark, threshold, width, shard_postings):
    texts = generate_overlapping_texts()
    result_df = jaccard_join(documents(spark, texts), threshold, width, shard_postings)
    assert to_multiset(result_df) == to_multiset(all_pairs(texts, threshold, width))


def test_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    assert to_multiset(jaccard_join(documents(spark, texts))) == to_multiset(
        [(0, 3, 0, 1), (1, 4, 0, 1), (2, 2, 2, 0), (3, 3, 3, 0)]
    )


def test_sample_data(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_texts(spark, sample_dir),
        sample_dir,
        load_statement("near_duplicate_texts"),
    )


def test_handles_edge_case_rows(spark):
    long_size = len(build_shingles(generate_text(60_000, 2)))
    typical_size = len(build_shingles(generate_text(40, 1)))
    assert to_multiset(jaccard_join(make_edge_case_documents(spark))) == to_multiset(
        [
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
            (4, long_size, 4, 0),
            (5, typical_size, -6, 1),
            (-6, typical_size, -6, 1),
            (2**62, 1, 2**62, 0),
        ]
    )


def test_finds_very_long_near_duplicates(spark):
    words = [f"w{i}" for i in range(400_000)]
    texts = [" ".join(words[start:]) for start in (0, 90_000, 200_000)]
    result_df = jaccard_join(documents(spark, texts))
    assert to_multiset(result_df) == to_multiset(
        [(0, 399_996, 0, 1), (1, 309_996, 0, 1), (2, 199_996, 2, 0)]
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, "a b"),
        (1, "A B"),
        (1, "A B"),
        (2, "x"),
        (2, "y"),
        (4, "y"),
        (5, None),
        (6, None),
        (None, "a b"),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [(1, "A B"), (2, "y"), (5, None), (6, None), (None, "a b")]
    )


def test_empty_table(spark):
    assert jaccard_join(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.text("aAb \n\x0b\x1c\x00é", max_size=60), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets([text.encode() for text in texts], width)
    ]
    reference_sets = [build_shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


@pytest.mark.parametrize(
    ("stride", "probe_cost"), [(1, 0.0085), (1, 0.5), (7, 0.2), (256, 0.0085)]
)
def test_search_returns_sets_meeting_min_overlap(monkeypatch, stride, probe_cost):
    monkeypatch.setattr(divide_skip, "STRIDE", stride)
    monkeypatch.setattr(divide_skip, "PROBE_COST", probe_cost)
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, 25)).astype(np.uint64) for _ in range(600)]
    index = divide_skip.InvertedIndex(sets)
    for query, min_overlap in zip(sets[:40], rng.integers(1, 10, 40)):
        overlaps = {
            set_id: len({*query} & {*sets[set_id]}) for set_id in range(10, 590)
        }
        actual = dict(zip(*index.search(query, min_overlap, 10, 590)))
        assert actual == {
            set_id: count for set_id, count in overlaps.items() if count >= min_overlap
        }
