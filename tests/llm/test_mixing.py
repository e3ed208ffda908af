"""Source mixing meets each source's target size without exceeding the per-document copy limit."""

from collections import Counter, defaultdict

import pytest

from leasetally.llm.mixing import fixed_weights, mix_sources, plan_mix, cyclic_weights
from leasetally.llm.queries import source_mix
from tests.llm.support import DOCUMENT_SCHEMA, WORD_PATTERN, make_edge_case_documents
from tests.support.tables import to_multiset, read_rows, settings


def compute_expected_targets(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at twice its size, and redistribute the remainder."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        size_per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if size_per_weight * weights[name] > 2 * sizes[name]
            }
        ):
            return capped | {name: size_per_weight * weights[name] for name in uncapped}
        capped |= newly_capped
    return capped


def assert_meets_targets(rows, budget=1.5):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in names}
    targets = compute_expected_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, budget
    )
    for name, source_rows in by_source.items():
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(targets[name]))
            for row in source_rows
        )
        assert all(
            abs(row.copies - targets[name] / (sizes[name] or 1)) < 1
            for row in source_rows
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - targets[name]
        ) <= max(row.size for row in source_rows)


def make_skewed_corpus(spark):
    names = ["hot", "hot", "hot", "Z", "é", "\uffff", "😀", None, "a"]
    rows = [
        (doc_id, "w " * (doc_id % 37), None, names[doc_id % 9], 0)
        for doc_id in range(2700)
    ]
    return spark.createDataFrame(
        [*rows, (-1, "one word", None, "b", 0)], DOCUMENT_SCHEMA
    )


def test_sample_data(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    docs = read_rows(sample_dir, "documents")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc["doc_id"], len(WORD_PATTERN.findall(doc["text"] or ""))) for doc in docs
    )
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
    assert_meets_targets(rows)


def test_plan_for_skewed_source_is_independent_of_partitioning(spark):
    rows = plan_mix(make_skewed_corpus(spark), cyclic_weights([5, 2, 1]), 1.5).collect()
    assert_meets_targets(rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_multiset(
            plan_mix(
                make_skewed_corpus(spark).repartition(3), cyclic_weights([5, 2, 1]), 1.5
            )
        ) == to_multiset(rows)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    weight_fn = cyclic_weights([5, 2, 1])
    plan = plan_mix(docs_df, weight_fn, 1.5).collect()
    assert len(plan) == docs_df.count()
    assert_meets_targets(plan)
    mixed_df = mix_sources(docs_df, weight_fn, 1.5)
    rows = mixed_df.collect()
    assert (
        mixed_df.columns == docs_df.columns
        and to_multiset(rows).keys() <= to_multiset(docs_df).keys()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_fixed_weights_with_oversized_budget_are_capped_at_max_copies(spark):
    plan_df = plan_mix(
        make_skewed_corpus(spark),
        fixed_weights({"hot": 1, None: 3}),
        budget=10,
        max_copies=3,
    )
    copies_by_source = dict(
        plan_df.select("source", "copies").filter("copies > 0").distinct().collect()
    )
    assert copies_by_source == {"hot": 3, None: 3}


def test_empty_table(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], DOCUMENT_SCHEMA), cyclic_weights([1])
        ).collect()
        == []
    )
