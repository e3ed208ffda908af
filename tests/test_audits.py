"""Tests that the optimised similarity searches match a brute-force, all-pairs comparison."""

import random

import pytest

from leasetally.audits import exports, queries
from leasetally.audits.similarity import find_similar_exports
from leasetally.audits.spelling import find_closest_match
from leasetally.statements import load_statement
from tests.support import plain
from tests.support.tables import FEB, MAR, to_multiset, connect_duckdb, read_rows


def add_typos(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "B", " ", "😀"])
            + text[position + rng.randrange(2) :]
        )
    return text


def assert_closest_matches(spark, search_terms, candidates):
    input_dfs = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in (search_terms, candidates)
    )
    actual_df = find_closest_match(*input_dfs).select("text", "suggestion", "distance")
    assert to_multiset(actual_df) == to_multiset(
        (text, *plain.nearest(text, candidates)) for text in search_terms
    )


def test_finds_closest_match_across_string_lengths(spark):
    rng = random.Random(0)
    candidates = sorted(
        {
            "".join(rng.choices("abAÉé😀", k=length))
            for length in [*range(16)] * 6 + [40, 41, 130]
        }
    )
    search_terms = sorted(
        {
            add_typos(text, num_edits, rng)
            for text in candidates
            for num_edits in (0, 1, 2, 2, 3, 5)
        }
    )
    assert_closest_matches(spark, search_terms, candidates)


def test_finds_closest_match_among_numbered_keys_with_common_prefix(spark):
    rng = random.Random(0)
    prefix = "regional-office-store-"
    numbers = [f"{number:04}" for number in rng.sample(range(10_000), 300)]
    search_terms = {
        prefix + add_typos(number, num_edits, rng)
        for number in numbers[:20]
        for num_edits in (1, 2, 4)
    }
    search_terms |= {
        add_typos(prefix + number, num_edits, rng)
        for number in numbers[:20]
        for num_edits in (2, 3)
    }
    assert_closest_matches(
        spark, sorted(search_terms), [prefix + number for number in numbers]
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_key_suggestions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    connection = connect_duckdb(data_dir)
    customer_by_key = dict(
        connection.sql(load_statement("customer_directory"))
        .select("source_key, customer")
        .fetchall()
    )
    expected = []
    for (key,) in (
        connection.sql(load_statement("unmapped_customers"))
        .select("source_key")
        .distinct()
        .fetchall()
    ):
        suggestion, distance = plain.nearest(key, list(customer_by_key))
        expected.append((key, suggestion, customer_by_key.get(suggestion), distance))
    assert to_multiset(
        queries.unmapped_key_suggestions(spark, data_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_code_suggestions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    priced_codes = {row["type_code"] for row in read_rows(data_dir, "prices")} - {None}
    connection = connect_duckdb(data_dir)
    assert to_multiset(
        queries.unpriced_code_suggestions(spark, data_dir)
    ) == to_multiset(
        (
            customer,
            code,
            *plain.nearest(
                code,
                [
                    candidate
                    for candidate in priced_codes
                    if candidate.startswith(f"{customer}_")
                ],
            ),
        )
        for customer, code, *_ in connection.sql(
            load_statement("unpriced_codes")
        ).fetchall()
    )


@pytest.mark.parametrize("threshold", [0.7, 0.4])
def test_finds_all_export_pairs_meeting_jaccard_threshold(tables_of, threshold):
    rng = random.Random(0)
    base_sets = [set(rng.sample(range(60), size)) for size in (1, 2, 5, 10, 30)]
    contract_ids_by_key = {"seven": set(range(100, 107)), "ten": set(range(100, 110))}
    for index in range(70):
        unique_ids = {1000 + index} if rng.random() < 0.4 else set()
        contract_ids_by_key[f"k{index}"] = (
            rng.choice(base_sets) ^ set(rng.sample(range(60), rng.choice([0, 0, 1, 4])))
            | unique_ids
        )
    leases = [
        {"source_key": key, "contract_id": contract_id, "contract_name": "Mall"}
        for key, contract_ids in contract_ids_by_key.items()
        for contract_id in [*contract_ids, *sorted(contract_ids)[:2], None]
    ]
    pairs = [
        (
            FEB,
            left_key,
            right_key,
            len(left_ids & right_ids),
            len(left_ids & right_ids) / len(left_ids | right_ids),
        )
        for left_key, left_ids in contract_ids_by_key.items()
        for right_key, right_ids in contract_ids_by_key.items()
        if left_key < right_key and left_ids & right_ids
    ]
    actual_df = find_similar_exports(tables_of(leases=leases)["leases"], threshold)
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in pairs if pair[-1] >= threshold
    )


def test_exports_with_equal_checksums_are_still_compared_row_by_row(tables_of):
    def make_export_rows(source_key, month, *rows):
        return [{"source_key": source_key, "period_end": month, **row} for row in rows]

    contract_1 = {"contract_id": "1"}
    contract_2 = {"contract_id": "2"}
    leases = [
        *make_export_rows("pairs", FEB, contract_1, contract_1),
        *make_export_rows("pairs", MAR, contract_2, contract_2),
        *make_export_rows("shifted", FEB, {"region": "x"}),
        *make_export_rows("shifted", MAR, {"remarks": "x"}),
        *make_export_rows("same", FEB, contract_1, contract_2, contract_2, {}),
        *make_export_rows("same", MAR, {}, contract_2, contract_1, contract_2),
    ]
    assert to_multiset(
        exports.find_unchanged_exports(tables_of(leases=leases)["leases"])
    ) == to_multiset([(MAR, "same", 4)])
