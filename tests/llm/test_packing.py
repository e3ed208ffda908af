"""Sequence packing preserves every token, respects all capacity limits and leaves little unused space."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasetally.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_chunks,
)
from leasetally.llm.queries import packed_pieces
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_executed_plan,
)
from tests.support.tables import to_multiset, read_rows


def split_into_chunks(doc_id, ids, max_length=4096):
    for chunk_index, start in enumerate(range(0, len(ids), max_length)):
        chunk_ids = np.array(ids[start : start + max_length], "<u4")
        yield doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes()


def get_sequence_lengths(rows):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_sample_data(spark, sample_dir, ids_of):
    rows = packed_pieces(spark, sample_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*chunk, zlib.crc32(ids))
        for doc in read_rows(sample_dir, "documents")
        for *chunk, ids in split_into_chunks(doc["doc_id"], [*ids_of(doc["text"]), 1])
    )
    lengths = get_sequence_lengths(rows)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_checksums_are_computed_after_packing(spark, sample_dir):
    after_packing, _, up_to_packing = get_executed_plan(
        packed_pieces(spark, sample_dir)
    ).partition("FlatMapGroupsInArrow")
    assert "crc32(token_ids" in after_packing and "crc32" not in up_to_packing


def test_handles_edge_case_rows(spark, vocabulary, ids_of):
    rows = pack_documents(make_edge_case_documents(spark), vocabulary, 1).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        chunk
        for doc_id, text, *_ in make_edge_case_rows()
        for chunk in split_into_chunks(doc_id, [*ids_of(text), 1])
    )
    assert max(get_sequence_lengths(rows)) == 4096


def test_splits_only_oversized_documents_and_assembles_token_ids(
    spark, vocabulary, ids_of
):
    packed_df = pack_documents(
        documents(spark, ["a " * 7, "b " * 8, "c " * 5]),
        vocabulary,
        1,
        SequenceCapacity(8),
    )
    a, b, c = ids_of("a b c")
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert [
        (np.frombuffer(row.token_ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in sequences
    ] == [
        ([a] * 7 + [1], [0], [0]),
        ([b] * 8, [1], [0]),
        ([c] * 5 + [1, 1], [2, 1], [0, 6]),
    ]


def test_packs_length_sorted_corpus_efficiently_across_pools(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id div 100 AS length"
    )
    lengths = get_sequence_lengths(
        pack_chunks(chunks_df, 4, SequenceCapacity(100)).collect()
    )
    assert (
        sum(lengths) == 183_000 and max(lengths) <= 100 and len(lengths) <= 1830 * 1.01
    )


def test_empty_table(spark, vocabulary):
    assert (
        pack_documents(
            spark.createDataFrame([], DOCUMENT_SCHEMA), vocabulary, 1
        ).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 10), max_size=60), st.integers(1, 6), st.integers(100, 400)
)
def test_best_fit_respects_capacity_and_opens_sequences_only_when_needed(
    lengths, max_documents, max_attention
):
    def fits(chunk_lengths):
        return (
            sum(chunk_lengths) <= 20
            and len(chunk_lengths) <= max_documents
            and sum(n * n for n in chunk_lengths) <= max_attention
        )

    by_sequence = defaultdict(list)
    for length, sequence_id, offset in zip(
        lengths,
        *pack_best_fit(
            np.array(lengths), SequenceCapacity(20, max_documents, max_attention)
        ),
    ):
        assert sequence_id in by_sequence or not any(
            fits([*chunk_lengths, length]) for chunk_lengths in by_sequence.values()
        )
        assert offset == sum(by_sequence[sequence_id]) and fits(
            [*by_sequence[sequence_id], length]
        )
        by_sequence[sequence_id].append(length)


@pytest.mark.parametrize(
    ("weights", "chosen"), [((1, 0, 0), 1), ((0, 1, 0), 1), ((0, 0, 1), 0)]
)
def test_weights_select_among_sequences_with_free_capacity(weights, chosen):
    sequence_ids, _ = pack_best_fit(
        np.array([16, 9, 9, 2]), SequenceCapacity(20, weights=weights)
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_attention_limit_caps_chunk_length():
    assert SequenceCapacity(4096, attention=2048**2).longest_piece == 2048
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit(np.array([2049]), SequenceCapacity(4096, attention=2048**2))
