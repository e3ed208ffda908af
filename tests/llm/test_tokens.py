"""Token ids match the tokenizers library and round-trip through ORC files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from leasetally.errors import MissingInputError
from leasetally.llm import tokens
from leasetally.llm.queries import token_file_contents
from leasetally.llm.token_files import (
    read_token_files,
    add_start_offsets,
    write_token_files,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import to_multiset, read_rows
from tests.support.tables import settings as session_settings

EDGE_CASE_FRAGMENTS = [
    *"aZsé.,'<|>1-_ \n\x0b\x1c\x85\xa0\u2003\u0301\u0338ΣİßÀàíK\x00商😀",
    *("'ll", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"),
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.CachedWordEncoder(Path(vocabulary).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_cache_eviction_does_not_change_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for text in (generate_text(200, seed) for seed in range(5)):
        assert encoder.encode([text.encode()])[0].tolist() == ids_of(text)


def test_other_vocabularies_encode_whole_texts(spark, tmp_path):
    vocabulary = tokens.resolve_vocabulary_path(name="byte_bpe_50k.json")
    text = "Two  Words,\n\n and more."
    write_token_files(
        documents(spark, [text]), str(tmp_path / "out"), vocabulary, 50256
    )
    (row,) = read_token_files(spark, str(tmp_path / "out")).collect()
    assert (
        Tokenizer.from_file(vocabulary).decode(row.token_ids) == text
        and row.token_ids[-1] == 50256
    )


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        tokens.resolve_vocabulary_path()


def test_sample_data_round_trips_through_token_files(spark, sample_dir, ids_of):
    docs = sorted(
        (row["doc_id"], [*ids_of(row["text"]), 2])
        for row in read_rows(sample_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    assert to_multiset(token_file_contents(spark, sample_dir)) == to_multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(docs, starts)
    )


def test_handles_edge_case_rows(spark, tmp_path, vocabulary, ids_of):
    write_token_files(
        make_edge_case_documents(spark), str(tmp_path / "out"), vocabulary, 2
    )
    actual_rows = (
        add_start_offsets(read_token_files(spark, str(tmp_path / "out")))
        .orderBy("position")
        .collect()
    )
    sorted_inputs = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    assert [(row.doc_id, row.token_ids) for row in actual_rows] == [
        (row[0], [*ids_of(row[1]), 2]) for row in sorted_inputs
    ]
    assert [row.start for row in actual_rows] == list(
        accumulate((row.n_tokens for row in actual_rows[:-1]), initial=0)
    )


def test_empty_table(spark, tmp_path, vocabulary):
    write_token_files(
        spark.createDataFrame([], DOCUMENT_SCHEMA), str(tmp_path / "out"), vocabulary, 2
    )
    assert (
        add_start_offsets(read_token_files(spark, str(tmp_path / "out"))).collect()
        == []
    )


def test_stripes_are_read_in_parallel_and_pruned(spark, tmp_path, vocabulary):
    texts = [(2 * i, generate_text(150, i % 997)) for i in range(24_000)]
    output_dir = str(tmp_path / "out")
    write_token_files(
        spark.createDataFrame(texts, "doc_id long, text string"),
        output_dir,
        vocabulary,
        2,
        2**17,
        1000,
    )
    files = list(Path(output_dir).glob("*.orc"))
    assert sum(orc.ORCFile(file).nstripes for file in files) > len(files)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert read_token_files(spark, output_dir).select(
            spark_partition_id()
        ).distinct().count() > len(files)

    def count_scanned_rows(doc_id):
        df = read_token_files(spark, output_dir, [doc_id])
        assert [row.doc_id for row in df.collect()] == ([] if doc_id % 2 else [doc_id])
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows(5000) <= 1000
    # An odd id falls within some row group's min/max range, so only the Bloom filter can prune that group.
    assert (
        sum(count_scanned_rows(doc_id) == 0 for doc_id in (101, 5001, 20_001, 33_333))
        >= 3
    )
