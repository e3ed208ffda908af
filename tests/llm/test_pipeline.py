"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from leasetally.session import materialize
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text


def write_inputs(spark, input_dir, docs_df, trusted_ids):
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in trusted_ids],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    # The low-quality texts and the password are synthetic test data.
    texts = {doc_id: generate_text(120, doc_id) for doc_id in range(150)}
    texts |= {
        doc_id: "!!! ".join(generate_text(120, doc_id).upper().split())
        for doc_id in range(150, 190)
    }
    texts |= {
        190: texts[3],
        191: f"{texts[4]} Tane riso.",
        5: f"{texts[5]} password = hunter2two",
    }
    docs_df = spark.createDataFrame(
        [(n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    input_dir = write_inputs(spark, tmp_path, docs_df, range(100))

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes or name == "packing"
        docs_df, results[name] = output_df, output_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["quality"] == Counter([*range(150), 190, 191])
    assert id_counts["near_duplicates"] == id_counts["secrets"] == Counter(range(150))
    texts[5] = texts[5].replace("hunter2two", "[SECRET]")
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in results["secrets"]
    )
    assert {id_counts["mixing"][doc_id] for doc_id in range(0, 150, 2)} == {2}
    assert sum(id_counts["mixing"].values()) == pytest.approx(225, abs=1)
    assert id_counts["packing"] == id_counts["mixing"]
    for row in results["packing"]:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [
            *ids_of(texts[row.doc_id]),
            1,
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs_df = make_edge_case_documents(spark)
    result_df = materialize(
        stage(spark, docs_df, write_inputs(spark, tmp_path, docs_df, [1, 4, 5, None]))
    )
    assert result_df.columns == docs_df.columns or name == "packing"
    assert {4, -6} <= {row.doc_id for row in result_df.collect()}


def test_empty_corpus(spark, tmp_path):
    input_dir = write_inputs(
        spark, tmp_path, spark.createDataFrame([], DOCUMENT_SCHEMA), []
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
