"""Reading and writing token ids as ORC files, with one row per document, sorted by document id.

ORC stores a stripe's token ids in a single run-length encoded integer stream. Stripes are read independently, so one
file can be split across many tasks. Each row group has min/max statistics and a Bloom filter on its document ids, so a
lookup of a few documents decodes only the row groups that contain them.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
)

from leasetally.llm.prefix_sums import add_exclusive_prefix_sum
from leasetally.llm.ranges import partition_by_splitters
from leasetally.llm.tokens import encode_documents
from leasetally.session import task_count

TOKEN_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>"
# The low bits of `position` hold the row's index within its file; the remaining high bits hold the file index.
POSITION_BITS = 33


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    index_rows: int = 1000,
) -> None:
    """Tokenize the documents (doc_id, text), append `end_id` to each, and write them as ORC to a new directory.

    Each task writes one range of document ids, and the output is committed only after all tasks succeed.

    Null or empty text produces only `end_id`, and long text is never truncated. Every row is written: null ids sort
    first, and rows with duplicate ids are adjacent and sorted by text. Other columns are ignored. Empty input
    produces a directory that reads back as empty.
    """
    docs, num_files = docs.select(col("doc_id").cast("long"), "text"), task_count(
        docs.sparkSession
    )
    quantiles = lit([i / num_files for i in range(num_files)])
    (lower_bounds,) = docs.agg(
        percentile_approx("doc_id", quantiles, 100 * num_files)
    ).first()
    sorted_df = partition_by_splitters(
        docs, "doc_id", (lower_bounds or [])[1:]
    ).sortWithinPartitions("doc_id", "text")
    tokens_df = encode_documents(
        sorted_df, vocabulary, end_id, _to_record_batch, TOKEN_SCHEMA
    )
    tokens_df.withColumn("position", monotonically_increasing_id()).write.options(
        **{
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            # By default the writer checks the stripe size every 5000 rows, which is too infrequent for rows this large.
            "orc.rows.between.memory.checks": 100,
            "orc.row.index.stride": index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
    ).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read (doc_id, n_tokens, token_ids, position) rows, optionally filtered to `doc_ids` using the ORC indexes."""
    tokens_df = spark.read.schema(f"{TOKEN_SCHEMA}, position long").orc(path)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def add_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add `start`, the number of tokens that precede each row. The input must contain all rows of the token files."""
    sliced_df = tokens_df.withColumn("slice", shiftright("position", POSITION_BITS))
    return add_exclusive_prefix_sum(sliced_df, "start", col("n_tokens"), ["position"])


def _to_record_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    return pa.record_batch(
        {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "token_ids": token_ids}
    )
