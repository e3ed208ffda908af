"""Pack documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A chunk of n tokens uses n of a sequence's tokens, one document slot, and n * n of its attention budget, since
attention does not cross chunk boundaries. Chunks are placed longest first. Among the sequences that satisfy all three
limits, each chunk goes to the one left with the smallest weighted norm of remaining capacity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from leasetally.llm.arrays import lengths_to_offsets, expand_run_lengths
from leasetally.llm.tokens import encode_documents

# Approximate text size of a pool (a partition packed independently). It fills ~1000 sequences, with ~1 underfilled.
POOL_BYTES = 16 * 2**20
# Per-document overhead counted towards the pool size, in addition to the text.
ROW_OVERHEAD_BYTES = 200


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the `weights` of tokens, documents and attention cost in the best-fit score.

    The `documents` and `attention` limits default to the maximum possible for a sequence of length `tokens`.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise ValueError(
                "Capacities must be at least 1, and weights must not be negative."
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs_df: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenise and pack documents (doc_id, text), returning the columns of `chunk_documents` and `pack_chunks`.

    A null or empty text encodes to just `end_id`, and long texts are split into chunks. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    return pack_chunks(
        chunk_documents(docs_df, vocabulary, end_id, capacity),
        compute_num_pools(docs_df),
        capacity,
    )


def chunk_documents(
    docs_df: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split the result only if it does not fit in one sequence.

    Returns doc_id, piece (0-based chunk index), start (token offset in the document), length, and token_ids as
    little-endian 32-bit integers.
    """
    max_length = capacity.longest_piece

    def build_chunk_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        doc_lengths = np.diff(offsets)
        doc_indices, chunk_indices = expand_run_lengths(
            (doc_lengths + max_length - 1) // max_length
        )
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * max_length, max_length
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(4 * lengths).astype(np.int32)),
            pa.py_buffer(token_ids.astype("<u4")),
        ]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_length,
                "length": lengths,
                "token_ids": pa.Array.from_buffers(
                    pa.binary(), len(chunk_indices), buffers
                ),
            }
        )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return encode_documents(docs_df, vocabulary, end_id, build_chunk_batch, schema)


def compute_num_pools(docs_df: DataFrame, pool_bytes: int = POOL_BYTES) -> int:
    """Return the number of pools needed for each to hold about `pool_bytes` of text."""
    (corpus_bytes,) = docs_df.agg(
        F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES)
    ).first()
    return math.ceil((corpus_bytes or 1) / pool_bytes)


def pack_chunks(
    chunks_df: DataFrame,
    num_pools: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Assign each chunk (doc_id, piece, length) a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Chunks are hash-partitioned into `num_pools` pools, so each pool has the same length distribution regardless of
    corpus order, and the pools are packed in parallel. Chunks of equal length are placed in id order, and ties go to
    the sequence opened first. Other columns are passed through.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    pool_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_pools))
    assigned_df = chunks_df.withColumn("sequence_id", shiftleft(pool_id, 32))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_indices, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        assignments = {
            "sequence_id": pool["sequence_id"].to_numpy() + sequence_indices,
            "offset": offsets,
        }
        return pa.table(dict(zip(pool.column_names, pool.columns)) | assignments)

    schema = StructType([*assigned_df.schema, *StructType.fromDDL("offset long")])
    return (
        assigned_df.repartition(num_pools, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group `pack_documents` output into one row per sequence: `token_ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return the sequence index and offset of each."""
    if lengths.max(initial=0) > capacity.longest_piece:
        raise ValueError(
            f"A piece of {lengths.max()} tokens does not fit into an empty sequence."
        )
    limits = np.array(capacity.limits, float)
    weights = np.array(capacity.weights) / limits**2
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2], float)
        slack = free_capacity[:, :num_sequences] - demand[:, None]
        candidates = np.flatnonzero(slack.min(axis=0) >= 0)
        best_index = (
            candidates[np.argmin(weights @ slack[:, candidates] ** 2)]
            if len(candidates)
            else num_sequences
        )
        sequence_indices[i], offsets[i] = (
            best_index,
            limits[0] - free_capacity[0, best_index],
        )
        free_capacity[:, best_index] -= demand
        num_sequences = max(num_sequences, best_index + 1)
    return sequence_indices, offsets
