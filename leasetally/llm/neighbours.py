"""Inner-product nearest neighbour search using randomly rotated one-bit codes (Gao and Long, SIGMOD 2024).

Each vector's residual from its block centroid is randomly rotated and quantised to sign bits plus two scalars. These
give an unbiased estimate of any inner product, along with an error bound. A vector is scored exactly only if its
upper bound reaches the best scores already found for the query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from leasetally.llm.vectors import to_matrix, normalise_rows, deduplicate_vectors
from leasetally.operators.joins import repartition_for_fanout
from leasetally.session import materialize

# Approximate number of vector components per block.
VALUES_PER_BLOCK = 2**19
# Approximate number of inner products a task estimates per batch.
ESTIMATE_BATCH_SIZE = 2**20
BLOCK_SCHEMA = """dimension int, block long, vec_ids binary, centre binary, codes binary, scales binary,
    errors binary, vectors binary"""


@dataclass(frozen=True)
class BinaryQuantisedIndex:
    """A DataFrame with one row per block of quantised vectors, and the parameters used to encode them."""

    blocks: DataFrame
    least_bits: int
    seed: int


def build_index(
    vectors_df: DataFrame,
    min_bits: int = 128,
    seed: int = 0,
    block_values: int = VALUES_PER_BLOCK,
) -> BinaryQuantisedIndex:
    """Index vectors (vec_id, embedding) using one bit per dimension, padded to at least `min_bits`.

    Rows with a null id are skipped, as are vectors that are null, zero or have a null or non-finite component. Rows
    are deduplicated by id, keeping the greatest vector. Other columns are ignored; empty input returns an empty index.
    """
    assigned_df = _assign_blocks(
        _filter_valid_vectors(vectors_df), "block", block_values
    )
    grouped = repartition_for_fanout(assigned_df, ["dimension", "block"]).groupBy(
        "dimension", "block"
    )
    blocks_df = grouped.applyInArrow(
        lambda block: _encode_block(block, min_bits, seed), BLOCK_SCHEMA
    )
    return BinaryQuantisedIndex(materialize(blocks_df), min_bits, seed)


def find_nearest_neighbours(
    index: BinaryQuantisedIndex,
    queries_df: DataFrame,
    k: int,
    confidence: float = 2.5,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the `k` nearest neighbours of each query (vec_id, embedding): query_id, 1-based rank, vec_id, exact score.

    The error bound is `confidence` standard deviations wide; higher values improve recall but score more vectors
    exactly. Each pair of query block and index block is processed in its own task.

    A query never matches itself and is compared only with vectors of the same dimension; if there are fewer than `k`,
    all are returned. Ties are broken by the smaller id. Queries are filtered and deduplicated as in `build_index`.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    min_bits, seed = index.least_bits, index.seed
    assigned_queries_df = _assign_blocks(
        _filter_valid_vectors(queries_df), "lot", block_values
    )
    tile_cols = ["dimension", "block", "lot"]

    def replicate_per_block(
        df: DataFrame, block_col: str, other_df: DataFrame
    ) -> DataFrame:
        max_block_df = other_df.groupBy("dimension").agg(F.max(block_col).alias("last"))
        replicated_df = _join_dimension_stats(df, max_block_df).withColumn(
            block_col, explode(sequence(lit(0), "last"))
        )
        return repartition_for_fanout(replicated_df.drop("last"), tile_cols)

    index_tiles_df = replicate_per_block(index.blocks, "lot", assigned_queries_df)
    query_tiles_df = replicate_per_block(assigned_queries_df, "block", index.blocks)
    candidates_df = (
        index_tiles_df.groupBy(tile_cols)
        .cogroup(query_tiles_df.groupBy(tile_cols))
        .applyInArrow(
            lambda index_block, query_block: _search_block(
                index_block, query_block, k, confidence, min_bits, seed
            ),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def build_rotation_matrix(dimension: int, min_bits: int, seed: int) -> np.ndarray:
    """Build a random matrix with orthonormal rows that maps a vector to one dimension per code bit."""
    num_bits = 64 * math.ceil(max(dimension, min_bits) / 64)
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(num_bits, dimension)))
    return (q * np.sign(np.diag(r))).T


def quantise(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's packed sign bits, debiasing scale and standard error for inner products with unit vectors."""
    unit_vectors, norms = normalise_rows(residuals)
    rotated = unit_vectors @ rotation
    num_bits = rotation.shape[1]
    # Cosine similarity between a unit vector and its code, which is lowest for an axis-aligned vector.
    cosine = (np.abs(rotated).sum(axis=1) / math.sqrt(num_bits)).clip(num_bits**-0.5, 1)
    errors = norms * np.sqrt((1 - cosine**2) / (num_bits - 1)) / cosine
    return (
        np.packbits(rotated > 0, axis=1),
        norms / (cosine * math.sqrt(num_bits)),
        errors,
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    return deduplicate_vectors(vectors_df).filter(col("dimension").isNotNull())


def _join_dimension_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Broadcast join per-dimension stats, whose row count never exceeds the length of the longest vector."""
    return df.join(broadcast(stats_df), "dimension")


def _assign_blocks(
    vectors_df: DataFrame, block_col: str, block_values: int
) -> DataFrame:
    """Hash-partition each dimension's vectors by id into balanced blocks, spreading out duplicates and clusters."""
    block_counts_df = vectors_df.groupBy("dimension").agg(
        ceil(F.sum(_vector_cost()) / block_values).alias("count")
    )
    return (
        _join_dimension_stats(vectors_df, block_counts_df)
        .withColumn(block_col, pmod(xxhash64("vec_id"), "count"))
        .drop("count")
    )


def _vector_cost() -> Column:
    """Return the vector's dimension with a minimum of 64, since every code has at least 64 bits to unpack."""
    return greatest("dimension", lit(64))


def _encode_block(block: pa.Table, min_bits: int, seed: int) -> pa.Table:
    block = block.sort_by("vec_id")
    vectors = to_matrix(block["embedding"])
    centroid = vectors.mean(axis=0)
    codes, scales, errors = quantise(
        vectors - centroid, build_rotation_matrix(len(centroid), min_bits, seed)
    )
    arrays = {
        "vec_ids": block["vec_id"].to_numpy(),
        "centre": centroid,
        "codes": codes,
        "scales": scales,
        "errors": errors,
        "vectors": vectors,
    }
    key = {name: block[name][:1] for name in ("dimension", "block")}
    return pa.table(key | {name: [values.tobytes()] for name, values in arrays.items()})


def _search_block(
    index_block: pa.Table,
    query_block: pa.Table,
    k: int,
    confidence: float,
    min_bits: int,
    seed: int,
) -> pa.Table:
    """Return the `k` nearest vectors in `index_block` for each query in `query_block`."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(index_block) or not len(query_block):
        return schema.empty_table()
    (block,) = index_block.to_pylist()
    vec_ids = np.frombuffer(block["vec_ids"], np.int64)
    centroid, scales, errors, vectors = (
        np.frombuffer(block[name]) for name in ("centre", "scales", "errors", "vectors")
    )
    vectors = vectors.reshape(len(vec_ids), -1)
    signs = (
        np.unpackbits(np.frombuffer(block["codes"], np.uint8))
        .reshape(len(vec_ids), -1)
        .astype(np.float32)
        * 2
        - 1
    )
    query_ids = query_block["vec_id"].to_numpy()
    queries = to_matrix(query_block["embedding"])
    unit_queries, norms = normalise_rows(queries)
    rotated = (
        unit_queries @ build_rotation_matrix(len(centroid), min_bits, seed)
    ).astype(np.float32)

    results = []
    batch_size = max(1, ESTIMATE_BATCH_SIZE // len(vec_ids))
    for start in range(0, len(queries), batch_size):
        for i, products in enumerate(
            rotated[start : start + batch_size] @ signs.T, start
        ):
            query = queries[i]
            upper_bounds = (products * scales + confidence * errors) * norms[
                i
            ] + query @ centroid
            indices, scores = _rerank(
                vectors, query, upper_bounds, np.flatnonzero(vec_ids != query_ids[i]), k
            )
            results.append(
                (np.full(len(indices), query_ids[i]), vec_ids[indices], scores)
            )
    return pa.table([np.concatenate(column) for column in zip(*results)], schema=schema)


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    upper_bounds: np.ndarray,
    indices: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score a shortlist exactly, prune candidates whose upper bound is below its k-th best, and return the top `k`."""
    if len(indices) > 2 * k:
        upper_bounds = upper_bounds[indices]
        in_shortlist = upper_bounds >= np.partition(upper_bounds, -2 * k)[-2 * k]
        kth_best_score = np.partition(
            (vectors[indices[in_shortlist]] * query).sum(axis=1), -k
        )[-k]
        indices = indices[in_shortlist | (upper_bounds >= kth_best_score)]
    scores = (vectors[indices] * query).sum(axis=1)
    top_k = np.argsort(-scores, kind="stable")[:k]
    return indices[top_k], scores[top_k]
