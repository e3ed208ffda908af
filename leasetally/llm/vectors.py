"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size, struct, when


def deduplicate_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null vec_id, keeping the maximum by `dimension`, `embedding` and then `columns`.

    `dimension` is null for invalid vectors: those that are null, all zeros, or contain a null or non-finite component.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    dimension = when(
        is_finite & exists("embedding", lambda x: x != 0), size("embedding")
    )
    return (
        vectors.filter(col("vec_id").isNotNull())
        .select(
            col("vec_id").cast("long"),
            dimension.alias("dimension"),
            "embedding",
            *columns
        )
        .groupBy("vec_id")
        .agg(F.max(struct("dimension", "embedding", *columns)).alias("row"))
        .select("vec_id", "row.*")
    )


def to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def normalise_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms. Zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms
