"""Range partitioning with precomputed key boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, when


def partition_by_splitters(
    df: DataFrame, key: str, splitters: Sequence[int]
) -> DataFrame:
    """Add `part`, the number of sorted `splitters` <= the row's key, and repartition with it as the partition id.

    Null keys go to partition 0. Unlike `repartitionByRange`, this avoids an extra scan of all columns for sampling.
    """
    bounds = long_array_literal(splitters)
    df = df.withColumn("part", lit(0))
    for bit in reversed(range(len(splitters).bit_length())):
        stride = when(
            get(bounds, col("part") + 2**bit - 1) <= col(key), 2**bit
        ).otherwise(0)
        df = df.withColumn("part", col("part") + stride)
    return df.repartitionById(len(splitters) + 1, "part")


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal of longs from a single SQL expression, avoiding one call per element."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
