"""Tiling and salting helpers that spread skewed groups of identical or similar rows across tasks."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    ceil,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from leasetally.operators.joins import skew_safe_join
from leasetally.session import task_count

MIN_PART_SIZE = 64
# One salt per bit of a long.
NUM_SALTS = 64


def compute_num_parts(spark: SparkSession, min_parts: Column) -> Column:
    """Return an aggregate expression for the number of parts to split a group into. Each pair of parts forms a tile.

    The result is `min_parts`, the number needed for a tile to fit in a task, or more if that would leave tasks idle.
    """
    parts_for_parallelism = least(
        ceil(count("*") / MIN_PART_SIZE), lit(math.isqrt(task_count(spark)) + 1)
    )
    return greatest(min_parts, parts_for_parallelism)


def salt_bitmask(member_id_col: str) -> Column:
    """Return an aggregate expression for `salts`, a bitmask of the salts used by a class's members."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(member_id_col))
    ).alias("salts")


def join_class_results(
    members: DataFrame, results: DataFrame, member_id_col: str
) -> DataFrame:
    """Join each member to the result for its `class`, if any. Each result is replicated once per salt in `salts`."""
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
    )
    salted_df = results.withColumn("salt", explode(used_salts))
    return skew_safe_join(
        members.withColumn("salt", _salt(member_id_col)), salted_df, ["class", "salt"]
    ).drop("salt", "salts")


def _salt(member_id_col: str) -> Column:
    return pmod(F.hash(member_id_col), lit(NUM_SALTS))
