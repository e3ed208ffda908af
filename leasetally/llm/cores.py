"""Find the core of a near-duplicate group: members so close to its centroid that every pair is guaranteed to match.

Link counts within a core follow from its size, so only pairs with a member outside the core need to be compared.
Centroids are estimated from a sample of each group. Any centroid gives exact results; a good one gives a larger core.

A cores DataFrame has one row per member (an equivalence class of duplicates), with its representative id (`leader`),
duplicate count (`copies`) and core id (`core`).
"""

import math
from fractions import Fraction
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from leasetally.llm.tiles import MIN_PART_SIZE
from leasetally.llm.vectors import to_matrix, normalise_rows
from leasetally.operators.joins import skew_safe_join, with_group_figures
from leasetally.session import materialize

CENTROID_SAMPLE_SIZE = 32
# Safety margin, well above the rounding error of a double-precision cosine.
COSINE_MARGIN = 1e-9


def shingle_cores(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the cores among shingle sets (leader, copies, home, n_shingles, n_shared, shared).

    Two sets containing a and b of a centroid's c shingles overlap in at least a + b - c. A set is in the core if its
    contribution to that bound, a - c / 2, covers its share of the overlap required by the Jaccard `threshold`.
    """
    overlap_ratio = threshold / (1 + threshold)

    def meets_core_bound(overlap: Column) -> Column:
        return (
            2 * overlap - col("centre_size")
        ) * overlap_ratio.denominator >= 2 * col("n_shingles") * overlap_ratio.numerator

    @arrow_udf("long")
    def count_overlap(shingle_sets: pa.Array, centroids: pa.Array) -> pa.Array:
        pairs = (
            (np.frombuffer(shingles.as_py(), np.int64), centroid.values.to_numpy())
            for shingles, centroid in zip(shingle_sets, centroids)
        )
        return pa.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs],
            pa.int64(),
        )

    samples = _sample_large_groups(classes.select("leader", "home", "shared"), "home")
    centroids = materialize(
        samples.groupBy("home").applyInArrow(
            _compute_majority_centroid, "core long, members long, centre array<long>"
        )
    )
    # Edits can change a near duplicate's `home` key, so map each key to the largest group whose centroid contains it.
    core_info = struct("members", "core", size("centre").alias("centre_size"))
    core_lookup = (
        centroids.select(core_info.alias("claim"), explode("centre").alias("home"))
        .groupBy("home")
        .agg(F.max("claim").alias("claim"))
        .select("home", "claim.core", "claim.centre_size")
    )
    candidates = skew_safe_join(classes, core_lookup, ["home"], "inner").filter(
        meets_core_bound(col("n_shared"))
    )
    core_members = skew_safe_join(candidates, centroids, ["core"], "inner").filter(
        meets_core_bound(count_overlap("shared", "centre"))
    )
    return materialize(core_members.select("leader", "copies", "core"))


def vector_cores(classes: DataFrame, threshold: float) -> DataFrame:
    """Find the cores among vectors (leader, copies, component_id, embedding), using the component id as the core id.

    A vector is in the core if its angle to the centroid is less than half of arccos(`threshold`).
    """
    samples = _sample_large_groups(
        classes.select("leader", "component_id", "embedding"), "component_id"
    )
    centroids = samples.groupBy("component_id").applyInArrow(
        _compute_mean_direction, "component_id long, centre array<double>"
    )
    cosine = try_divide(
        _dot_product("embedding", "centre"),
        sqrt(_dot_product("embedding", "embedding")),
    )
    with_centroids = skew_safe_join(
        classes, materialize(centroids), ["component_id"], "inner"
    )
    core_members = with_centroids.filter(
        cosine >= math.cos(math.acos(threshold) / 2) + COSINE_MARGIN
    )
    return materialize(
        core_members.select("leader", "copies", col("component_id").alias("core"))
    )


def count_intra_core_links(cores: DataFrame) -> DataFrame:
    """Add `links` (the total copies of the core's other members) and `anchor` (the core's minimum leader id)."""
    with_totals = with_group_figures(
        cores, ["core"], F.sum("copies").alias("links"), F.min("leader").alias("anchor")
    )
    return with_totals.withColumn("links", col("links") - col("copies"))


def _sample_large_groups(classes: DataFrame, group_col: str) -> DataFrame:
    """Sample about `CENTROID_SAMPLE_SIZE` classes per group too large for one tile, adding its size as `members`."""
    large_groups = (
        classes.groupBy(group_col)
        .agg(count("*").alias("members"))
        .filter(col("members") > MIN_PART_SIZE)
    )
    group_members = skew_safe_join(
        classes, materialize(large_groups), [group_col], "inner"
    )
    return group_members.filter(
        pmod(xxhash64("leader"), "members") < CENTROID_SAMPLE_SIZE
    )


def _compute_majority_centroid(voters: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        np.frombuffer(b"".join(voters["shared"].to_pylist()), np.int64),
        return_counts=True,
    )
    centroid = pa.array([shingles[2 * counts > len(voters)]], pa.list_(pa.int64()))
    return pa.table(
        {
            "core": voters["home"][:1],
            "members": voters["members"][:1],
            "centre": centroid,
        }
    )


def _compute_mean_direction(voters: pa.Table) -> pa.Table:
    unit_vectors, _ = normalise_rows(to_matrix(voters["embedding"]))
    centroid, _ = normalise_rows(unit_vectors.mean(axis=0, keepdims=True))
    return pa.table(
        {"component_id": voters["component_id"][:1], "centre": centroid.tolist()}
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), add)
