"""Exact nearest-match search within edit distance two, using blocking to avoid an all-pairs comparison.

When a reference string is split into `NUM_SEGMENTS` segments, two edits can change at most two of them. Each reference
is therefore indexed under one blocking key (`form`) per pair of masked segments, and each query probes the same keys
for every possible change in the masked segments' lengths. When many references share a block, as numbered keys do,
they differ only in the masked remainder (`rest`), which is then split recursively in the same way.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from leasetally.functions.labels import ascii_lower
from leasetally.operators.joins import repartition_for_fanout, union_by_name
from leasetally.session import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 6
MAX_BLOCK_SIZE = 50


def find_closest_match(
    queries: DataFrame, references: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the closest reference to each query `text` as `suggestion` and `distance`, or nulls if none is in range.

    Matches must agree on `join_keys`. Matching is case-insensitive, and ties go to the string that sorts first.
    """
    probes = _init_blocking_keys(queries, join_keys)
    index = _init_blocking_keys(materialize(references), join_keys).withColumnsRenamed(
        {"text": "suggestion", "folded": "listed_folded"}
    )
    best_matches = (
        union_by_name(*_generate_candidate_pairs(probes, index, join_keys))
        .withColumn(
            "distance", levenshtein("folded", "listed_folded", MAX_EDIT_DISTANCE)
        )
        .filter(col("distance") >= 0)
        .groupBy(*join_keys, "text")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    return queries.join(
        best_matches.select(*join_keys, "text", "best.*"), [*join_keys, "text"], "left"
    )


def _init_blocking_keys(texts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return texts.select(
        *join_keys, "text", ascii_lower("text").alias("folded")
    ).withColumns(
        {
            "form": xxhash64(lit(0), *join_keys),
            "rest": col("folded"),
            "listed_length": lit(None).cast("int"),
        }
    )


def _generate_candidate_pairs(
    probes: DataFrame, index: DataFrame, join_keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield pairs that share a block, splitting oversized blocks further. Each level keeps about a third of `rest`."""
    while True:
        probes, index = _mask_segment_pairs(
            probes, MAX_EDIT_DISTANCE
        ), _mask_segment_pairs(index, 0)
        splittable = index.filter(col("listed_length") > MAX_EDIT_DISTANCE)
        oversized_blocks = materialize(
            splittable.groupBy("form").count().filter(col("count") > MAX_BLOCK_SIZE)
        )
        # Spark uses pre-explode size estimates for both sides, and might broadcast one without the merge hint.
        pairs = probes.join(
            index.join(oversized_blocks, "form", "left_anti").hint("merge"),
            [*join_keys, "form"],
        )
        yield pairs.drop("rest", "listed_length")
        if oversized_blocks.isEmpty():
            return
        probes, index = (
            materialize(side.join(oversized_blocks, "form", "left_semi"))
            for side in (probes, index)
        )


def _mask_segment_pairs(texts: DataFrame, max_delta: int) -> DataFrame:
    """Explode each text into one row per segment pair in `rest` and per length change, up to `max_delta` in total.

    The unmasked segments are hashed into `form`, and the two masked ones become the new `rest`. `listed_length` is
    the length of `rest` for every reference string in the block.
    """
    first = col("first")
    second = col("second")
    length = col("length")
    first_delta = col("first_growth")
    second_delta = col("second_growth")
    remaining_delta = max_delta - F.abs(first_delta)
    num_segments = least(greatest(length, lit(2)), lit(NUM_SEGMENTS))

    def segment_offset(segment: Column) -> Column:
        return (segment * length / num_segments).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return substr("rest", start + 1, end - start)

    first_start = segment_offset(first)
    first_end = segment_offset(first + 1) + first_delta
    second_start = segment_offset(second) + first_delta
    second_end = segment_offset(second + 1) + first_delta + second_delta
    unmasked = (
        left("rest", first_start),
        slice_rest(first_end, second_start),
        substr("rest", second_end + 1),
    )
    return (
        repartition_for_fanout(texts, texts.columns)
        .withColumn("first_growth", explode(sequence(lit(-max_delta), lit(max_delta))))
        .withColumn(
            "second_growth", explode(sequence(-remaining_delta, remaining_delta))
        )
        .withColumn("length", F.length("rest") - first_delta - second_delta)
        .filter(coalesce(length == col("listed_length"), length >= 0))
        .withColumn("first", explode(sequence(lit(0), num_segments - 2)))
        .withColumn("second", explode(sequence(first + 1, num_segments - 1)))
        .filter((first_end >= first_start) & (second_end >= second_start))
        .withColumns(
            {
                "form": xxhash64("form", length, first, second, *unmasked),
                "rest": concat(
                    slice_rest(first_start, first_end),
                    slice_rest(second_start, second_end),
                ),
                "listed_length": segment_offset(first + 1)
                - segment_offset(first)
                + segment_offset(second + 1)
                - segment_offset(second),
            }
        )
        .select(texts.columns)
    )
