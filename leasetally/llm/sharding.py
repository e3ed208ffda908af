"""Byte-balanced sharding via histogram sort (Kale and Krishnan, ICPP 1993), using only DataFrame operations."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    xxhash64,
    zeroifnull,
)

from leasetally.llm.ranges import partition_by_splitters, long_array_literal
from leasetally.session import materialize, task_count

# The sort key is a text hash followed by an id hash, which allows a large group of duplicates to be split.
TEXT_BITS, ID_BITS = 39, 24
# Number of additional key bits that each histogram pass resolves.
PROBE_BITS = 8


class Splitter(NamedTuple):
    """A boundary key with the exact byte and row counts below it."""

    key: int
    size: int
    rows: int


def document_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def shard_documents(
    docs: DataFrame, shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Assign each document (doc_id, text) a `shard` in [0, `shards`) and a zero-based `slot` within that shard.

    The order is pseudorandom, determined by `seed`, and keeps identical texts adjacent. Each shard boundary is within
    `tolerance` times the shard size in bytes of its ideal offset, or else within half the largest document. Identical
    texts are split only when that bound requires it. Rows are shuffled once, into range partitions that each cover
    part of one shard, so a shard can be much larger than a task.

    Every row is assigned. Null text has size 1, long text is never split, and a null id is treated like any other id.
    Rows with the same id and text stay in one shard. Existing `shard`, `slot` and `part` (partition id) columns are
    overwritten. Empty input produces an empty result; with fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text_hash = pmod(xxhash64(lit(seed), "text"), lit(2**TEXT_BITS))
    sort_key = shiftleft(text_hash, ID_BITS) + pmod(
        xxhash64(lit(seed), "doc_id"), lit(2**ID_BITS)
    )
    parts_per_shard = math.ceil(task_count(docs.sparkSession) / shards)
    num_parts = shards * parts_per_shard
    # Splitters inside a shard only balance load across tasks, so they can be approximate.
    tolerances = [
        tolerance / shards if part % parts_per_shard == 0 else 0.25 / num_parts
        for part in range(1, num_parts)
    ]
    keys_df = materialize(
        docs.select(sort_key.alias("key"), document_size().alias("size"))
    )
    splitters = _clamp_splitters(
        [Splitter(0, 0, 0), *_find_splitters(keys_df, tolerances)], parts_per_shard
    )
    slot_offsets = [
        splitter.rows - splitters[part - part % parts_per_shard].rows
        for part, splitter in enumerate(splitters)
    ]

    # `slot` temporarily holds the sort key until the rows are numbered.
    partitioned_df = partition_by_splitters(
        docs.withColumn("slot", sort_key), "slot", [s.key for s in splitters[1:]]
    )
    index_in_part = (
        row_number().over(Window.partitionBy("part").orderBy("slot", "doc_id")) - 1
    )
    return partitioned_df.withColumns(
        {
            "shard": expr(f"int(part div {parts_per_shard})"),
            "slot": get(long_array_literal(slot_offsets), col("part")) + index_in_part,
        }
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, tolerance: float = 0.001, seed: int = 0
) -> None:
    """Write the documents to a new directory as Parquet, with one `shard=N` partition per shard."""
    shard_documents(docs, shards, tolerance, seed).drop("part").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_splitters(keys_df: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Find splitters that divide the bytes evenly, each within its tolerance (a fraction of total bytes) of its target.

    Each pass builds a byte histogram of the key ranges that still contain an unresolved splitter. It collects
    at most 256 bins per splitter, regardless of the row count.
    """
    shift = 64 - PROBE_BITS
    histogram = _compute_histogram(keys_df, shift, [0])
    total_bytes = sum(bucket.size for bucket in histogram[0])
    max_doc_bytes = max((bucket.largest for bucket in histogram[0]), default=0)
    splitters = [Splitter(0, 0, 0)] * len(tolerances)
    unresolved = dict.fromkeys(range(len(tolerances)), 0) if total_bytes else {}
    while unresolved:
        for index, prefix in list(unresolved.items()):
            target_bytes, lower = (
                total_bytes * (index + 1) / (len(tolerances) + 1),
                splitters[index],
            )
            for bucket in histogram[prefix]:
                upper = Splitter(
                    bucket.last + 1, lower.size + bucket.size, lower.rows + bucket.rows
                )
                if upper.size >= target_bytes:
                    break
                lower = upper
            nearest = min(
                lower, upper, key=lambda probe: abs(probe.size - target_bytes)
            )
            is_single_text = bucket.first >> ID_BITS == bucket.last >> ID_BITS
            max_error = max(
                tolerances[index] * total_bytes,
                max_doc_bytes / 2 if is_single_text else 0,
            )
            if (
                abs(nearest.size - target_bytes) <= max_error
                or bucket.first == bucket.last
            ):
                splitters[index] = nearest
                del unresolved[index]
            else:
                splitters[index], unresolved[index] = lower, bucket.prefix
        if unresolved:
            shift -= PROBE_BITS
            histogram = _compute_histogram(
                keys_df, shift, sorted(set(unresolved.values()))
            )
    return splitters


def _compute_histogram(
    keys_df: DataFrame, shift: int, prefixes: Sequence[int]
) -> dict[int, list]:
    """Bucket the keys under each prefix by their next PROBE_BITS bits and return the non-empty buckets in key order."""
    buckets_df = (
        keys_df.filter(shiftright(shiftright("key", shift), PROBE_BITS).isin(prefixes))
        .groupBy(shiftright("key", shift).alias("prefix"))
        .agg(
            F.sum("size").alias("size"),
            count("*").alias("rows"),
            F.max("size").alias("largest"),
            F.min("key").alias("first"),
            F.max("key").alias("last"),
        )
    )
    histogram = defaultdict(list)
    for bucket in sorted(buckets_df.collect()):
        histogram[bucket.prefix >> PROBE_BITS].append(bucket)
    return histogram


def _clamp_splitters(splitters: list[Splitter], parts_per_shard: int) -> list[Splitter]:
    """Clamp the approximate splitters inside each shard to that shard's boundaries."""
    bounds = [*sorted(splitters[::parts_per_shard]), max(splitters)]
    return sorted(
        (
            min(
                max(splitter, bounds[part // parts_per_shard]),
                bounds[part // parts_per_shard + 1],
            )
            if part % parts_per_shard
            else splitter
        )
        for part, splitter in enumerate(splitters)
    )
