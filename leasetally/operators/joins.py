"""Skew-resistant join helpers.

Every table here grows with the number of clients, so none gets a broadcast hint. Spark broadcasts a side that is
small enough, and otherwise splits the skewed partitions of a shuffle join. However, it cannot split them in a full
outer join, or in a join that shares its shuffle with an aggregation or another join. These helpers handle both cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from leasetally.session import fits_broadcast, task_count

ROWS_PER_SALT = 32
# Maximum Bloom filter size in 64-bit words. With 10 million keys, it still rejects 90% of non-matching keys.
FILTER_WORDS = 2**20
# Number of hash buckets per task used to count rows when detecting hot keys.
BUCKETS_PER_TASK = 16
# Keys with less than 1 / MAX_PARTITIONS of the rows never count as frequent, which bounds the collected counts.
MAX_PARTITIONS = 4096


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that Spark can always split skewed partitions of `rows`.

    Equal keys have equal lengths, so the extra join key does not change the result. It only prevents upstream and
    downstream operations from sharing the join's shuffle.
    """
    extra_key = {"key_length": expr(f"octet_length(string({on[-1]}))")}
    return (
        rows.withColumns(extra_key)
        .join(lookup_df.withColumns(extra_key), [*on, *extra_key], how)
        .drop(*extra_key)
    )


def bloom_filtered_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'inner' `skew_safe_join` optimised for a low match rate. The join key types must be equal.

    If `lookup_df` is too large to broadcast, only the rows that pass the Bloom filter are shuffled.
    """
    if fits_broadcast(lookup_df):
        return skew_safe_join(rows, lookup_df, on, how)
    flagged = with_bloom_match(rows, lookup_df, on)
    may_match = col("may_match")
    candidates, unmatched = (
        flagged.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )
    joined = skew_safe_join(candidates, lookup_df, on, how)
    return union_by_name(joined, unmatched) if how == "left" else joined


def with_bloom_match(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add a `may_match` flag using a broadcast Bloom filter of the keys in `lookup_df`.

    There are no false negatives. The filter size is fixed, so more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = expr(f"pmod({key_hash} >> 12, {FILTER_WORDS})").alias("filter_word")
    mask = expr(f"(1L << int({key_hash} & 63)) | (1L << int(({key_hash} >> 6) & 63))")
    bloom_filter = lookup_df.groupBy(word_index).agg(bit_or(mask).alias("filter_bits"))
    joined = rows.select("*", word_index).join(
        broadcast(bloom_filter), "filter_word", "left"
    )
    return joined.select(
        *rows.columns,
        col("filter_bits").bitwiseAND(mask).eqNullSafe(mask).alias("may_match"),
    )


def approx_semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `other`, plus all rows of any false positive keys, without shuffling `rows`."""
    return with_bloom_match(rows, other, on).filter("may_match").drop("may_match")


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `other`."""
    return skew_safe_join(rows, other.select(*on).distinct(), on, "left_semi")


def without(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other` (a left anti join)."""
    return skew_safe_join(rows, other.select(*on).distinct(), on, "left_anti")


def bloom_filtered_anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an anti join optimised for a low match rate, shuffling only candidate matches. See `bloom_filtered_join`."""
    keys = other.select(*on)
    if fits_broadcast(keys):
        return without(rows, keys, on).select(rows.columns)
    flagged = with_bloom_match(rows, keys, on)
    may_match = col("may_match")
    candidates, unmatched = (
        flagged.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )
    return unmatched.unionByName(without(candidates, keys, on))


def upsert_groups(rows: DataFrame, updates: DataFrame, on: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `rows`, replacing all existing rows for each updated key."""
    return without(rows, updates, on).unionByName(updates)


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union by column name, filling missing columns with null. Aggregating the result can replace outer joins."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def build_hot_key_predicate(tables: Sequence[DataFrame], on: Sequence[str]) -> Column:
    """Build a predicate that matches every key with more than one task's share of the rows in `tables`.

    The predicate may have a few false positives and is never null.
    """
    keys = union_by_name(*(table.select(*on) for table in tables))
    num_tasks = task_count(keys.sparkSession)
    bucket = pmod(
        xxhash64(*(col(key.name).cast(key.dataType) for key in keys.schema)),
        num_tasks * BUCKETS_PER_TASK,
    )
    counts = dict(keys.groupBy(bucket).count().collect())
    threshold = sum(counts.values()) / num_tasks
    hot_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)


def build_frequent_key_predicates(
    rows: DataFrame, keys: Sequence[Sequence[str]], num_partitions: int
) -> list[Column]:
    """Build a predicate for each of `keys` that matches values with more than 1 / `num_partitions` of the rows.

    Uses a single scan. As in `build_hot_key_predicate`, a predicate may have a few false positives and is never null.
    """
    num_partitions = min(num_partitions, MAX_PARTITIONS)
    buckets = [pmod(xxhash64(*key), num_partitions * BUCKETS_PER_TASK) for key in keys]
    counts = (
        rows.select(posexplode(array(*buckets))).groupBy("pos", "col").count().collect()
    )
    threshold = sum(count for *_, count in counts) / len(keys) / num_partitions
    hot_buckets = [
        [bucket for pos, bucket, count in counts if pos == i and count > threshold]
        for i in range(len(keys))
    ]
    return [
        bucket.isin(bucket_ids) if bucket_ids else lit(False)
        for bucket, bucket_ids in zip(buckets, hot_buckets)
    ]


def skew_safe_full_outer_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a full outer join that shuffles each side once and handles hot keys separately.

    Hot keys go through an inner join and two anti joins, whose skewed partitions Spark can split.
    Both inputs should be cheap to rescan.
    """
    if fits_broadcast(left) and fits_broadcast(right):
        return left.join(right, list(on), "full")
    is_hot = build_hot_key_predicate([left, right], on)
    non_skewed = left.filter(~is_hot).join(right.filter(~is_hot), list(on), "full")
    left = left.filter(is_hot)
    right = right.filter(is_hot)
    return union_by_name(
        non_skewed,
        left.join(right, list(on)),
        without(left, right, on),
        without(right, left, on),
    )


def repartition_for_fanout(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition across all tasks before a fan-out. Based on input size alone, Spark would use a single partition."""
    return rows.repartition(task_count(rows.sparkSession), *by)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], key_rows: Column
) -> DataFrame:
    """Run a salted inner join, for outputs far larger than the inputs, which Spark's skew handling does not detect.

    `key_rows` estimates a key's row count from the join columns. Each key's left rows are hashed into small salt
    buckets, at most one per task, and its right rows are replicated for each salt.
    """
    num_salts = least(
        ceil(key_rows / ROWS_PER_SALT), lit(task_count(left.sparkSession))
    )
    salted_left = left.withColumn("salt", pmod(xxhash64(*left.columns), num_salts))
    replicated_right = right.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [*on, "salt"]
    return (
        repartition_for_fanout(salted_left, join_keys)
        .join(replicated_right.hint("merge"), join_keys)
        .drop("salt")
    )


def with_group_figures(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row using a join, since a window would put a whole group in one task."""
    return skew_safe_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)
