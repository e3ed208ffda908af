"""Detect portfolios that were exported under two source keys in the same month and may be billed twice.

This is an exact set similarity join using the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006): two sets
with enough overlap must share one of their rarest elements, so only exports that do are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from leasetally.operators.intake import EXPORT_KEY
from leasetally.operators.joins import (
    skew_safe_join,
    salted_join,
    bloom_filtered_join,
    repartition_for_fanout,
    with_group_figures,
)
from leasetally.session import materialize, small_tasks

CONTRACT_COLUMNS = ("contract_id", "contract_name")
MIN_SIMILARITY = 0.7
# Contracts of similar frequency are hashed into this many ranks.
RANKS_PER_FREQUENCY = 1024
CONTRACTS_PER_BUCKET = 1000


def find_similar_exports(
    leases: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find all same-month export pairs whose contract sets have a Jaccard similarity of at least `min_similarity`."""
    contracts = leases.dropna(subset=CONTRACT_COLUMNS).select(
        *EXPORT_KEY, *CONTRACT_COLUMNS
    )
    with small_tasks(contracts):
        shared_contracts = materialize(_find_shared_contracts(contracts))
        candidates = materialize(
            _find_candidate_exports(contracts, shared_contracts, min_similarity)
        )
        pairs = materialize(
            _find_similar_groups(shared_contracts, candidates, min_similarity)
        )
    for side in "ab":
        members = candidates.select(
            "period_end", *_alias_pair_columns(side), col("source_key").alias(side)
        )
        pairs = salted_join(
            pairs, members, members.drop(side).columns, key_rows=col(f"members_{side}")
        )
    ordered_keys = least("a", "b").alias("key_a"), greatest("a", "b").alias("key_b")
    is_canonical_pair = (col("leader_a") != col("leader_b")) | (col("a") < col("b"))
    return pairs.filter(is_canonical_pair).select(
        "period_end", *ordered_keys, "shared_contracts", "similarity"
    )


def _find_shared_contracts(contracts: DataFrame) -> DataFrame:
    """Return each export's contracts that also appear in another export, with a `rank` that sorts rare ones first.

    The only full-table shuffle carries just hashes. A hash collision can add a candidate but never a false result.
    """
    hashed = contracts.withColumn(
        "contract_hash", xxhash64("period_end", *CONTRACT_COLUMNS)
    )
    client_hash = xxhash64("source_key")
    log_frequency = floor(log2(count("*")))
    ranks = materialize(
        hashed.groupBy("contract_hash")
        .agg(
            (F.min(client_hash) != F.max(client_hash)).alias("several_clients"),
            (
                log_frequency * RANKS_PER_FREQUENCY
                + pmod("contract_hash", RANKS_PER_FREQUENCY)
            ).alias("rank"),
        )
        .filter("several_clients")
    )
    return (
        bloom_filtered_join(hashed, ranks, ["contract_hash"], "inner")
        .select(*EXPORT_KEY, *CONTRACT_COLUMNS, "rank")
        .distinct()
    )


def _find_candidate_exports(
    contracts: DataFrame, shared_contracts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the exports that share enough contracts to reach the threshold, with their `size` and `shared_size`.

    Exports with the same size and shared contracts are interchangeable `members` of a group. Only the one with the
    lowest key, the `leader`, is compared, so a large group of duplicates costs no more than its output pairs.
    """
    overlapping_export_rows = bloom_filtered_join(
        contracts, shared_contracts.select(*EXPORT_KEY).distinct(), EXPORT_KEY, "inner"
    )
    sizes = (
        overlapping_export_rows.distinct()
        .groupBy(*EXPORT_KEY)
        .agg(count("*").alias("size"))
    )
    checksum = struct(
        *(bit_xor(xxhash64(lit(seed), *CONTRACT_COLUMNS)) for seed in range(2))
    )
    candidates = materialize(
        shared_contracts.groupBy(*EXPORT_KEY)
        .agg(count("*").alias("shared_size"), checksum.alias("checksum"))
        .join(sizes, list(EXPORT_KEY))
        .filter(col("shared_size") / col("size") >= min_similarity)
    )
    group_key = ["period_end", "size", "shared_size", "checksum"]
    aggregates = F.min("source_key").alias("leader"), count("*").alias("members")
    return with_group_figures(candidates, group_key, *aggregates).drop("checksum")


def _find_similar_groups(
    shared_contracts: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the group pairs that meet `min_similarity`. A self-pair represents all pairs of that group's members."""
    leaders = candidates.filter(col("source_key") == col("leader"))
    leader_contracts = materialize(shared_contracts.join(leaders, list(EXPORT_KEY)))
    between_groups = _count_shared_contracts(
        _generate_candidate_pairs(leader_contracts, min_similarity), leader_contracts
    )
    within_groups = leaders.select(
        "period_end",
        *_alias_pair_columns("a"),
        *_alias_pair_columns("b"),
        col("shared_size").alias("shared_contracts"),
    )
    union_size = col("size_a") + col("size_b") - col("shared_contracts")
    return (
        between_groups.unionByName(within_groups)
        .withColumn("similarity", col("shared_contracts") / union_size)
        .filter(col("similarity") >= min_similarity)
    )


def _generate_candidate_pairs(contracts: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs of similarly sized leaders that share a contract in their prefixes.

    A rank is in an export's prefix if the contracts at or after that rank could still supply the required overlap.
    Windowing over ranks instead of individual contracts bounds the window size for an export of any size.
    """
    suffix_window = Window.partitionBy(*EXPORT_KEY).orderBy(desc("rank"))
    prefix_bounds = (
        contracts.groupBy(*EXPORT_KEY, "size", "rank")
        .agg(F.sum(count("*")).over(suffix_window).alias("remaining"))
        .filter(col("remaining") / col("size") >= min_similarity)
        .groupBy(*EXPORT_KEY)
        .agg(F.max("rank").alias("last_rare_rank"))
    )
    prefixes = skew_safe_join(contracts, prefix_bounds, EXPORT_KEY, "inner").filter(
        col("rank") <= col("last_rare_rank")
    )
    join_keys = ["period_end", *CONTRACT_COLUMNS, "rank"]
    left, right = (
        prefixes.select(*join_keys, *_alias_pair_columns(side)) for side in "ab"
    )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    return (
        salted_join(
            left, right, join_keys, key_rows=F.pow(2, col("rank") / RANKS_PER_FREQUENCY)
        )
        .filter((col("leader_a") < col("leader_b")) & (size_ratio >= min_similarity))
        .drop(*CONTRACT_COLUMNS, "rank")
        .distinct()
    )


def _count_shared_contracts(pairs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the exact `shared_contracts` count to each pair.

    Contracts are hashed into a number of buckets that grows with export size, so a large pair spans many tasks.
    """
    num_buckets = ceil(col("size_a") / CONTRACTS_PER_BUCKET)
    bucket_key = ["period_end", "leader_a", "lot"]
    pair_buckets = pairs.withColumn("lot", explode(sequence(lit(0), num_buckets - 1)))
    left, right = (
        contracts.select("period_end", *_alias_pair_columns(side), *CONTRACT_COLUMNS)
        for side in "ab"
    )
    bucketed = left.withColumn(
        "lot", pmod(xxhash64(*CONTRACT_COLUMNS), num_buckets)
    ).select(*bucket_key, *CONTRACT_COLUMNS)
    return (
        repartition_for_fanout(bucketed, bucket_key)
        .join(pair_buckets, bucket_key)
        .join(right, ["period_end", "leader_b", *CONTRACT_COLUMNS], "left_semi")
        .groupBy(pairs.columns)
        .agg(count("*").alias("shared_contracts"))
    )


def _alias_pair_columns(side: str) -> list[Column]:
    return [col(name).alias(f"{name}_{side}") for name in ("leader", "size", "members")]
