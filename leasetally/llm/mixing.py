"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from leasetally.llm.prefix_sums import add_exclusive_prefix_sum
from leasetally.operators.ordering import with_range_partition_id, with_ranking
from leasetally.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for expected copy counts. Integer sums keep sampling boundaries independent of summation order.
PARTS_PER_COPY = 10**14

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name. The key None matches a null source."""
    map_args = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    weight = when(col("source").isNull(), lit(weights.get(None)))
    if map_args:
        weight = weight.otherwise(try_element_at(create_map(*map_args), "source"))
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(weight, lit(default_weight))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn(
            "named", col("source").isNotNull().cast("int")
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return with_ranking(flagged_df, [], "named", ["source"]).withColumn(
            "weight", get(lit(list(weights)), weight_index)
        )

    return add_weights


def plan_mix(
    docs_df: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1,
    max_copies: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (doc_id, text, source) to include in the mix.

    A total of `budget` times the corpus word count is allocated to sources by weight. Each source is capped at
    `max_copies` times its own word count, and the excess is redistributed to the others. All documents in a source
    have the same expected copy count. These counts are accumulated in size order from a random per-source offset,
    and a document gets one copy for each integer the running sum crosses. Each document therefore gets its expected
    count rounded up or down, and each source misses its target by less than its longest document. The plan is
    deterministic for a given `seed`, regardless of partitioning.

    Returns one row per input row: doc_id, source, text_hash, size (in words), source_size, target (per source), copies.
    Null texts have size 0, and long texts are counted in full. Documents with a null source are treated as one source.
    A source with no words or no weight has target 0 and is not sampled. Size ties are broken by hash. Duplicate rows
    and null ids get no special handling. Other columns are ignored, and empty input returns an empty plan.
    """
    if budget < 0 or max_copies <= 0:
        raise ValueError(
            "The budget must not be negative, and max_copies must be positive."
        )
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    sizes_df = materialize(
        docs_df.select(
            "doc_id",
            "source",
            xxhash64("text").alias("text_hash"),
            word_count.alias("size"),
        )
    )
    sources_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets_df = _compute_source_targets(
        materialize(weight_fn(sources_df).select("source", "source_size", "weight")),
        budget,
        max_copies,
    )

    # Wrap the source in an array to make the join key null-safe.
    stratum = array("source").alias("stratum")
    order_cols = ["size", "draw"]
    hashed_df = sizes_df.select(
        "*", stratum, xxhash64(lit(seed), "doc_id", "text_hash").alias("draw")
    )
    partitioned_df = with_range_partition_id(hashed_df, ["source", *order_cols])
    # Replicate each source's target across its range partitions to avoid a hot key in the join.
    partition_targets_df = (
        partitioned_df.select("stratum", "slice")
        .distinct()
        .join(targets_df.select(stratum, "*"), "stratum")
    )
    expected_parts = zeroifnull(
        try_divide("target", "source_size") * PARTS_PER_COPY
    ).cast("decimal(20,0)")
    joined_df = partitioned_df.join(
        partition_targets_df.drop("source"), ["stratum", "slice"]
    )
    prefix_sums_df = add_exclusive_prefix_sum(
        joined_df, "before", expected_parts, order_cols, ["stratum"]
    )

    remainder = pmod(col("before") + xxhash64(lit(seed), "source"), lit(PARTS_PER_COPY))
    copies = call_function("div", remainder + expected_parts, lit(PARTS_PER_COPY))
    return prefix_sums_df.select(
        *sizes_df.columns, "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs_df: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1,
    max_copies: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs_df` by its copy count from `plan_mix`, preserving all columns.

    If several rows have the same id, text and source, an arbitrary one is used for all of their copies.
    """

    def build_join_key(text_hash: Column) -> Column:
        return struct("doc_id", "source", text_hash.alias("text_hash")).alias(
            "identity"
        )

    plan_df = plan_mix(docs_df, weight_fn, budget, max_copies, seed).filter(
        "copies > 0"
    )
    copies_df = plan_df.groupBy(build_join_key(col("text_hash"))).agg(
        F.sum("copies").alias("copies")
    )
    deduplicated_df = docs_df.select(
        build_join_key(xxhash64("text")), struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return (
        deduplicated_df.join(copies_df, "identity")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _compute_source_targets(
    sources_df: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    max_words = col("source_size") * float(max_copies)
    weight = col("weight").cast("double")
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * level > max_words
        remaining_budget = F.sum("source_size") * float(budget) - zeroifnull(
            F.sum(when(is_capped, max_words))
        )
        capped_count, next_level = sources_df.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
        ).first()
        if capped_count == prev_capped_count or next_level is None:
            return sources_df.select(
                "source",
                "source_size",
                least(weight * level, max_words).alias("target"),
            )
        level = max(level, next_level)
        prev_capped_count = capped_count
