"""Near-duplicate detection for embeddings using sorted random-projection LSH (Charikar, STOC 2002).

Each pass sorts the vectors of a label by their random-projection sign bits and compares each vector with a sliding
window of its successors. Verified pairs from all passes are merged into connected components. In dense regions, a run
of vectors with the same hash prefix can exceed the window, so these runs are searched exhaustively, tile by tile, for
links between components. Links within each component are then counted exactly: from the core size for pairs inside
its core (see `cores`), and by tiled comparison for the rest. Exact duplicates are collapsed into one vector up front,
and no comparison task outputs more rows than it reads.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from leasetally.llm.arrays import to_integer_batches
from leasetally.llm.cores import count_intra_core_links, vector_cores
from leasetally.llm.prefix_sums import add_exclusive_prefix_sum
from leasetally.llm.tiles import compute_num_parts, salt_bitmask, join_class_results
from leasetally.llm.vectors import to_matrix, normalise_rows, deduplicate_vectors
from leasetally.operators.components import find_connected_components
from leasetally.operators.joins import (
    skew_safe_join,
    repartition_for_fanout,
    with_group_figures,
)
from leasetally.operators.ordering import with_range_partition_id
from leasetally.session import materialize

CODE_BITS = 62
# Windows per chunk when scanning the sorted order, and vectors per block when comparing a run or component.
CHUNK_WINDOWS, BLOCK_VECTORS = 8, 1024
SORT_GROUP = ("pass", "label", "dimension")
SORT_ORDER = ("code", "leader")


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    window: int = 64,
    miss_rate: float = 0.0001,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors (vec_id, embedding, label) that share a label and have cosine similarity of at least `threshold`.

    Returns one row per id: vec_id, n_links (number of direct matches), component_id (minimum id in the connected
    component) and kept (whether vec_id equals component_id). The number of passes is chosen so that a pair at the
    threshold is missed with probability at most `miss_rate`, regardless of local density. There are no false positives.

    A vector is never linked if its label is null, or if it is null, zero or contains a null or non-finite value.
    Vectors of different dimensions are never linked. Duplicate ids are resolved by keeping the greatest vector, and
    rows with a null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or window < 1:
        raise ValueError(
            "The threshold and the miss rate must lie between 0 and 1, and the window hold a vector."
        )
    is_comparable = col("dimension").isNotNull() & col("label").isNotNull()
    checksum = array(
        *(xxhash64(lit(hash_seed), "label", "embedding") for hash_seed in range(2))
    )
    rows = materialize(
        deduplicate_vectors(vectors, "label").withColumn(
            "class", when(is_comparable, checksum)
        )
    )
    members = rows.filter(col("class").isNotNull())
    classes = materialize(
        members.groupBy("class", "label", "dimension", "embedding").agg(
            F.min("vec_id").alias("leader"),
            count("*").alias("copies"),
            salt_bitmask("vec_id"),
        )
    )

    class_count = classes.count()
    sorted_codes = _compute_sorted_codes(
        classes, compute_num_passes(class_count, threshold, window, miss_rate), seed
    )
    window_components = find_connected_components(
        _find_window_links(classes, sorted_codes, threshold, window)
    ).toDF("leader", "component_id")
    runs = _find_oversized_runs(
        sorted_codes,
        window_components,
        _compute_prefix_bits(class_count, window),
        window,
    )
    run_links = _find_run_links(classes, runs, threshold, block_vectors)
    components = find_connected_components(window_components.union(run_links)).toDF(
        "leader", "component_id"
    )
    roots = components.select(
        col("component_id").alias("leader"), "component_id"
    ).distinct()
    link_counts = _count_links(
        classes, components.union(roots), threshold, block_vectors
    )
    class_results = classes.join(link_counts, "leader", "left").select(
        "class",
        "salts",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "leader").alias("component_id"),
    )
    member_results = join_class_results(members, class_results, "vec_id").select(
        "vec_id", "n_links", "component_id"
    )
    singletons = rows.filter(col("class").isNull()).select("vec_id", lit(0), "vec_id")
    return member_results.union(singletons).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def compute_num_passes(
    vector_count: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed to meet `miss_rate`.

    A pass always connects a matching pair with the same hash prefix, either in the window or by searching its run.
    """
    pass_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** _compute_prefix_bits(
        vector_count, window
    )
    return math.ceil(math.log(miss_rate) / math.log(max(pass_miss_rate, miss_rate)))


def _compute_prefix_bits(vector_count: int, window: int) -> int:
    """Return the prefix length in bits that splits uniformly distributed vectors into window-sized buckets."""
    return max(1, math.ceil(math.log2(max(vector_count, 1) / window)))


def _compute_sorted_codes(classes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Return each leader's LSH `code` per `pass`, range-partitioned. Only codes are sorted; vectors are joined later."""

    @arrow_udf("array<long>")
    def compute_lsh_codes(embeddings: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(embeddings).to_numpy()
        codes = np.zeros((len(embeddings), num_passes), np.int64)
        for dimension in set(dimensions.tolist()):
            matrix = to_matrix(embeddings.filter(dimensions == dimension))
            rng = np.random.default_rng(seed)
            for pass_idx in range(num_passes):
                signs = matrix @ rng.normal(size=(dimension, CODE_BITS)) > 0
                codes[dimensions == dimension, pass_idx] = signs @ (
                    1 << np.arange(CODE_BITS)
                )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), num_passes).cast(
            pa.list_(pa.int64())
        )

    pass_codes = classes.select(
        "leader",
        "label",
        "dimension",
        posexplode(compute_lsh_codes("embedding")).alias("pass", "code"),
    )
    return with_range_partition_id(pass_codes, [*SORT_GROUP, *SORT_ORDER])


def _find_window_links(
    classes: DataFrame, sorted_codes: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return leader pairs that preserve the connectivity of the verified links in all sliding windows."""
    chunk_size = CHUNK_WINDOWS * window
    ranked = add_exclusive_prefix_sum(
        sorted_codes, "place", lit(1), SORT_ORDER, SORT_GROUP
    )
    # Chunks overlap: the first vectors of a chunk are also needed to complete the previous chunk's windows.
    chunk_ids = sequence(
        expr(f"greatest(place - {window}, 0) div {chunk_size}"),
        expr(f"place div {chunk_size}"),
    )
    chunked = ranked.select(
        *SORT_GROUP, "leader", "place", explode(chunk_ids).alias("chunk")
    )
    return (
        chunked.join(classes.select("leader", "embedding"), "leader")
        .groupBy(*SORT_GROUP, "chunk")
        .applyInArrow(
            lambda chunk: _compare_windows(chunk, threshold, window),
            "leader long, anchor long",
        )
    )


def _compare_windows(chunk: pa.Table, threshold: float, window: int) -> pa.Table:
    """Map each linked vector in a chunk to the minimum id it is connected to within that chunk."""
    chunk = chunk.sort_by("leader")
    ids = chunk["leader"].to_numpy()
    positions = chunk["place"].to_numpy()
    unit_vectors, _ = normalise_rows(to_matrix(chunk["embedding"]))
    left, right = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    in_window = np.abs(positions[left] - positions[right]) <= window
    return _build_spanning_links(ids, left[in_window], right[in_window])


def _find_oversized_runs(
    sorted_codes: DataFrame, components: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return the leaders in each `run` of equal hash prefixes that exceeds the window and spans multiple components.

    Pairs within a component add no connectivity, so a run's largest component is treated as its core and is not
    compared with itself.
    """
    run_key = struct(
        *SORT_GROUP, shiftright("code", CODE_BITS - prefix_bits).alias("prefix")
    )
    run_members = sorted_codes.join(components, "leader", "left").select(
        run_key.alias("run"),
        "leader",
        coalesce("component_id", "leader").alias("component_id"),
    )
    oversized_runs = (
        run_members.groupBy("run", "component_id")
        .agg(count("*").alias("members"))
        .groupBy("run")
        .agg(
            F.sum("members").alias("members"),
            F.max(struct("members", "component_id")).alias("largest"),
        )
        .filter(col("members") > greatest(lit(window + 1), "largest.members"))
    )
    in_core = (col("component_id") == col("largest.component_id")).alias("in_core")
    return materialize(
        skew_safe_join(
            run_members, materialize(oversized_runs), ["run"], "inner"
        ).select(*run_members.columns, in_core)
    )


def _find_run_links(
    classes: DataFrame, runs: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return component id pairs that preserve the connectivity of all links within the runs."""
    tiles = _assign_tiles(classes, _blocks(runs, "run", block_vectors), "run")
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _search_tile(tile, threshold), "leader long, anchor long"
    )


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Map each linked component in a tile to the minimum component id it is connected to within that tile."""
    ids, components = np.unique(tile["component_id"].to_numpy(), return_inverse=True)
    blocks = tile["block"].to_numpy()
    other_blocks = tile["other"].to_numpy()
    unit_vectors, _ = normalise_rows(to_matrix(tile["embedding"]))
    low_mask = blocks <= other_blocks
    high_mask = blocks >= other_blocks
    left, right = np.nonzero(
        (unit_vectors[low_mask] @ unit_vectors[high_mask].T >= threshold)
        & (components[low_mask, None] != components[high_mask])
    )
    return _build_spanning_links(
        ids, components[low_mask][left], components[high_mask][right]
    )


def _build_spanning_links(
    ids: np.ndarray, source: np.ndarray, other: np.ndarray
) -> pa.Table:
    """Map each non-root id to its component's minimum id. Edges (`source`, `other`) index into the sorted `ids`."""
    roots = np.arange(len(ids))
    while (roots[source] != roots[other]).any():
        np.minimum.at(roots, source, roots[other])
        np.minimum.at(roots, other, roots[source])
        roots = roots[roots]
    non_root = ids[roots] != ids
    return pa.table({"leader": ids[non_root], "anchor": ids[roots][non_root]})


def _count_links(
    classes: DataFrame, components: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """For each leader in a component, count its `links` to vectors in other classes."""
    cores = vector_cores(components.join(classes, "leader"), threshold)
    in_core = col("core").isNotNull().alias("in_core")
    members = components.join(cores, "leader", "left").select(
        "leader", "component_id", in_core
    )

    def count_partition_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(rows) for _, rows in groupby(_iter_rows(batches), itemgetter("tile"))
        )
        link_counts = (
            row for rows in tiles for row in _count_tile_links(rows, threshold)
        )
        return to_integer_batches(link_counts, ["leader", "component_id", "links"])

    return (
        _assign_tiles(
            classes, _blocks(members, "component_id", block_vectors), "component_id"
        )
        .sortWithinPartitions("tile")
        .mapInArrow(count_partition_links, "leader long, component_id long, links long")
        .union(count_intra_core_links(cores).select("leader", "core", "links"))
        .groupBy("leader")
        .agg(F.min("component_id").alias("component_id"), F.sum("links").alias("links"))
    )


def _blocks(members: DataFrame, group_col: str, block_vectors: int) -> DataFrame:
    """Assign each leader a `block` within its group and the range of blocks to compare it with, if there are any.

    Core blocks are numbered down from -1 and are compared only with non-core (rim) blocks, numbered up from 0.
    """
    in_core = col("in_core")
    num_blocks = compute_num_parts(
        members.sparkSession, ceil(count("*") / block_vectors)
    )
    with_block_counts = with_group_figures(
        members,
        [group_col],
        ceil(num_blocks * count_if(in_core) / count("*")).alias("core_blocks"),
        ceil(num_blocks * count_if(~in_core) / count("*")).alias("rim_blocks"),
    )
    leader_hash = xxhash64("leader")
    return with_block_counts.filter("rim_blocks > 0").select(
        *members.columns,
        when(in_core, -1 - pmod(leader_hash, "core_blocks"))
        .otherwise(pmod(leader_hash, "rim_blocks"))
        .alias("block"),
        when(in_core, 0).otherwise(-col("core_blocks")).alias("first_other"),
        (col("rim_blocks") - 1).alias("last_other"),
    )


def _assign_tiles(classes: DataFrame, blocks: DataFrame, group_col: str) -> DataFrame:
    """Replicate each vector for every `other` block it must be compared with, and repartition by `tile`."""
    tile_key = struct(
        group_col,
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    tiles = (
        blocks.join(classes, "leader")
        .withColumn("other", explode(sequence("first_other", "last_other")))
        .select(
            tile_key.alias("tile"),
            "block",
            "other",
            "leader",
            "component_id",
            "copies",
            "embedding",
        )
    )
    return repartition_for_fanout(tiles, ["tile"])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row, embedding in zip(
            batch.drop_columns("embedding").to_pylist(), batch["embedding"]
        ):
            yield row | {"embedding": embedding.values.to_numpy()}


def _count_tile_links(
    rows: list[dict], threshold: float
) -> Iterator[tuple[int, int, int]]:
    unit_vectors, _ = normalise_rows(
        np.array([row["embedding"] for row in rows], float)
    )
    blocks, other_blocks, copies = np.array(
        [(row["block"], row["other"], row["copies"]) for row in rows]
    ).T
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        other_blocks[:, None] == blocks
    )
    np.fill_diagonal(adjacency, False)
    for row, link_count in zip(rows, adjacency @ copies):
        yield row["leader"], row["component_id"], link_count
