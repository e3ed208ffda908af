"""An exact Jaccard self-join on word shingles, implemented as a T-occurrence search over a sharded inverted index.

1. Documents that share too few shingles with the rest of the corpus cannot match and are pruned.
2. Documents with the same size and the same shared shingles match the same other documents, so they are searched as
   one equivalence class. This handles any number of exact duplicates and of pages generated from one template.
3. Each class is indexed in one shard of bounded size. Similar classes tend to be assigned to the same shard.
4. Each class queries its own shard and those in which the prefix filter (Xiao et al., WWW 2008) leaves a candidate.
   A tile is a shard paired with one bounded batch (`lot`) of queries from other shards. Within a tile, DivideSkip
   finds the classes that reach the required overlap.
5. Tiles emit link counts and a spanning forest instead of all pairs. The forests are merged into connected components.

Members of a large group's core (see `cores`) are not compared with each other, so a tight cluster takes linear time.
All pairs with a member outside the core are searched, in evenly sized tiles.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    max_by,
    md5,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from leasetally.llm.arrays import to_integer_batches
from leasetally.llm.cores import count_intra_core_links, shingle_cores
from leasetally.llm.divide_skip import InvertedIndex
from leasetally.llm.shingles import find_shared_shingles
from leasetally.llm.tiles import compute_num_parts, salt_bitmask, join_class_results
from leasetally.operators.components import find_connected_components
from leasetally.operators.joins import skew_safe_join, repartition_for_fanout
from leasetally.session import materialize, shuffles_released

POSTINGS_PER_SHARD = 2**17
# Fixed overhead per class, measured in postings. It keeps shards small even when the texts are very short.
CLASS_POSTINGS = 128
HASH_BYTES = 8
TILE_KEY = ("shard", "lot")


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    shard_postings: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Link documents (doc_id, text) whose `width`-word shingle sets have Jaccard similarity of at least `threshold`.

    Returns one row per id: doc_id, n_shingles, component_id (minimum id in the connected component) and n_links
    (number of direct matches). Text is split on ASCII whitespace, and only A-Z are lowercased. `shard_postings` sets
    the approximate index size per task and does not affect the result.

    A text with fewer than `width` words is one shingle. A null or blank text has none and is never linked. Long texts
    are not truncated. Duplicate ids are resolved by keeping the greatest text, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = find_shared_shingles(docs, width, min_similarity)
    fingerprint = struct("n_shingles", unhex(md5("shared")).alias("digest"))
    candidates = shingle_sets.filter(col("shared").isNotNull()).withColumn(
        "class", fingerprint
    )

    with shuffles_released(docs.sparkSession):
        classes = materialize(_build_equivalence_classes(candidates, min_similarity))
        cores = shingle_cores(classes, min_similarity)
        tile_links = _search_similar_classes(
            classes, _seats(classes, cores, shard_postings), min_similarity
        )
        all_links = materialize(
            tile_links.union(count_intra_core_links(cores).select(tile_links.columns))
        )
    components = find_connected_components(all_links.select("leader", "anchor")).toDF(
        "leader", "component_id"
    )

    overlap = col("n_shared")
    matches_own_class = (
        overlap * min_similarity.denominator
        >= (2 * col("n_shingles") - overlap) * min_similarity.numerator
    )
    class_results = (
        classes.join(
            all_links.groupBy("leader").agg(F.sum("links").alias("links")),
            "leader",
            "left",
        )
        .join(components, "leader", "left")
        .select(
            "class",
            "salts",
            coalesce("component_id", "leader").alias("component_id"),
            (
                zeroifnull("links")
                + when(matches_own_class, col("copies") - 1).otherwise(0)
            ).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return (
        join_class_results(
            candidates.select("doc_id", "n_shingles", "class"), class_results, "doc_id"
        )
        .unionByName(
            shingle_sets.filter(col("shared").isNull()).select("doc_id", "n_shingles"),
            allowMissingColumns=True,
        )
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component. Rows with a null id are all kept."""
    duplicate_ids = (
        jaccard_join(docs, threshold, width)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    representatives = rows.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = representatives.groupBy("doc_id").agg(
        max_by("row", coalesce("row.text", lit(""))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _build_equivalence_classes(
    candidates: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return one row per equivalence class, identified by its minimum doc id (`leader`).

    A match of equal or smaller size shares a shingle with the class's prefix. A match of equal or larger size shares
    one of the first `indexed` shingles of that prefix.
    """
    overlap_ratio = 2 * min_similarity / (1 + min_similarity)
    min_overlap = expr(
        f"(n_shingles * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator}"
    )
    return (
        candidates.groupBy("class", "n_shingles", "shared", "prefix", "home")
        .agg(
            F.min("doc_id").alias("leader"),
            count("*").alias("copies"),
            salt_bitmask("doc_id"),
        )
        .withColumn("n_shared", (length("shared") / HASH_BYTES).cast("long"))
        .withColumn("indexed", col("n_shared") - min_overlap + 1)
    )


def _search_similar_classes(
    classes: DataFrame, tile_assignments: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Search all tiles, returning rows of `leader`, a partial link count (`links`) and a connected class (`anchor`)."""
    tile_rows = classes.select("leader", "n_shingles", "copies", "shared").join(
        tile_assignments, "leader"
    )
    return (
        repartition_for_fanout(tile_rows, TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "visiting", "n_shingles", "leader")
        .mapInArrow(
            lambda batches: _search_tiles(batches, min_similarity),
            "leader long, links long, anchor long",
        )
    )


def _seats(classes: DataFrame, cores: DataFrame, shard_postings: int) -> DataFrame:
    """Assign classes to tiles. A tile holds a shard's indexed classes and one bounded batch of cross-shard queries.

    Each core gets its own sharding key (`home`), and its shards are indexed only for cross-shard queries.
    """
    in_core = col("core").isNotNull()
    weighted = classes.join(
        cores.select("leader", "core"), "leader", "left"
    ).withColumns(
        {
            "in_core": in_core,
            "home": when(in_core, xxhash64("core", lit("core"))).otherwise(col("home")),
            "postings": col("n_shared") + CLASS_POSTINGS,
        }
    )
    num_parts = compute_num_parts(
        classes.sparkSession, ceil(F.sum("postings") / shard_postings)
    )
    large_groups = (
        weighted.groupBy("home").agg(num_parts.alias("parts")).filter("parts > 1")
    )
    shard_id = xxhash64("home", pmod(xxhash64("leader"), "parts"))
    sharded = skew_safe_join(weighted, materialize(large_groups), ["home"]).withColumn(
        "shard", shard_id
    )

    queries = _route_probes_to_shards(sharded)
    batch_counts = queries.groupBy("shard").agg(num_parts.alias("lots"))
    shard_rows = (
        sharded.select(queries.columns)
        .withColumn("visiting", lit(False))
        .union(queries.select("*", lit(True)))
    )
    required_rows = skew_safe_join(shard_rows, batch_counts, ["shard"]).filter(
        col("lots").isNotNull() | ~col("in_core")
    )
    query_batch = array(pmod(xxhash64("shard", "leader"), "lots"))
    all_batches = sequence(lit(0), coalesce("lots", lit(1)) - 1)
    batch_id = explode(when(col("visiting"), query_batch).otherwise(all_batches))
    return required_rows.select(
        "leader", "in_core", "visiting", "shard", batch_id.alias("lot")
    )


def _route_probes_to_shards(sharded: DataFrame) -> DataFrame:
    """Pair each class with every `shard` that has a different routing key and indexes one of its prefix shingles.

    All shards of a core share one routing key (`address`); every other shard has its own.
    """
    query_cols = ["leader", "postings", "in_core"]
    sharded = sharded.withColumn(
        "address", when(col("in_core"), col("home")).otherwise(col("shard"))
    )
    probes = sharded.select(
        *query_cols, "address", "indexed", posexplode("prefix").alias("at", "shingle")
    )
    indexed_shingles = probes.filter(col("at") < col("indexed"))
    routing_table = indexed_shingles.groupBy("shingle").agg(
        collect_set("address").alias("addresses")
    )
    other_addresses = array_distinct(
        flatten(collect_set(array_remove("addresses", col("address"))))
    )
    routes = (
        skew_safe_join(probes, routing_table, ["shingle"], "inner")
        .filter(col("addresses") != array("address"))
        .groupBy(*query_cols)
        .agg(other_addresses.alias("addresses"))
        .select(*query_cols, explode("addresses").alias("address"))
    )
    core_shards = sharded.filter("in_core").select("address", "shard").distinct()
    return skew_safe_join(routes, core_shards, ["address"]).select(
        *query_cols, coalesce("shard", "address").alias("shard")
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], min_similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*TILE_KEY)
    )
    results = (
        row for _, rows in tiles for row in _search_tile(list(rows), min_similarity)
    )
    return to_integer_batches(results, ["leader", "links", "anchor"])


def _search_tile(
    rows: list[dict], min_similarity: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Index the shard's own rows, which must come first, and probe the index with the cross-shard (`visiting`) rows.

    In batch 0 the indexed rows are also used as queries, unless they belong to a core. A query only considers indexed
    rows that precede it by size and id, so each pair is compared exactly once.
    """
    indexed_rows = [row for row in rows if not row["visiting"]]
    sort_keys = [(row["n_shingles"], row["leader"]) for row in indexed_rows]
    sizes, roots = np.array(sort_keys).T.copy()
    copies = np.array([row["copies"] for row in indexed_rows])
    link_counts = np.zeros_like(copies)
    # A pair meets the threshold when its overlap is at least this fraction of the sum of the two set sizes.
    overlap_ratio = min_similarity / (1 + min_similarity)
    index = None

    for query in rows[
        len(indexed_rows) if rows[0]["lot"] or rows[0]["in_core"] else 0 :
    ]:
        size = query["n_shingles"]
        first = bisect_left(sort_keys, (math.ceil(min_similarity * size),))
        last = bisect_left(sort_keys, (size, query["leader"]))
        if first >= last:
            continue
        index = index or InvertedIndex(
            [np.frombuffer(row["shared"], np.uint64) for row in indexed_rows]
        )
        min_overlap = math.ceil(overlap_ratio * (size + sort_keys[first][0]))
        candidates, overlaps = index.search(
            np.frombuffer(query["shared"], np.uint64), min_overlap, first, last
        )
        matches = candidates[
            overlaps * overlap_ratio.denominator
            >= (size + sizes[candidates]) * overlap_ratio.numerator
        ]
        if len(matches):
            link_counts[matches] += query["copies"]
            matched_roots = roots[
                matches if query["visiting"] else np.append(matches, last)
            ]
            roots[
                np.isin(roots, matched_roots[matched_roots > matched_roots.min()])
            ] = matched_roots.min()
            yield query["leader"], copies[matches].sum(), matched_roots.min()
    for position in np.flatnonzero(link_counts):
        yield sort_keys[position][1], link_counts[position], roots[position]
