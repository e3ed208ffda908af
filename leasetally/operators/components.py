"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from leasetally.operators.joins import skew_safe_join, with_group_figures
from leasetally.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) to the smallest node in its connected component (`low`).

    Uses the large-star/small-star algorithm of Kiveris et al. (SoCC 2014). The number of iterations is
    logarithmic in path length, the edge count never grows, and adjacency lists are never collected.
    """
    edges = materialize(_canonicalise_edges(edges, *edges.columns))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _canonicalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's smallest neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "onward")
    return skew_safe_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("onward", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_figures(edges, ["high"], F.min("low").alias("least"))
    return _canonicalise_edges(
        edges_with_min.select(explode(array("high", "low")).alias("key"), "least"),
        "key",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "key")
    is_unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("key")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
