"""Lag/lead, ranking and running sums that scale to groups of any size.

A window function sorts a whole group in one task. Here each group is range-partitioned into slices, the window runs
within each slice, and one summary row per slice supplies the boundary values and offsets that other slices need.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from leasetally.functions.money import coalesce_zero
from leasetally.session import materialize


def with_adjacent_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    later: bool = False,
) -> DataFrame:
    """Add `neighbour`, a struct of the `order_cols` of the previous row in the group, or the next row if `later`."""
    partitioned = with_range_partition_id(df, [*group_cols, *order_cols])
    sort_key = struct(*order_cols)
    boundary_agg, offset_fn = (F.min, lead) if later else (F.max, lag)
    boundary_neighbours = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(boundary_agg(sort_key).alias("neighbour"))
        .withColumn(
            "neighbour",
            offset_fn("neighbour").over(
                Window.partitionBy(*group_cols).orderBy("slice")
            ),
        )
        .filter(col("neighbour").isNotNull())
    )
    local_neighbour = offset_fn(sort_key).over(
        Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    )
    return (
        partitioned.join(boundary_neighbours, [*group_cols, "slice"], "left")
        .withColumn("neighbour", coalesce(local_neighbour, "neighbour"))
        .drop("slice")
    )


def with_ranking(
    df: DataFrame, group_cols: Sequence[str], value_col: str, ties: Sequence[str]
) -> DataFrame:
    """Rank each group by `value_col` descending, adding the row number as `place`, `running_sum` and `group_sum`."""
    order_cols = [desc(value_col), *ties]
    partitioned = with_range_partition_id(df, [*group_cols, *order_cols])
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy(*group_cols, "slice").agg(
        coalesce_zero(F.sum(count("*")).over(preceding_window)).alias("place"),
        coalesce_zero(F.sum(F.sum(value_col)).over(preceding_window)).alias(
            "running_sum"
        ),
        F.sum(F.sum(value_col)).over(group_window).alias("group_sum"),
    )
    running_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*group_cols, "slice"])
        .withColumns(
            {
                "place": col("place") + row_number().over(running_window),
                "running_sum": col("running_sum")
                + F.sum(value_col).over(running_window),
            }
        )
        .drop("slice")
    )


def with_range_partition_id(
    df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by `order_cols` into roughly equal partitions and add the partition id as `slice`.

    Range boundaries are sampled, so the result is materialized to give every consumer the same partition ids.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("slice", spark_partition_id())
    )
