"""Distributed prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def add_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the sum of `value` over all preceding rows in the group, ordered by `order_cols`.

    `df` must have a `slice` column that range-partitions this ordering, and no nulls in `group_cols`. Sums are
    computed within each partition, then offset by the totals of earlier partitions (one row per partition).
    """

    def sum_preceding(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - column

    key_cols = [*group_cols, "slice"]
    offsets_df = df.groupBy(*key_cols).agg(
        sum_preceding(F.sum(value), group_cols, ["slice"]).alias(output_col)
    )
    return (
        df.join(offsets_df, key_cols)
        .withColumn(
            output_col, col(output_col) + sum_preceding(value, key_cols, order_cols)
        )
        .drop("slice")
    )
