"""Checks on the detail sheets of previously billed months."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from leasetally.functions.money import (
    AMOUNT_TYPE,
    line_total,
    coalesce_zero,
    sum_amount,
)
from leasetally.functions.periods import month_index

HALF_CENT = Decimal("0.005")
SPIKE_FACTOR = 2
SPIKE_MIN_EXCESS = 10


def check_sheet_totals(sheets: DataFrame) -> DataFrame:
    """Compare stored and recomputed totals per month to detect line totals and totals rows left stale by an edit."""
    is_line = col("type_code").isNotNull()
    stored_total = coalesce_zero("total")
    recomputed_total = sum_amount(when(is_line, line_total()))
    stated_total = F.sum(when(~is_line, stored_total)).cast(AMOUNT_TYPE)
    return sheets.groupBy("period_end").agg(
        count_if(is_line).alias("line_count"),
        count_if(is_line & (F.abs(stored_total - line_total()) >= HALF_CENT)).alias(
            "stale_lines"
        ),
        sum_amount(when(is_line, stored_total)).alias("stored_total"),
        recomputed_total.alias("recomputed_total"),
        stated_total.alias("stated_total"),
        (stated_total - recomputed_total).cast(AMOUNT_TYPE).alias("stated_gap"),
    )


def detect_quantity_spikes(
    sheets: DataFrame, factor: int = SPIKE_FACTOR, min_excess: int = SPIKE_MIN_EXCESS
) -> DataFrame:
    """Find one-month spikes in a code's quantity, which suggest that another client's leases were billed by mistake."""
    code_window = Window.partitionBy("type_code").orderBy("month_no")
    quantity = col("quantity")
    max_adjacent_quantity = greatest("previous_quantity", "next_quantity")
    return (
        sheets.filter(col("type_code").isNotNull())
        .groupBy("type_code", "period_end")
        .agg(F.sum("quantity").alias("quantity"))
        .filter(quantity > 0)
        .withColumn("month_no", month_index("period_end"))
        .select(
            "type_code",
            "period_end",
            F.max(quantity)
            .over(code_window.rangeBetween(-1, -1))
            .alias("previous_quantity"),
            quantity,
            F.max(quantity).over(code_window.rangeBetween(1, 1)).alias("next_quantity"),
        )
        .dropna(subset=["previous_quantity", "next_quantity"])
        .withColumn("excess", quantity - max_adjacent_quantity)
        .filter(
            (quantity >= factor * max_adjacent_quantity) & (col("excess") >= min_excess)
        )
    )
