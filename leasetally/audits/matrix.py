"""Price matrix validation and price change impact analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from leasetally.functions.money import AMOUNT_TYPE, line_total, safe_ratio, sum_amount
from leasetally.operators.pricing import with_price_stats


def validate_price_matrix(prices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per failed check for each code in the price matrix."""
    entry = struct("invoice_description", "price")
    all_equal = F.min(entry) == F.max(entry)
    checks = {
        "repeated": (count("*") > 1) & all_equal,
        "conflicting": ~all_equal,
        "no_price": bool_or(col("price").isNull()),
        "no_description": bool_or(col("invoice_description").isNull()),
    }
    used_codes = lines.select("type_code", lit(False).alias("unused")).distinct()
    return (
        prices.filter(col("type_code").isNotNull())
        .groupBy("type_code")
        .agg(
            count("*").alias("price_rows"),
            *(condition.alias(name) for name, condition in checks.items())
        )
        .join(used_codes, "type_code", "left")
        .fillna({"unused": True})
        .unpivot(["type_code", "price_rows"], [*checks, "unused"], "problem", "found")
        .filter("found")
        .select("type_code", "problem", "price_rows")
    )


def compute_price_change_impact(
    lines: DataFrame, old_prices: DataFrame, new_prices: DataFrame
) -> DataFrame:
    """Compare each customer's monthly totals under the old and new price matrices."""
    code_totals = lines.groupBy("period_end", "customer", "type_code").agg(
        F.sum("quantity").alias("quantity")
    )
    for name, prices in {"old_total": old_prices, "new_total": new_prices}.items():
        code_totals = with_price_stats(code_totals, prices).select(
            *code_totals.columns, line_total(price="unit_charge").alias(name)
        )
    change = col("new_total") - col("old_total")
    return (
        code_totals.groupBy("period_end", "customer")
        .agg(
            sum_amount("old_total").alias("old_total"),
            sum_amount("new_total").alias("new_total"),
        )
        .withColumns(
            {
                "total_change": change.cast(AMOUNT_TYPE),
                "change_share": safe_ratio(change, col("old_total")),
            }
        )
    )
