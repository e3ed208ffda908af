"""Revenue and price metrics across billing months, computed from the reviewed billing sheets.

Sheets are aggregated by month before any window function, so window partition size is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    stack,
    struct,
    try_element_at,
    when,
    year,
)

from leasetally.functions.money import (
    AMOUNT_TYPE,
    coalesce_zero,
    safe_ratio,
    sum_amount,
)
from leasetally.functions.periods import get_latest_month, month_index, shift_months
from leasetally.operators.joins import semi_join
from leasetally.operators.ordering import with_ranking

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def filter_billed_lines(sheets: DataFrame) -> DataFrame:
    """Return the sheet rows billed to a customer, excluding totals rows and removed lines."""
    return sheets.filter(col("type_code").isNotNull() & col("customer").isNotNull())


def monthly_revenue(sheets: DataFrame) -> DataFrame:
    """Return revenue per customer and month, using the line totals recorded in the sheet."""
    return (
        filter_billed_lines(sheets)
        .groupBy("customer", "period_end")
        .agg(sum_amount("total").alias("revenue"))
    )


def build_revenue_bridge(sheets: DataFrame) -> DataFrame:
    """Decompose each customer's month-over-month change into new codes, lost codes, quantity and price effects.

    Each row is emitted as 'now' for its own month and as 'was' for the next, so one aggregation aligns both months.
    """
    stacked_periods = stack(
        lit(2), "period_end", lit("now"), shift_months("period_end", 1), lit("was")
    )
    lines = filter_billed_lines(sheets).select(
        "customer",
        "type_code",
        coalesce_zero("quantity").alias("quantity"),
        coalesce_zero("price").alias("price"),
        stacked_periods.alias("period_end", "role"),
    )

    def aggregate_metrics(role: str) -> Column:
        quantity, price = (
            when(col("role") == role, col(name)) for name in ("quantity", "price")
        )
        amount = F.sum(quantity * price).cast(AMOUNT_TYPE)
        return struct(
            F.sum(quantity).alias("quantity"),
            amount.alias("amount"),
            F.max(price).alias("rate"),
        )

    current, previous = col("now"), col("was")
    quantity_effect = (current["quantity"] - previous["quantity"]) * previous["rate"]
    bridge_columns = {
        "opening": previous["amount"],
        "new_amount": when(previous["amount"].isNull(), current["amount"]),
        "lost_amount": when(current["amount"].isNull(), -previous["amount"]),
        "quantity_effect": quantity_effect,
        "price_effect": current["amount"] - previous["amount"] - quantity_effect,
        "closing": current["amount"],
    }
    bridge = (
        lines.groupBy("period_end", "customer", "type_code")
        .agg(
            aggregate_metrics("now").alias("now"), aggregate_metrics("was").alias("was")
        )
        .groupBy("period_end", "customer")
        .agg(
            *(sum_amount(column).alias(name) for name, column in bridge_columns.items())
        )
    )
    later_months = sheets.filter(
        col("period_end") > sheets.agg(F.min("period_end")).scalar()
    )
    return semi_join(bridge, later_months, ["period_end"])


def compute_revenue_trend(sheets: DataFrame) -> DataFrame:
    """Return monthly revenue per customer with year-to-date, trailing 12-month and prior-year-month revenue."""
    customer_window = Window.partitionBy("customer").orderBy("month_no")
    ytd_window = Window.partitionBy("customer", year("period_end")).orderBy("month_no")
    revenue = F.sum("revenue")
    return (
        monthly_revenue(sheets)
        .withColumn("month_no", month_index("period_end"))
        .withColumns(
            {
                "year_to_date": revenue.over(ytd_window).cast(AMOUNT_TYPE),
                "trailing_year": revenue.over(
                    customer_window.rangeBetween(-11, 0)
                ).cast(AMOUNT_TYPE),
                "year_ago": revenue.over(customer_window.rangeBetween(-12, -12)).cast(
                    AMOUNT_TYPE
                ),
            }
        )
        .drop("month_no")
    )


def compute_cohort_retention(sheets: DataFrame) -> DataFrame:
    """Return active customers and revenue by cohort (first month with revenue) and cohort age in months."""
    cohort_activity = (
        monthly_revenue(sheets)
        .filter(col("revenue") > 0)
        .withColumn("cohort", F.min("period_end").over(Window.partitionBy("customer")))
        .groupBy(
            "cohort", (month_index("period_end") - month_index("cohort")).alias("age")
        )
        .agg(
            struct(
                count("*").alias("customers"), sum_amount("revenue").alias("revenue")
            ).alias("figures")
        )
    )
    latest_month_index = month_index(get_latest_month(sheets))
    baseline = try_element_at("by_age", lit(0))
    current = try_element_at("by_age", "age")
    return (
        cohort_activity.groupBy("cohort")
        .agg(map_from_entries(collect_list(struct("age", "figures"))).alias("by_age"))
        .withColumn("last_age", latest_month_index - month_index("cohort"))
        .withColumn("age", explode(sequence(lit(0), "last_age")))
        .select(
            "cohort",
            "age",
            baseline["customers"].alias("cohort_size"),
            coalesce_zero(current["customers"]).alias("active_customers"),
            coalesce_zero(current["revenue"]).alias("revenue"),
            safe_ratio(coalesce_zero(current["revenue"]), baseline["revenue"]).alias(
                "revenue_retention"
            ),
        )
    )


def compute_revenue_concentration(sheets: DataFrame) -> DataFrame:
    """Rank customers by revenue within each year, with the cumulative revenue share at each rank."""
    yearly_revenue = (
        filter_billed_lines(sheets)
        .groupBy(year("period_end").alias("billing_year"), "customer")
        .agg(sum_amount("total").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    return with_ranking(
        yearly_revenue, ["billing_year"], "revenue", ties=["customer"]
    ).select(
        *yearly_revenue.columns,
        "place",
        col("running_sum").cast(AMOUNT_TYPE).alias("running_revenue"),
        safe_ratio(col("running_sum"), col("group_sum")).alias("running_share"),
    )


def build_billed_price_history(sheets: DataFrame) -> DataFrame:
    """Return a row for each month in which a type code's price differs from its previously billed price."""
    type_code_window = Window.partitionBy("type_code").orderBy("period_end")
    old_price = col("old_price")
    new_price = col("new_price")
    return (
        sheets.filter(col("type_code").isNotNull() & (col("price") > 0))
        .groupBy("type_code", "period_end")
        .agg(
            lag("period_end").over(type_code_window).alias("previous_period_end"),
            lag(F.max("price")).over(type_code_window).alias("old_price"),
            F.max("price").alias("new_price"),
        )
        .filter(old_price != new_price)
        .withColumn("change_share", safe_ratio(new_price - old_price, old_price))
    )


def estimate_price_quantiles(sheets: DataFrame) -> DataFrame:
    """Compute approximate quantiles of billed prices per month and invoice description."""
    estimates = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        sheets.filter((col("quantity") > 0) & (col("price") > 0))
        .dropna(subset=["type_code", "invoice_description"])
        .groupBy("period_end", "invoice_description")
        .agg(
            count("*").alias("line_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
