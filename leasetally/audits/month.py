"""Checks on one month's detail and upload to support invoice sign-off."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    greatest,
    lit,
    row_number,
    when,
)

from leasetally.functions.money import (
    AMOUNT_TYPE,
    CENTS_TYPE,
    line_total,
    coalesce_zero,
    round_money,
    sum_amount,
)
from leasetally.operators.joins import (
    skew_safe_join,
    union_by_name,
    with_group_figures,
    semi_join,
    without,
)
from leasetally.operators.pricing import with_price_stats
from leasetally.operators.reports import CUSTOMER_MEASURES

VARIANCES_PER_CUSTOMER = 3


def summarize_open_issues(
    unmapped: DataFrame, rejected: DataFrame, lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count the `cases` to resolve before closing and the billable `units` affected, per month and problem type."""
    code_units = lines.groupBy("period_end", "type_code").agg(
        F.sum(F.abs("quantity")).alias("units")
    )
    price_problem = (
        when(col("price_rows").isNull(), "unlisted_code")
        .when(col("listed_price").isNull(), "code_without_price")
        .when(col("price_rows") > 1, "code_listed_twice")
    )
    unmapped_problem = format_string("unmapped_%s_key", "origin")
    issues = union_by_name(
        unmapped.select(
            "period_end",
            unmapped_problem.alias("problem"),
            col("affected_rows").alias("units"),
        ),
        rejected.select(
            "period_end", concat_ws("_", "origin", "reason").alias("problem")
        ),
        with_price_stats(code_units, prices).select(
            "period_end", price_problem.alias("problem"), "units"
        ),
    )
    return (
        issues.dropna(subset="problem")
        .groupBy("period_end", "problem")
        .agg(F.count("*").alias("cases"), F.sum("units").alias("units"))
    )


def compute_code_fanout(
    lines: DataFrame, last_month: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find codes duplicated in any input to the detail, and measure how much join fan-out inflates their quantities.

    The fan-out is computed from each input's row counts, so the joined rows are never built.
    """
    combined = union_by_name(
        lines.select("type_code", "quantity"),
        last_month.select("type_code", "lm_quantity"),
        prices.select("type_code", lit(True).alias("listed")),
    )
    counts = {
        "current_lines": F.count("quantity"),
        "prior_rows": F.count("lm_quantity"),
        "price_rows": F.count("listed"),
    }
    current_count, prior_count, price_count = (
        greatest(count, lit(1)) for count in counts.values()
    )
    return (
        combined.groupBy("type_code")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (current_count * prior_count * price_count).alias("detail_rows"),
            (coalesce_zero(F.sum("quantity")) * (prior_count * price_count - 1)).alias(
                "excess_quantity"
            ),
            (
                coalesce_zero(F.sum("lm_quantity")) * (current_count * price_count - 1)
            ).alias("excess_lm_quantity"),
        )
        .filter(
            (col("detail_rows") > 1) & (col("current_lines") + col("prior_rows") > 0)
        )
    )


def find_dropped_lines(lines: DataFrame, prior_sheet: DataFrame) -> DataFrame:
    """Find codes that were billed last month but have no line this month. They appear in neither summary."""
    prior_billed = (
        prior_sheet.filter(col("type_code").isNotNull() & (col("quantity") > 0))
        .groupBy("type_code")
        .agg(
            F.min("customer").alias("customer"),
            F.sum("quantity").alias("lm_quantity"),
            sum_amount(line_total()).alias("lm_total"),
        )
    )
    current_customers = lines.select("customer", lit(True).alias("present")).distinct()
    is_customer_missing = when(col("customer").isNotNull(), col("present").isNull())
    return skew_safe_join(
        without(prior_billed, lines, ["type_code"]), current_customers, ["customer"]
    ).select(*prior_billed.columns, is_customer_missing.alias("customer_gone"))


def get_top_variances(
    detail: DataFrame, top_n: int = VARIANCES_PER_CUSTOMER
) -> DataFrame:
    """Return each customer's largest month-over-month variances. Spark applies the `top_n` limit before the shuffle."""
    variance_window = Window.partitionBy("customer").orderBy(
        F.abs("total_vs_lm").desc(), "type_code"
    )
    return (
        detail.filter(col("customer").isNotNull())
        .groupBy("customer", "type_code")
        .agg(*(sum_amount(name).alias(name) for name in CUSTOMER_MEASURES))
        .filter(col("total_vs_lm") != 0)
        .select(
            "customer",
            row_number().over(variance_window).alias("place"),
            "type_code",
            *CUSTOMER_MEASURES,
        )
        .filter(col("place") <= top_n)
    )


def compute_correction_impact(
    detail: DataFrame, reviewed: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Compare row counts and totals before and after review for each corrected code."""
    combined = union_by_name(
        corrections.select("type_code").dropna(),
        semi_join(detail, corrections, ["type_code"]).select(
            "type_code", col("total").alias("before")
        ),
        reviewed.filter("corrected").select("type_code", col("total").alias("after")),
    )
    had_rows = F.count("before") > 0
    has_rows = F.count("after") > 0
    edit_kind = (
        when(had_rows & has_rows, "replaced")
        .when(has_rows, "added")
        .when(had_rows, "removed")
    )
    return combined.groupBy("type_code").agg(
        edit_kind.otherwise("no_effect").alias("edit_kind"),
        F.count("before").alias("rows_before"),
        F.count("after").alias("rows_after"),
        sum_amount("before").alias("total_before"),
        sum_amount("after").alias("total_after"),
        (sum_amount("after") - sum_amount("before"))
        .cast(AMOUNT_TYPE)
        .alias("total_change"),
    )


def reconcile_upload(reviewed: DataFrame, upload: DataFrame) -> DataFrame:
    """Reconcile each customer's reviewed detail with the upload total. Averaged prices and rounding leave a gap."""
    rounded_total = round_money("total")
    undescribed_amount = when(col("invoice_description").isNull(), rounded_total)
    combined = union_by_name(
        reviewed.select(
            "customer",
            rounded_total.alias("detail"),
            undescribed_amount.alias("undescribed"),
        ),
        upload.select("customer", line_total().alias("uploaded")),
    )
    summary_total = sum_amount("detail") - sum_amount("undescribed")
    aggregates = {
        "detail_total": sum_amount("detail"),
        "undescribed_total": sum_amount("undescribed"),
        "summary_total": summary_total,
        "upload_total": sum_amount("uploaded"),
        "gap": sum_amount("uploaded") - summary_total,
    }
    return (
        combined.filter(col("customer").isNotNull())
        .groupBy("customer")
        .agg(*(expr.cast(CENTS_TYPE).alias(name) for name, expr in aggregates.items()))
    )


def find_external_id_collisions(upload: DataFrame) -> DataFrame:
    """Find customers that share an external id, since the accounting system would merge their invoices."""
    invoices = upload.groupBy("external_id", "customer").agg(
        F.count("*").alias("line_count"),
        sum_amount(line_total(), CENTS_TYPE).alias("amount"),
    )
    return (
        with_group_figures(
            invoices, ["external_id"], F.count("*").alias("customer_count")
        )
        .filter(col("customer_count") > 1)
        .select("external_id", "customer", "customer_count", "line_count", "amount")
    )
