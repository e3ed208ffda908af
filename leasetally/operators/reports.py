"""Build summaries and invoice lines from the reviewed detail."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_format,
    explode,
    lit,
    spark_partition_id,
)

from leasetally.functions.labels import build_external_id
from leasetally.functions.money import (
    CENTS_TYPE,
    coalesce_zero,
    round_money,
    sum_amount,
    unit_price,
)
from leasetally.functions.periods import INVOICE_DATE_FORMAT
from leasetally.operators.detail import ADDITIVE_MEASURES, MEASURES, MONEY_MEASURES
from leasetally.operators.joins import union_by_name

# The memo on every invoice line, and the description that the price matrix uses for free services.
DEFAULT_MEMO = "Lease Admin Services"
NOT_BILLED = "Not Billed"

INVOICE_LINE_KEY = ("customer", "invoice_description")
CUSTOMER_MEASURES = ("total", "lm_total", "total_vs_lm")

# The groups to report on: a sequence of months, or a DataFrame with one row per group, such as an office or file.
ReportScope = Sequence[date] | DataFrame
REPORT_GROUP_COLUMNS = ("period_end", "office", "file_path")


@dataclass(frozen=True)
class ReportLayout:
    """Display layout of a report: rows sorted by `keys`, followed by a totals row for the `summed` columns."""

    keys: Sequence[str]
    summed: Sequence[str]

    def totals(self, df: DataFrame, groups: ReportScope) -> DataFrame:
        """Return one totals row per month or group, with zeros for empty groups."""
        if not isinstance(groups, DataFrame):
            months = explode(lit(list(groups)).cast("array<date>")).alias("period_end")
            groups = df.sparkSession.range(1, numPartitions=1).select(months)
        return (
            union_by_name(df, groups)
            .groupBy(groups.columns)
            .agg(
                *(
                    coalesce_zero(F.sum(name))
                    .cast(df.schema[name].dataType)
                    .alias(name)
                    for name in self.summed
                )
            )
        )

    def with_totals(self, df: DataFrame, groups: ReportScope) -> DataFrame:
        """Append a totals row for each group, flagged by `is_total` and null in all but the group and summed columns."""
        totals = self.totals(df, groups).withColumn("is_total", lit(True))
        return union_by_name(df.withColumn("is_total", lit(False)), totals)

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort by group and key, with null keys last and any totals row at the end of its group.

        Ties are broken by input partition id, so that heavily duplicated keys can span several range partitions.
        """
        leading_cols = [
            name for name in (*REPORT_GROUP_COLUMNS, "is_total") if name in df.columns
        ]
        return df.orderBy(
            *leading_cols, *map(asc_nulls_last, self.keys), spark_partition_id()
        )

    def report(self, df: DataFrame, groups: ReportScope) -> DataFrame:
        """Append the totals rows and sort for display."""
        return self.sort(self.with_totals(df, groups))


DETAIL_LAYOUT = ReportLayout(
    keys=("type_code", "invoice_description", "quantity"), summed=ADDITIVE_MEASURES
)
SUMMARY_LAYOUT = ReportLayout(keys=INVOICE_LINE_KEY, summed=MEASURES)
CUSTOMER_LAYOUT = ReportLayout(keys=("customer",), summed=CUSTOMER_MEASURES)


def drop_totals_rows(report: DataFrame) -> DataFrame:
    """Drop a report's totals rows, identified by the `is_total` flag rather than by position."""
    return report.filter(~col("is_total")).drop("is_total")


def round_detail(detail: DataFrame) -> DataFrame:
    """Round the money columns to cents. Totals are rounded directly, not recomputed from rounded prices."""
    return detail.withColumns({name: round_money(name) for name in MONEY_MEASURES})


def summarise_detail(detail: DataFrame) -> DataFrame:
    """Round the detail and aggregate it to one row per invoice line.

    Prices are unweighted means over the detail rows, so quantity times price may differ from the total.
    Codes that are no longer present or are unpriced have a null customer or description and are dropped.
    """
    means = {
        name: unit_price(F.sum(name), count("*")) for name in ("price", "lm_price")
    }
    sums = {
        name: sum_amount(name, CENTS_TYPE) if name in MONEY_MEASURES else F.sum(name)
        for name in MEASURES
    }
    return (
        round_detail(detail)
        .dropna(subset=INVOICE_LINE_KEY)
        .groupBy("period_end", *INVOICE_LINE_KEY)
        .agg(*(agg_expr.alias(name) for name, agg_expr in (sums | means).items()))
    )


def summarise_sheets(sheets: DataFrame) -> DataFrame:
    """Aggregate each manually edited sheet like `summarise_detail`. Values are already rounded; nulls are ignored."""
    means = {
        name: unit_price(F.sum(name), count(name)) for name in ("price", "lm_price")
    }
    sums = {name: sum_amount(name, CENTS_TYPE) for name in MEASURES}
    grouped = sheets.dropna(subset=INVOICE_LINE_KEY).groupBy(
        "file_path", *INVOICE_LINE_KEY
    )
    return grouped.agg(
        *(agg_expr.alias(name) for name, agg_expr in (sums | means).items())
    )


def summarise_weighted(detail: DataFrame) -> DataFrame:
    """Aggregate to one row per billed invoice line, with quantity-weighted prices that reconcile with the totals."""
    price = unit_price(F.sum("total"), F.sum("quantity"))
    lm_price = unit_price(F.sum("lm_total"), F.sum("lm_quantity"))
    return (
        detail.filter(
            col("customer").isNotNull() & (col("invoice_description") != NOT_BILLED)
        )
        .groupBy("period_end", *INVOICE_LINE_KEY)
        .agg(
            F.sum("quantity").alias("quantity"),
            price.alias("price"),
            sum_amount("total").alias("total"),
            F.sum("lm_quantity").alias("lm_quantity"),
            lm_price.alias("lm_price"),
            sum_amount("lm_total").alias("lm_total"),
            (price - lm_price).cast(CENTS_TYPE).alias("price_vs_lm"),
        )
    )


def summarise_customers(summary: DataFrame, group_col: str = "period_end") -> DataFrame:
    """Sum each customer's total, last month's total and the month-over-month change."""
    return summary.groupBy(group_col, "customer").agg(
        *(sum_amount(name, CENTS_TYPE).alias(name) for name in CUSTOMER_MEASURES)
    )


def build_invoice_columns(memo: str) -> list[Column | str]:
    """Build the expressions that map summary columns to the accounting system's import schema."""
    return [
        build_external_id("period_end", "customer").alias("external_id"),
        date_format("period_end", INVOICE_DATE_FORMAT).alias("invoice_date"),
        *INVOICE_LINE_KEY,
        lit(memo).alias("memo"),
        "quantity",
        "price",
    ]


def to_invoice_lines(summary: DataFrame, memo: str = DEFAULT_MEMO) -> DataFrame:
    """Convert summary rows to the accounting system's import schema."""
    return summary.select(build_invoice_columns(memo))


def filter_invoiceable_rows(summary: DataFrame) -> DataFrame:
    """Keep the summary rows with a non-zero quantity, including credits and free lines."""
    return summary.filter(col("quantity") != 0)


def build_upload_lines(summary: DataFrame, memo: str = DEFAULT_MEMO) -> DataFrame:
    """Build the invoice upload lines from the invoiceable summary rows."""
    return to_invoice_lines(filter_invoiceable_rows(summary), memo)


def compute_adjustments(billed: DataFrame, due: DataFrame) -> DataFrame:
    """Return the invoice lines whose billed and due quantity or amount differ, with the resulting charge or credit."""

    def select_measures(lines: DataFrame, prefix: str) -> DataFrame:
        amount = (
            (col("quantity") * col("price")).cast(CENTS_TYPE).alias(f"{prefix}_amount")
        )
        return lines.select(
            "period_end",
            *INVOICE_LINE_KEY,
            col("quantity").alias(f"{prefix}_quantity"),
            amount,
        )

    return (
        union_by_name(select_measures(billed, "billed"), select_measures(due, "due"))
        .groupBy("period_end", *INVOICE_LINE_KEY)
        .agg(
            coalesce_zero(F.sum("billed_quantity")).alias("billed_quantity"),
            sum_amount("billed_amount", CENTS_TYPE).alias("billed_amount"),
            coalesce_zero(F.sum("due_quantity")).alias("due_quantity"),
            sum_amount("due_amount", CENTS_TYPE).alias("due_amount"),
        )
        .filter("billed_quantity != due_quantity OR billed_amount != due_amount")
        .withColumn(
            "adjustment", (col("due_amount") - col("billed_amount")).cast(CENTS_TYPE)
        )
    )
