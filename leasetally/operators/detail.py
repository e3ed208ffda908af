"""Build the monthly billing detail: priced lines joined to last month's (`lm_` columns), with review corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
)

from leasetally.functions.money import AMOUNT_TYPE, line_total, coalesce_zero
from leasetally.functions.periods import shift_months
from leasetally.operators.joins import (
    skew_safe_full_outer_join,
    build_hot_key_predicate,
    bloom_filtered_anti_join,
    union_by_name,
    without,
)
from leasetally.operators.pricing import PRICE_COLUMNS, join_prices
from leasetally.session import fits_broadcast

MONTH_CODE_KEY = ("period_end", "type_code")
LABEL_COLUMNS = (
    "billing_date",
    "customer",
    "line_type",
    "type_code",
    "invoice_description",
)
BASE_MEASURES = ("quantity", "price", "lm_quantity", "lm_price")
MEASURES = (
    "quantity",
    "price",
    "total",
    "lm_quantity",
    "lm_price",
    "lm_total",
    "quantity_vs_lm",
    "price_vs_lm",
    "total_vs_lm",
)
DERIVED_MEASURES = tuple(name for name in MEASURES if name not in BASE_MEASURES)
ADDITIVE_MEASURES = tuple(name for name in MEASURES if "price" not in name)
MONEY_MEASURES = tuple(name for name in MEASURES if "quantity" not in name)


def drop_sheet_totals(sheets: DataFrame) -> DataFrame:
    """Drop the totals rows, identified by a null type code, from manually reviewed sheets."""
    return sheets.filter(col("type_code").isNotNull())


def to_last_month_lines(billed_lines: DataFrame) -> DataFrame:
    """Shift billed lines forward one month for comparison, excluding totals rows, credits and zero quantities."""
    return (
        drop_sheet_totals(billed_lines)
        .filter(col("quantity") > 0)
        .select(
            shift_months("period_end", 1).alias("period_end"),
            "type_code",
            col("quantity").alias("lm_quantity"),
            coalesce_zero("price").alias("lm_price"),
        )
    )


def carry_forward_by_code(reviewed_detail: DataFrame) -> DataFrame:
    """Aggregate `to_last_month_lines` to one row per month and code, so duplicates do not fan out every month."""
    return (
        to_last_month_lines(reviewed_detail)
        .groupBy(*MONTH_CODE_KEY)
        .agg(
            F.sum("lm_quantity").alias("lm_quantity"),
            F.max("lm_price").alias("lm_price"),
        )
    )


def join_last_month(lines: DataFrame, last_month: DataFrame) -> DataFrame:
    """Full outer join lines to last month's rows by month and code, keeping new and discontinued codes.

    Discontinued codes have a null billing date, customer and line type.
    """
    return skew_safe_full_outer_join(
        _select_current_lines(lines), last_month, MONTH_CODE_KEY
    )


def fill_missing_measures(df: DataFrame) -> DataFrame:
    """Replace null quantities and prices with 0 for both months."""
    return df.withColumns({name: coalesce_zero(name) for name in BASE_MEASURES})


def with_totals(df: DataFrame) -> DataFrame:
    """Add line totals for the current and previous month."""
    return df.withColumns(
        {"total": line_total(), "lm_total": line_total("lm_quantity", "lm_price")}
    )


def with_variances(df: DataFrame) -> DataFrame:
    """Add month-over-month differences in quantity, price and total."""
    return df.withColumns(
        {
            "quantity_vs_lm": col("quantity") - col("lm_quantity"),
            "price_vs_lm": (col("price") - col("lm_price")).cast(AMOUNT_TYPE),
            "total_vs_lm": (col("total") - col("lm_total")).cast(AMOUNT_TYPE),
        }
    )


def to_detail_rows(df: DataFrame) -> DataFrame:
    """Convert labelled quantities and prices to the detail schema with all nine measures."""
    return with_variances(with_totals(fill_missing_measures(df))).select(
        "period_end", *LABEL_COLUMNS, *MEASURES
    )


def compact_measures(detail: DataFrame) -> DataFrame:
    """Drop derived measures to reduce shuffle size, keeping them in `stated` only where recomputing would differ."""
    derived = struct(*DERIVED_MEASURES)
    stated = col("stated")
    recomputed = with_variances(with_totals(detail.withColumn("stated", derived)))
    return recomputed.withColumn(
        "stated", when(~stated.eqNullSafe(derived), stated)
    ).drop(*DERIVED_MEASURES)


def expand_measures(df: DataFrame) -> DataFrame:
    """Restore the derived measures dropped by `compact_measures`."""
    stated = col("stated")
    measures = {
        name: when(stated.isNull(), col(name)).otherwise(stated[name])
        for name in DERIVED_MEASURES
    }
    return with_variances(with_totals(df)).withColumns(measures).drop("stated")


def build_detail(
    lines: DataFrame,
    last_month: DataFrame,
    prices: DataFrame,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Build the unreviewed detail. Prices are joined last, so discontinued codes also get the current price.

    Large tables are shuffled once, by code, for both the last-month and price joins. Only hot keys go through two
    separate joins, whose skewed partitions Spark can split. Pass a `build_hot_key_predicate` result for the codes
    as `is_hot_key` to avoid a scan.
    """
    if all(map(fits_broadcast, (lines, last_month, prices))):
        return to_detail_rows(join_prices(join_last_month(lines, last_month), prices))
    if is_hot_key is None:
        is_hot_key = build_hot_key_predicate([lines, last_month], ["type_code"])
    skewed_df = join_prices(
        join_last_month(lines.filter(is_hot_key), last_month.filter(is_hot_key)),
        prices.filter(is_hot_key),
    )
    non_skewed_df = _cogroup_with_last_month(
        lines.filter(~is_hot_key), last_month.filter(~is_hot_key)
    )
    return to_detail_rows(
        union_by_name(
            non_skewed_df.join(prices.select(*PRICE_COLUMNS), "type_code", "left"),
            skewed_df,
        )
    )


def get_replacement_rows(corrections: DataFrame) -> DataFrame:
    """Return the corrections that become detail rows, excluding codes flagged for removal in the same month."""
    coded_corrections = corrections.filter(col("type_code").isNotNull())
    return without(
        coded_corrections, coded_corrections.filter("remove"), MONTH_CODE_KEY
    )


def apply_corrections(detail: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all detail rows of each corrected code with its corrections, flagged as `corrected`."""
    unchanged = bloom_filtered_anti_join(detail, corrections, MONTH_CODE_KEY).select(
        "period_end", *LABEL_COLUMNS, *MEASURES
    )
    replacements = to_detail_rows(
        get_replacement_rows(corrections).withColumn("billing_date", col("period_end"))
    )
    return unchanged.withColumn("corrected", lit(False)).unionByName(
        replacements.withColumn("corrected", lit(True))
    )


def _select_current_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        *MONTH_CODE_KEY,
        col("period_end").alias("billing_date"),
        "customer",
        "line_type",
        "quantity"
    )


def _cogroup_with_last_month(lines: DataFrame, last_month: DataFrame) -> DataFrame:
    """Implement `join_last_month` as a cogroup, since a later join cannot reuse a full outer join's partitioning."""
    sides = {"current": _select_current_lines(lines), "last": last_month}
    struct_dfs = (
        df.select(*MONTH_CODE_KEY, struct(df.drop(*MONTH_CODE_KEY).columns).alias(side))
        for side, df in sides.items()
    )
    # Group null-key rows by side so that they never match, as in a join.
    null_key_side = when(isnull("type_code") | isnull("period_end"), isnull("last"))
    return (
        union_by_name(*struct_dfs)
        .repartition("type_code")
        .groupBy("type_code", "period_end", null_key_side)
        .agg(*(collect_list(side).alias(side) for side in sides))
        .select(*MONTH_CODE_KEY, *map(inline_outer, sides))
    )
