"""Price billing lines from the price matrix and apply price changes to the matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    last,
    last_day,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from leasetally.functions.labels import CODE_SEPARATOR, DOMESTIC_REGIONS
from leasetally.functions.money import line_total, coalesce_zero
from leasetally.operators.counting import filter_billable_rows, with_lease_codes
from leasetally.operators.joins import skew_safe_join, upsert_groups, semi_join, without
from leasetally.session import materialize

PRICE_COLUMNS = ("type_code", "invoice_description", "price")


def join_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each line's invoice description and price. Duplicate codes in `prices` produce duplicate lines."""
    priced = skew_safe_join(lines, prices.select(*PRICE_COLUMNS), ["type_code"])
    return priced.select(*lines.columns, "invoice_description", "price")


def price_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add prices and line totals. Unpriced lines are kept, with price 0 and a null description."""
    return join_prices(lines, prices).select(
        *lines.drop("quantity").columns,
        "invoice_description",
        "quantity",
        coalesce_zero("price").alias("price"),
        line_total().alias("total"),
    )


def aggregate_prices_by_code(prices: DataFrame) -> DataFrame:
    """Return one row per code with its row count, maximum price and unit charge (the sum of its prices)."""
    return (
        prices.filter(col("type_code").isNotNull())
        .groupBy("type_code")
        .agg(
            count("*").alias("price_rows"),
            F.max("price").alias("listed_price"),
            F.sum("price").alias("unit_charge"),
        )
    )


def with_price_stats(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the `aggregate_prices_by_code` columns without duplicating lines. They are null for unlisted codes."""
    return skew_safe_join(lines, aggregate_prices_by_code(prices), ["type_code"])


def price_leases(
    brand_leases: DataFrame,
    regional_clients: DataFrame,
    directory: DataFrame,
    prices: DataFrame,
    domestic_regions: Sequence[str] = DOMESTIC_REGIONS,
) -> DataFrame:
    """Return the individual billable leases with their customer, type code and price statistics.

    These are computed once per brand, status and region, so the lease rows go through one join instead of three.
    """
    # A struct join key is null-safe: unlike plain columns, it also matches when both regions are null.
    status_region = struct("lease_status", "region")
    leases = brand_leases.withColumn("kind", status_region)
    lease_groups = (
        brand_leases.select("brand_key", "lease_status", "region")
        .distinct()
        .withColumn("kind", status_region)
    )
    priced_groups = with_price_stats(
        with_lease_codes(
            filter_billable_rows(lease_groups, regional_clients),
            directory,
            domestic=domestic_regions,
        ),
        prices,
    )
    return skew_safe_join(
        leases,
        materialize(priced_groups.drop("lease_status", "region")),
        ["kind", "brand_key"],
        "inner",
    )


def unpriced_codes(
    lines: DataFrame, prices: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the codes that are missing from the price matrix and would therefore never be invoiced."""
    code_usage = lines.groupBy(*per, "customer", "type_code").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.min("period_end").alias("first_period_end"),
        F.max("period_end").alias("last_period_end"),
    )
    return without(code_usage, prices, ["type_code"]).select(code_usage.columns)


def match_codes_to_customers(codes: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per code and candidate `customer`.

    Customer names can contain the separator, so every prefix of the code that ends before a separator is looked up.
    """
    separator_count = size(split("type_code", CODE_SEPARATOR)) - 1
    exploded = codes.filter(separator_count > 0).withColumn(
        "cut", explode(sequence(lit(1), separator_count))
    )
    prefix = array_join(
        F.slice(split("type_code", CODE_SEPARATOR), 1, col("cut")), CODE_SEPARATOR
    )
    return semi_join(
        exploded.withColumn("customer", prefix).drop("cut"), customers, ["customer"]
    )


def to_price_matrix(prices: DataFrame) -> DataFrame:
    """Convert a plain price list to the schema that `apply_price_changes` maintains."""
    return prices.filter(col("type_code").isNotNull()).select(
        *PRICE_COLUMNS,
        lit(None).cast("bigint").alias("change_id"),
        lit("kept").alias("merge_action"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each code by `changed_at`, breaking ties by the highest `change_id`."""
    valid_changes = changes.filter(col("type_code").isNotNull())
    return (
        valid_changes.groupBy("type_code")
        .agg(_latest_change())
        .select("type_code", "change.*")
    )


def apply_price_changes(matrix: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert price changes into the matrix, leaving each changed code with a single row for its latest change.

    Previously applied changes are compared with the new ones, so the merge is idempotent and does not depend on
    how the changes are ordered or batched.
    """
    applied = matrix.filter(col("change_id").isNotNull()).select(changes.columns)
    latest = latest_changes(changes.unionByName(applied))
    price_list_rows = matrix.filter(col("merge_action") != "inserted")
    actions = price_list_rows.select(
        "type_code", lit("updated").alias("merge_action")
    ).distinct()
    updates = latest.join(actions, "type_code", "left").fillna(
        {"merge_action": "inserted"}
    )
    return upsert_groups(matrix, updates, ["type_code"])


def price_at_month_end(
    lines: DataFrame, prices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Price each month's codes using the change in effect at month end, falling back to the price matrix.

    Changes are first deduplicated to the latest per code and month, so the number of months bounds the window size.
    """
    monthly_changes = changes.groupBy(
        "type_code", last_day(col("changed_at").cast("date")).alias("period_end")
    )
    quantities = lines.groupBy("type_code", "period_end").agg(
        F.sum("quantity").alias("quantity")
    )
    as_of_window = Window.partitionBy("type_code").orderBy("period_end")
    effective_prices = (
        quantities.unionByName(
            monthly_changes.agg(_latest_change()), allowMissingColumns=True
        )
        .withColumn("change", last("change", ignorenulls=True).over(as_of_window))
        .filter(col("quantity").isNotNull())
        .join(aggregate_prices_by_code(prices), "type_code", "left")
    )
    has_change = col("change").isNotNull()
    price = when(has_change, col("change.price")).otherwise(col("listed_price"))
    source = (
        when(has_change, "change")
        .when(col("price_rows").isNotNull(), "matrix")
        .otherwise("none")
    )
    return effective_prices.select(
        "period_end",
        "type_code",
        "quantity",
        price.alias("price"),
        source.alias("price_source"),
        "change.change_id",
        line_total("quantity", price).alias("total"),
    )


def _latest_change() -> Column:
    return F.max(
        struct("changed_at", "change_id", "invoice_description", "price")
    ).alias("change")
