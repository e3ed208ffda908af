"""Aggregate lease rows into billing lines with type codes.

Leases are counted before any lookup, so only a few rows per client and month are shuffled. The counts are not
skewed by brand, so the lookups are plain joins that share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leasetally.functions.labels import (
    DOMESTIC_REGIONS,
    lease_line_type,
    lease_type_code,
)
from leasetally.operators.intake import EXPORT_KEY, replace_exports
from leasetally.operators.joins import build_hot_key_predicate, union_by_name
from leasetally.operators.routing import split_tallied

COUNT_KEY = ("period_end", "brand_key", "lease_status", "region")
LINE_COLUMNS = (
    "period_end",
    "origin",
    "customer",
    "line_type",
    "type_code",
    "quantity",
)


def with_billing_region(df: DataFrame, regional_clients: DataFrame) -> DataFrame:
    """Add a `regional` flag and set `region` to null for brands that are not billed by region."""
    regional_brands = regional_clients.select(
        col("source_key").alias("brand_key"), lit(True).alias("regional")
    )
    return df.join(regional_brands, "brand_key", "left").withColumns(
        {
            "region": when(col("regional"), col("region")),
            "regional": col("regional").isNotNull(),
        }
    )


def is_missing_region() -> Column:
    """Return a predicate for rows from `with_billing_region` that require a region but have none."""
    return col("regional") & col("region").isNull()


def filter_billable_rows(df: DataFrame, regional_clients: DataFrame) -> DataFrame:
    """Keep rows that have a status and, for regional brands, a region."""
    return with_billing_region(df, regional_clients).filter(
        col("lease_status").isNotNull() & ~is_missing_region()
    )


def count_leases_by_brand(leases: DataFrame, split_rules: DataFrame) -> DataFrame:
    """Count each brand's lease rows by month, status and region. Contracts are not deduplicated."""
    partial_counts = split_tallied(
        leases, split_rules, ["period_end", "lease_status", "region"]
    )
    return partial_counts.groupBy(*COUNT_KEY).agg(F.sum("lease_rows").alias("quantity"))


def count_leases_by_export(leases: DataFrame, split_rules: DataFrame) -> DataFrame:
    """Count like `count_leases_by_brand` but per export, so one can be replaced without recounting the others."""
    partial_counts = split_tallied(
        leases, split_rules, ["period_end", "lease_status", "region"]
    )
    return partial_counts.groupBy("source_key", *COUNT_KEY).agg(
        F.sum("lease_rows").alias("quantity")
    )


def update_lease_counts(
    export_counts: DataFrame, exports: DataFrame, split_rules: DataFrame
) -> DataFrame:
    """Incrementally update the stored `count_leases_by_export` counts with replacements from `WorkbookIngestion.exports`.

    A brand fed by several clients may keep one row per client, which downstream steps sum in one task per brand.
    To avoid skew there, hot brands (those targeted by a large share of the split rules) are pre-aggregated here.
    """
    is_marker = col("origin").isNull()
    stored_counts = export_counts.withColumn("origin", lit("stored"))
    new_counts = count_leases_by_brand(
        exports.filter(~is_marker), split_rules
    ).withColumn("origin", lit("workbook"))
    counts = replace_exports(
        stored_counts,
        union_by_name(new_counts, exports.filter(is_marker).select(*EXPORT_KEY)),
    )
    is_hot_key = build_hot_key_predicate(
        [split_rules.withColumnRenamed("target_key", "brand_key")], ["brand_key"]
    )
    hot_key_counts = (
        counts.filter(is_hot_key)
        .groupBy(*COUNT_KEY)
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        counts.filter(~is_hot_key)
        .select(hot_key_counts.columns)
        .unionByName(hot_key_counts)
    )


def aggregate_billable_counts(
    row_counts: DataFrame, regional_clients: DataFrame
) -> DataFrame:
    """Sum billable counts by status, and also by region for regional brands."""
    partitioned = row_counts.repartition("brand_key")
    return (
        filter_billable_rows(partitioned, regional_clients)
        .groupBy(*COUNT_KEY)
        .agg(F.sum("quantity").alias("quantity"))
    )


def with_lease_codes(
    df: DataFrame,
    customer_lookup: DataFrame,
    how: str = "inner",
    domestic: Sequence[str] = DOMESTIC_REGIONS,
) -> DataFrame:
    """Add customer, line type and type code. Brands without a customer are dropped unless `how` is 'left'."""
    customers = customer_lookup.select(col("source_key").alias("brand_key"), "customer")
    status = col("lease_status")
    region = col("region")
    return df.join(customers, "brand_key", how).withColumns(
        {
            "line_type": lease_line_type(status, region, domestic),
            "type_code": lease_type_code(col("customer"), status, region, domestic),
        }
    )


def lease_lines(
    counts: DataFrame,
    customer_lookup: DataFrame,
    domestic: Sequence[str] = DOMESTIC_REGIONS,
) -> DataFrame:
    """Build one billing line per count. Counts that map to the same code remain separate lines."""
    coded_counts = with_lease_codes(counts, customer_lookup, domestic=domestic)
    return coded_counts.select(
        *COUNT_KEY, "customer", "line_type", "type_code", "quantity"
    )


def billing_lines(lease_lines_df: DataFrame, charge_lines_df: DataFrame) -> DataFrame:
    """Union lease lines and charge lines, tagging each with its `origin`."""
    leases = lease_lines_df.withColumn("origin", lit("lease")).select(*LINE_COLUMNS)
    return leases.unionByName(
        charge_lines_df.withColumn("origin", lit("extra")).select(*LINE_COLUMNS)
    )
