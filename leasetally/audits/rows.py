"""Row-level checks for leases and charges that would be billed twice or not at all."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_dt_interval,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from leasetally.functions.money import sum_where
from leasetally.operators.charges import filter_valid_charges
from leasetally.operators.counting import (
    is_missing_region,
    with_billing_region,
    with_lease_codes,
)
from leasetally.operators.intake import EXPORT_KEY
from leasetally.operators.joins import bloom_filtered_join
from leasetally.operators.ordering import with_adjacent_row
from leasetally.operators.pricing import with_price_stats
from leasetally.operators.routing import with_brand_keys
from leasetally.session import materialize, small_tasks

DOUBLE_ENTRY_WINDOW = timedelta(days=1)


def find_split_leakage(leases: DataFrame, split_rules: DataFrame) -> DataFrame:
    """Find leases that the split rules route to multiple brands or to none."""
    brand_count = size("brand_keys")
    problem = when(brand_count == 0, "no_brand").otherwise("several_brands")
    return (
        with_brand_keys(leases, split_rules)
        .filter(brand_count != 1)
        .select(
            *EXPORT_KEY,
            "contract_id",
            "contract_name",
            "lease_status",
            problem.alias("problem"),
            "brand_keys",
        )
    )


def reconcile_leases(
    leases: DataFrame,
    split_rules: DataFrame,
    regional_clients: DataFrame,
    directory: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Reconcile row counts per export: dropped or duplicated by the brand split, then priced or excluded, by reason."""
    exploded_brands = posexplode_outer("brand_keys").alias("copy_no", "brand_key")
    lease_counts = (
        with_brand_keys(leases, split_rules)
        .select(*EXPORT_KEY, "lease_status", "region", exploded_brands)
        .withColumn("is_copy", coalesce(col("copy_no") > 0, lit(False)))
        .groupBy(*EXPORT_KEY, "brand_key", "lease_status", "region", "is_copy")
        .count()
        # Fill null brand keys to avoid skew: all clients' dropped rows would land in one task of the lookup joins.
        .withColumns(
            {
                "is_dropped": col("brand_key").isNull(),
                "brand_key": coalesce("brand_key", "source_key"),
            }
        )
    )
    counts_with_codes = with_lease_codes(
        with_billing_region(lease_counts, regional_clients), directory, how="left"
    )
    outcome = (
        when(col("is_dropped"), "dropped")
        .when(col("customer").isNull(), "unmapped")
        .when(col("lease_status").isNull(), "no_status")
        .when(is_missing_region(), "no_region")
        .when(col("price_rows").isNull(), "unpriced")
        .otherwise("priced")
    )
    count_conditions = {
        "exported": ~col("is_copy"),
        "dropped": col("fate") == "dropped",
        "copied": col("is_copy"),
        **{
            name: col("fate") == name
            for name in ("unmapped", "no_status", "no_region", "unpriced", "priced")
        },
    }
    return (
        with_price_stats(counts_with_codes, prices)
        .withColumn("fate", outcome)
        .groupBy(*EXPORT_KEY)
        .agg(
            *(
                sum_where(condition, "count").alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def find_duplicate_contracts(leases: DataFrame) -> DataFrame:
    """Find contracts duplicated within an export. Candidates are found by counting, and only those are compared.

    The full-table count holds only hashes. A hash collision can add a candidate but never a false result.
    """
    contract_key = [*EXPORT_KEY, "contract_id"]
    hashed = leases.filter(col("contract_id").isNotNull()).withColumn(
        "contract_hash", xxhash64(*contract_key)
    )
    with small_tasks(hashed):
        duplicate_hashes = materialize(
            hashed.groupBy("contract_hash")
            .count()
            .filter(col("count") > 1)
            .drop("count")
        )
        return materialize(
            bloom_filtered_join(hashed, duplicate_hashes, ["contract_hash"], "inner")
            .groupBy(*contract_key, "contract_name", "lease_status", "region")
            .count()
            .groupBy(*contract_key)
            .agg(
                F.sum("count").alias("copies"),
                count_distinct("lease_status").alias("statuses"),
                (count("*") == 1).alias("identical"),
            )
            .filter(col("copies") > 1)
        )


def find_duplicate_charges(
    charges: DataFrame, max_gap: timedelta = DOUBLE_ENTRY_WINDOW
) -> DataFrame:
    """Find valid charges that were entered within `max_gap` of an earlier identical charge."""
    dedup_key = ["period_end", "source_key", "description", "quantity"]
    gap = col("entered_at") - col("neighbour.entered_at")
    return (
        with_adjacent_row(
            filter_valid_charges(charges), dedup_key, ["entered_at", "item_id"]
        )
        .filter(gap <= make_dt_interval(secs=lit(max_gap.total_seconds())))
        .select(
            "item_id",
            col("neighbour.item_id").alias("earlier_item_id"),
            gap.cast("interval second").cast("bigint").alias("gap_seconds"),
            *dedup_key,
        )
    )
