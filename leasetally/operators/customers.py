"""Map source keys to billing customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from leasetally.operators.joins import union_by_name, without


def customer_directory(customer_map: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one customer per source key, using its last complete line. `per` adds grouping columns."""
    return (
        customer_map.dropna(subset=["source_key", "customer"])
        .groupBy(*per, "source_key")
        .agg(
            max_by("customer", "line_no").alias("customer"),
            count("*").alias("entries"),
            (F.min("customer") != F.max("customer")).alias("conflicting"),
        )
    )


def unmapped_keys(
    row_counts: DataFrame, valid_charges: DataFrame, customer_lookup: DataFrame
) -> DataFrame:
    """Return the source keys that have lease rows or charges in a month but no customer mapping."""
    lease_keys = row_counts.withColumns(
        {"origin": lit("lease"), "source_key": col("brand_key")}
    )
    charge_keys = valid_charges.withColumns(
        {"origin": lit("extra"), "quantity": lit(1)}
    )
    key_counts = (
        union_by_name(lease_keys, charge_keys)
        .groupBy("period_end", "origin", "source_key")
        .agg(F.sum("quantity").alias("affected_rows"))
    )
    return without(key_counts, customer_lookup, ["source_key"]).select(
        key_counts.columns
    )
