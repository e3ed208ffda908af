"""One-off charges and credits, which are entered manually and must be validated before billing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from leasetally.functions.labels import type_code
from leasetally.functions.money import parse_quantity
from leasetally.operators.joins import skew_safe_join


def drop_blank_charges(charges: DataFrame) -> DataFrame:
    """Drop rows with fewer than two of key, description and quantity. These are spacer rows, not errors."""
    return charges.dropna(thresh=2, subset=["source_key", "description", "quantity"])


def filter_valid_charges(charges: DataFrame) -> DataFrame:
    """Return the charges that pass validation, unchanged."""
    return charges.filter(_rejection_reason().isNull())


def get_rejected_charges(charges: DataFrame) -> DataFrame:
    """Return the charges that need manual correction, each with its first rejection reason."""
    return (
        drop_blank_charges(charges)
        .select(
            lit("extra").alias("origin"),
            col("item_id").cast("string").alias("input_ref"),
            "period_end",
            "source_key",
            _rejection_reason().alias("reason"),
        )
        .dropna(subset="reason")
    )


def name_customers(charges: DataFrame, customer_lookup: DataFrame) -> DataFrame:
    """Add `customer` and `mapped` columns. Unmapped charges use their source key as the customer name."""
    joined = skew_safe_join(
        charges, customer_lookup.select("source_key", "customer"), ["source_key"]
    )
    return joined.withColumns(
        {
            "mapped": col("customer").isNotNull(),
            "customer": coalesce("customer", "source_key"),
        }
    )


def charge_lines(charges: DataFrame, customer_lookup: DataFrame) -> DataFrame:
    """Build one billing line, with its type code, per valid charge."""
    return name_customers(filter_valid_charges(charges), customer_lookup).select(
        "item_id",
        "period_end",
        "customer",
        "mapped",
        col("description").alias("line_type"),
        type_code(col("customer"), col("description")).alias("type_code"),
        parse_quantity("quantity").alias("quantity"),
    )


def _rejection_reason() -> Column:
    return (
        when(col("source_key").isNull(), "no_key")
        .when(col("description").isNull(), "no_description")
        .when(col("quantity").isNull(), "no_quantity")
        .when(parse_quantity("quantity").isNull(), "bad_quantity")
    )
