"""Detect misspelt labels, keys and codes. Billing matches text exactly, so a typo fails a price or customer lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, struct, trim

from leasetally.audits.near_text import find_closest_match
from leasetally.functions.labels import ascii_lower, extract_service, type_code
from leasetally.operators.joins import skew_safe_join, with_group_figures
from leasetally.operators.pricing import match_codes_to_customers
from leasetally.session import materialize


def find_label_variants(leases: DataFrame, charges: DataFrame) -> DataFrame:
    """Find statuses, regions and descriptions that differ from their most frequent spelling in case or padding."""

    def count_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
        counts = df.groupBy("source_key", *columns).count()
        return counts.unpivot(
            ["source_key", "count"], columns, "field_name", "spelling"
        )

    spellings = materialize(
        count_spellings(leases, ["lease_status", "region"])
        .unionByName(count_spellings(charges, ["description"]))
        .dropna(subset="spelling")
        .groupBy("field_name", "spelling")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("source_key").alias("client_count"),
        )
        .withColumn("label", ascii_lower(trim("spelling")))
    )
    most_frequent = min_by("spelling", struct(-col("row_count"), "spelling")).alias(
        "usual_spelling"
    )
    return (
        with_group_figures(spellings, ["field_name", "label"], most_frequent)
        .filter(col("spelling") != col("usual_spelling"))
        .select("field_name", "spelling", "usual_spelling", "row_count", "client_count")
    )


def suggest_keys(unmapped: DataFrame, directory: DataFrame) -> DataFrame:
    """Suggest the closest directory key, and its customer, for each unmapped source key."""
    unmapped_keys = materialize(
        unmapped.select(col("source_key").alias("text")).distinct()
    )
    matches = find_closest_match(
        unmapped_keys, directory.select(col("source_key").alias("text"))
    )
    customers = directory.select(col("source_key").alias("suggestion"), "customer")
    return skew_safe_join(matches, customers, ["suggestion"]).select(
        col("text").alias("source_key"),
        col("suggestion").alias("suggested_key"),
        "customer",
        "distance",
    )


def suggest_codes(unpriced: DataFrame, prices: DataFrame) -> DataFrame:
    """Suggest the same customer's closest price matrix code for each unpriced code.

    A common prefix does not affect edit distance, so only the part after the customer name is compared.
    """
    service = extract_service(col("type_code"), col("customer")).alias("text")
    unpriced_services = materialize(unpriced.select("customer", "type_code", service))
    known_services = match_codes_to_customers(
        prices.select("type_code").distinct(), unpriced_services
    ).select("customer", service)
    return find_closest_match(unpriced_services, known_services, ["customer"]).select(
        "customer",
        "type_code",
        type_code(col("customer"), col("suggestion")).alias("suggested_code"),
        "distance",
    )
