"""Group source keys into account families, linked by a shared or former customer name or a brand split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, lit

from leasetally.operators.components import find_connected_components
from leasetally.operators.joins import with_group_figures
from leasetally.session import materialize


def build_customer_families(
    leases_df: DataFrame, split_rules_df: DataFrame, customer_map_df: DataFrame
) -> DataFrame:
    """Map each source key to the minimum key in its family, with the family's key count and lease row count."""
    names_df = customer_map_df.select("source_key", "customer").dropna()
    name_edges_df = with_group_figures(
        names_df, ["customer"], F.min("source_key").alias("target_key")
    )
    rule_edges_df = split_rules_df.select("source_key", "target_key")
    components_df = find_connected_components(
        rule_edges_df.unionByName(name_edges_df.drop("customer"))
    )

    configured_keys_df = customer_map_df.select("source_key").union(
        rule_edges_df.select(explode(array(*rule_edges_df.columns)))
    )
    keys_df = materialize(
        leases_df.select("source_key", lit(1).alias("lease_rows"))
        .unionByName(configured_keys_df.dropna().withColumn("lease_rows", lit(0)))
        .groupBy("source_key")
        .agg(F.sum("lease_rows").alias("lease_rows"))
        .join(components_df.toDF("source_key", "family_key"), "source_key", "left")
        .withColumn("family_key", coalesce("family_key", "source_key"))
    )
    aggregations = count("*").alias("key_count"), F.sum("lease_rows").alias(
        "family_lease_rows"
    )
    return with_group_figures(keys_df, ["family_key"], *aggregations).select(
        "source_key", "family_key", "key_count", "family_lease_rows"
    )
