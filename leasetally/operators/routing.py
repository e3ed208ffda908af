"""Route a multi-brand client's leases to its brands using a table of split rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from leasetally.functions.labels import build_prefix_set, starts_with_any
from leasetally.operators.joins import (
    skew_safe_join,
    bloom_filtered_join,
    union_by_name,
    with_bloom_match,
)
from leasetally.session import fits_broadcast, materialize


def matches_rule(rule: Column) -> Column:
    """Check whether a lease's name or id starts with one of the rule's prefixes."""
    name_matches = starts_with_any(col("contract_name"), rule["name_prefixes"])
    return name_matches | starts_with_any(col("contract_id"), rule["id_prefixes"])


def qualifies(rule: Column) -> Column:
    """Check whether a rule applies to a lease. A negated rule applies to the leases that it does not match."""
    return matches_rule(rule) != rule["negate"]


def pack_rules(split_rules: DataFrame) -> DataFrame:
    """Pack all columns except `source_key` into the `rule` struct that `matches_rule` expects."""
    prepared = split_rules.withColumns(
        {name: build_prefix_set(name) for name in ("name_prefixes", "id_prefixes")}
    )
    return prepared.select(
        "source_key", struct(*prepared.drop("source_key").columns).alias("rule")
    )


def split_brands(leases: DataFrame, split_rules: DataFrame) -> DataFrame:
    """Add `brand_key`, with one row per lease and applicable rule. Clients without rules use their `source_key`.

    Rules may overlap or leave gaps, so a lease can be billed twice or not at all.
    """
    return _assign_brand_key(
        bloom_filtered_join(leases, pack_rules(split_rules), ["source_key"])
    )


def split_tallied(
    leases: DataFrame, split_rules: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Route leases like `split_brands` in one scan. Each row retains `group_cols` and represents `lease_rows` leases.

    If the rules are too large to broadcast, the contract name and id are set to null for clients without rules, so
    that their leases are pre-aggregated before the join.
    """
    rules = pack_rules(split_rules)
    if fits_broadcast(rules):
        lease_counts = leases.withColumn("lease_rows", lit(1))
    else:
        contract_cols = (
            when(col("may_match"), col(name)).alias(name)
            for name in ("contract_id", "contract_name")
        )
        flagged = with_bloom_match(leases, rules, ["source_key"])
        lease_counts = flagged.groupBy("source_key", *group_cols, *contract_cols).agg(
            count("*").alias("lease_rows")
        )
    return _assign_brand_key(skew_safe_join(lease_counts, rules, ["source_key"]))


def with_brand_keys(leases: DataFrame, split_rules: DataFrame) -> DataFrame:
    """Add `brand_keys`, a sorted array of the brands that `split_brands` assigns, keeping one row per lease."""
    rule_sets = (
        pack_rules(split_rules)
        .groupBy("source_key")
        .agg(collect_list("rule").alias("rules"))
    )
    target_keys = sort_array(F.filter("rules", qualifies)["target_key"])
    return (
        bloom_filtered_join(leases, rule_sets, ["source_key"])
        .withColumn("brand_keys", coalesce(target_keys, array("source_key")))
        .drop("rules")
    )


def count_nested_brands(leases: DataFrame, split_rules: DataFrame) -> DataFrame:
    """Count leases by final brand, following split rules transitively.

    Routing stops at a key that has no rules or was already visited, so cycles terminate. Each iteration advances
    one hop, and only unresolved leases enter the next.
    """
    keys_with_rules = split_rules.select(
        col("source_key").alias("target_key"), lit(True).alias("splits")
    )
    flagged_rules = skew_safe_join(
        split_rules, keys_with_rules.distinct(), ["target_key"]
    )
    routing_rules = materialize(
        pack_rules(flagged_rules).withColumnRenamed("source_key", "brand_key")
    )
    pending = leases.withColumns(
        {
            "brand_key": col("source_key"),
            "visited": array("source_key"),
            "lease_rows": lit(1),
        }
    )
    resolved_dfs = []
    while not resolved_dfs or not pending.isEmpty():
        routed = materialize(_apply_routing_step(pending, routing_rules))
        resolved_dfs.append(routed.filter(col("visited").isNull()))
        pending = routed.filter(col("visited").isNotNull())
    return (
        union_by_name(*resolved_dfs)
        .groupBy("period_end", "source_key", "brand_key")
        .agg(F.sum("lease_rows").alias("lease_rows"), F.max("depth").alias("depth"))
    )


def _assign_brand_key(leases_with_rules: DataFrame) -> DataFrame:
    rule = col("rule")
    qualifying = leases_with_rules.filter(rule.isNull() | qualifies(rule))
    return qualifying.withColumn(
        "brand_key", coalesce(rule["target_key"], "source_key")
    ).drop("rule")


def _apply_routing_step(leases: DataFrame, routing_rules: DataFrame) -> DataFrame:
    """Route leases one hop. Resolved leases get a null name, id and `visited`, so they aggregate before the shuffle."""
    rule = col("rule")
    target = col("rule.target_key")
    has_next_hop = rule["splits"] & ~array_contains("visited", target)
    return (
        bloom_filtered_join(leases, routing_rules, ["brand_key"])
        .filter(rule.isNull() | qualifies(rule))
        .groupBy(
            "period_end",
            "source_key",
            coalesce(target, "brand_key").alias("brand_key"),
            when(has_next_hop, col("contract_id")).alias("contract_id"),
            when(has_next_hop, col("contract_name")).alias("contract_name"),
            when(has_next_hop, sort_array(array_append("visited", target))).alias(
                "visited"
            ),
            when(rule.isNull(), 0).otherwise(size("visited")).alias("depth"),
        )
        .agg(F.sum("lease_rows").alias("lease_rows"))
    )
