"""Month-over-month contract additions, removals and status changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    get,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from leasetally.functions.money import sum_where
from leasetally.functions.periods import get_latest_month, month_index, shift_months
from leasetally.operators.intake import EXPORT_KEY
from leasetally.operators.joins import (
    build_frequent_key_predicates,
    skew_safe_join,
    with_group_figures,
)
from leasetally.session import materialize, estimate_partition_count

CONTRACT_KEY = ("source_key", "contract_id")
MAX_DAYS_IN_MONTH = 31
# Use several contract buckets per task to balance partition sizes.
BUCKETS_PER_TASK = 4


def filter_trackable_leases(leases_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null contract ID and status, which are required to track a lease over time."""
    return leases_df.filter(
        col("contract_id").isNotNull() & col("lease_status").isNotNull()
    )


def contract_months(
    leases_df: DataFrame, *passthrough_cols: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per contract and month, with `status_before` and `status_after` from adjacent calendar months.

    If a month has several statuses, the row with the minimum status is kept and supplies `passthrough_cols`.
    Each contract's distinct entries are collected into a small array, which takes a single shuffle with map-side
    deduplication. No shuffle is needed if the input is already partitioned by client and the `per` columns,
    which must be constant within a contract.
    """

    def is_first_in_month(entry: Column, index: Column) -> Column:
        return ~entry["period_end"].eqNullSafe(get("entries", index - 1)["period_end"])

    def get_adjacent_status(offset: int) -> Column:
        entry = get("entries", col("place") + offset)
        is_adjacent = (
            F.abs(datediff(entry["period_end"], "entry.period_end"))
            <= MAX_DAYS_IN_MONTH
        )
        return when(is_adjacent, entry["lease_status"])

    return (
        filter_trackable_leases(leases_df)
        .groupBy(*CONTRACT_KEY, *per)
        .agg(
            sort_array(
                collect_set(struct("period_end", "lease_status", *passthrough_cols))
            ).alias("entries")
        )
        .withColumn("entries", F.filter("entries", is_first_in_month))
        .select("*", posexplode("entries").alias("place", "entry"))
        .withColumns(
            {
                "status_before": get_adjacent_status(-1),
                "status_after": get_adjacent_status(1),
            }
        )
        .select(*CONTRACT_KEY, *per, "entry.*", "status_before", "status_after")
    )


def filter_consecutive_exports(df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Keep rows whose client also has an export for the previous month, so gaps are not counted as movements.

    `exports_df` must contain at least one row for each export with trackable leases (see `filter_trackable_leases`).
    """
    previous_period_end = lag("period_end").over(
        Window.partitionBy("source_key").orderBy("period_end")
    )
    consecutive_exports_df = (
        exports_df.select(*EXPORT_KEY)
        .distinct()
        .withColumn(
            "follows", shift_months(previous_period_end, 1) == col("period_end")
        )
        .filter("follows")
    )
    return skew_safe_join(df, consecutive_exports_df, EXPORT_KEY, "left_semi")


def _build_contract_transitions(
    leases_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return each contract's `old_status` and `new_status` by month, without filtering to consecutive exports.

    A status is null when the contract is absent from that month. Each contract month emits its incoming
    transition, plus an outgoing transition if the contract is absent the next month.
    """
    removal_month = when(col("status_after").isNull(), shift_months("period_end", 1))
    incoming = ("period_end", "status_before", "lease_status")
    outgoing = (removal_month, "lease_status", "status_after")
    transitions = stack(lit(2), *incoming, *outgoing).alias(
        "period_end", "old_status", "new_status"
    )
    return (
        contract_months(leases_df, per=per)
        .select(*CONTRACT_KEY, *per, transitions)
        .dropna(subset="period_end")
    )


def _repartition_by_client(leases_df: DataFrame) -> DataFrame:
    """Repartition trackable leases by client and salt bucket (`lot`). Only skewed clients span multiple buckets.

    An export's rows stay colocated, so they compress well and their transitions can be counted in the same task.
    """
    df = filter_trackable_leases(leases_df).select(
        *EXPORT_KEY, "lease_status", "contract_id"
    )
    num_partitions = estimate_partition_count(df)
    num_buckets = num_partitions * BUCKETS_PER_TASK
    is_skewed_client, is_skewed_contract = build_frequent_key_predicates(
        df, [["source_key"], CONTRACT_KEY], num_buckets
    )
    # A contract cannot be split across buckets, so deduplicate skewed contracts first.
    df = df.filter(~is_skewed_contract).unionByName(
        df.filter(is_skewed_contract).distinct()
    )
    bucket = pmod(
        xxhash64("contract_id"), when(is_skewed_client, num_buckets).otherwise(1)
    )
    return df.withColumn("lot", bucket).repartition(num_partitions, "source_key", "lot")


def count_transitions(leases_df: DataFrame) -> DataFrame:
    """Count `contracts` by `old_status` and `new_status` for each export with a previous month to compare against.

    Skewed clients have one partial count per salt bucket, which must be summed downstream.
    """
    transitions_df = _build_contract_transitions(
        _repartition_by_client(leases_df), per=["lot"]
    )
    bucket_counts_df = transitions_df.groupBy(
        *EXPORT_KEY, "old_status", "new_status", "lot"
    ).agg(count("*").alias("contracts"))
    counts_df = materialize(bucket_counts_df.drop("lot"))
    return filter_consecutive_exports(
        counts_df, counts_df.filter(col("new_status").isNotNull())
    )


def find_contract_movements(leases_df: DataFrame) -> DataFrame:
    """Return the contracts that were added, were removed or changed status."""
    movements_df = (
        _build_contract_transitions(leases_df)
        .withColumn("movement", _classify_movement())
        .dropna(subset="movement")
    )
    consecutive_df = filter_consecutive_exports(
        movements_df, filter_trackable_leases(leases_df)
    )
    return consecutive_df.select(
        *EXPORT_KEY, "contract_id", "movement", "old_status", "new_status"
    )


def build_roll_forward(leases_df: DataFrame) -> DataFrame:
    """Roll each client's contract count per status forward from the previous month to the current month."""
    is_old_status = col("side") == "old_status"
    movement = col("movement")
    metric_conditions = {
        "opening": is_old_status,
        "added": movement == "added",
        "moved_in": ~is_old_status & (movement == "changed"),
        "moved_out": is_old_status & (movement == "changed"),
        "removed": movement == "removed",
        "closing": ~is_old_status,
    }
    return (
        count_transitions(leases_df)
        .withColumn("movement", _classify_movement())
        .unpivot(
            [*EXPORT_KEY, "movement", "contracts"],
            ["old_status", "new_status"],
            "side",
            "lease_status",
        )
        .dropna(subset="lease_status")
        .groupBy(*EXPORT_KEY, "lease_status")
        .agg(
            *(
                sum_where(condition, "contracts").alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )


def compute_transition_rates(leases_df: DataFrame) -> DataFrame:
    """Compute month-over-month status transition counts and rates. A null `to_status` marks a removed contract."""
    counts_df = materialize(
        count_transitions(leases_df)
        .filter(col("old_status").isNotNull())
        .groupBy(
            col("old_status").alias("from_status"), col("new_status").alias("to_status")
        )
        .agg(F.sum("contracts").alias("step_count"))
    )
    return with_group_figures(
        counts_df, ["from_status"], F.sum("step_count").alias("all_steps")
    ).select(
        *counts_df.columns, (col("step_count") / col("all_steps")).alias("step_share")
    )


def build_status_spells(leases_df: DataFrame) -> DataFrame:
    """Return each contract's runs of consecutive months with the same status. Only boundary rows are windowed."""
    is_start, is_end = (
        ~col(col_name).eqNullSafe(col("lease_status"))
        for col_name in ("status_before", "status_after")
    )
    next_period_end = lead("period_end").over(
        Window.partitionBy(*CONTRACT_KEY).orderBy("period_end")
    )
    return (
        contract_months(leases_df)
        .filter(is_start | is_end)
        .withColumn(
            "last_period_end",
            when(is_end, col("period_end")).otherwise(next_period_end),
        )
        .filter(is_start)
        .select(
            *CONTRACT_KEY,
            col("period_end").alias("first_period_end"),
            "last_period_end",
            "lease_status",
            (month_index("last_period_end") - month_index("period_end") + 1).alias(
                "month_count"
            ),
            (col("last_period_end") == get_latest_month(leases_df)).alias("is_current"),
        )
    )


def _classify_movement() -> Column:
    old_status = col("old_status")
    new_status = col("new_status")
    return (
        when(old_status.isNull(), "added")
        .when(new_status.isNull(), "removed")
        .when(old_status != new_status, "changed")
    )
