"""Project current contracts' statuses with a Markov chain fitted to historical status transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from leasetally.functions.labels import ACTIVE_STATUS
from leasetally.functions.money import coalesce_zero
from leasetally.functions.periods import get_latest_month
from leasetally.insights.lifecycle import contract_months, compute_transition_rates
from leasetally.operators.joins import without
from leasetally.session import materialize

MONTHS_AHEAD = 12


def project_statuses(leases: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Estimate how many of each client's latest contracts will be active, and still listed, in each future month."""
    latest_leases = leases.filter(col("period_end") == get_latest_month(leases))
    status_counts = materialize(
        contract_months(latest_leases)
        .groupBy("source_key", col("lease_status").alias("from_status"))
        .count()
    )
    probs = _compute_status_probabilities(
        _add_absorbing_states(compute_transition_rates(leases), status_counts),
        months_ahead,
    )
    expected_active, expected_listed = (
        coalesce_zero(F.sum(col("count") * col(name))) for name in ("active", "listed")
    )
    # The running minimum only corrects floating-point error, which can make probabilities sum to slightly over 1.
    running_min_listed = F.min(expected_listed).over(
        Window.partitionBy("source_key").orderBy("months_ahead")
    )
    return (
        status_counts.withColumn(
            "months_ahead", explode(sequence(lit(1), lit(months_ahead)))
        )
        .join(probs, ["from_status", "months_ahead"], "left")
        .groupBy("source_key", "months_ahead")
        .agg(
            expected_active.alias("expected_active"),
            running_min_listed.alias("expected_listed"),
        )
    )


def _add_absorbing_states(
    transitions: DataFrame, status_counts: DataFrame
) -> DataFrame:
    """Add a self-transition for every status that has no observed outgoing transition."""
    statuses = (
        status_counts.select("from_status")
        .union(transitions.select("to_status"))
        .dropna()
        .distinct()
    )
    self_transitions = without(statuses, transitions, ["from_status"]).withColumns(
        {
            "to_status": col("from_status"),
            "step_share": lit(1.0),
        }
    )
    return materialize(transitions.drop("step_count").unionByName(self_transitions))


def _compute_status_probabilities(
    transitions: DataFrame, months_ahead: int
) -> DataFrame:
    """Compute the probability that a contract in each status is `active` and `listed` at each monthly horizon.

    Backward recursion derives a status's probabilities from those of its successor statuses one month later.
    It iterates over the status table alone, so clients need to be joined only once.
    """
    initial_probs = materialize(
        transitions.select(
            "from_status",
            lit(0).alias("months_ahead"),
            (col("from_status") == ACTIVE_STATUS).cast("double").alias("active"),
            lit(1.0).alias("listed"),
        ).distinct()
    )
    weighted_sums = [
        F.sum(col("step_share") * col(name)).alias(name)
        for name in ("active", "listed")
    ]
    next_horizon = (col("months_ahead") + 1).alias("months_ahead")
    probs = initial_probs
    for _ in range(months_ahead):
        successor_probs = probs.withColumnRenamed("from_status", "to_status").join(
            transitions, "to_status"
        )
        probs = initial_probs.unionByName(
            successor_probs.groupBy("from_status", next_horizon).agg(*weighted_sums)
        )
    return materialize(probs)
