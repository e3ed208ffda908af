"""Reports on the size and composition of the administered portfolios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from leasetally.functions.labels import classify_territory
from leasetally.functions.money import AMOUNT_TYPE, coalesce_zero, sum_amount
from leasetally.insights.lifecycle import CONTRACT_KEY, filter_trackable_leases
from leasetally.operators.intake import EXPORT_KEY

# Indexed by Spark's grouping_id for (lease_status, territory).
BREAKDOWNS = ["both", "status", "territory", "all"]
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8 percent.
SKETCH_PRECISION = 14
SAMPLES_PER_EXPORT = 10
QUARTER_FORMAT = "yyyy-'Q'Q"


def build_portfolio_rollup(leases_df: DataFrame) -> DataFrame:
    """Count leases and clients per month by status and territory, including all subtotals.

    Rows are pre-aggregated per client, so only those counts are expanded across the four grouping sets.
    """
    month = "period_end"
    status = "lease_status"
    territory = "territory"
    return (
        leases_df.filter(col(status).isNotNull())
        .groupBy(
            *EXPORT_KEY,
            status,
            coalesce(classify_territory(col("region")), lit("Unknown")).alias(territory)
        )
        .count()
        .groupingSets(
            [[month, status, territory], [month, status], [month, territory], [month]],
            month,
            status,
            territory,
        )
        .agg(
            lit(BREAKDOWNS)[grouping_id()].alias("breakdown"),
            F.sum("count").alias("lease_rows"),
            count_distinct("source_key").alias("client_count"),
        )
        .select(month, "breakdown", status, territory, "lease_rows", "client_count")
    )


def estimate_distinct_contracts(
    leases_df: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate the distinct contract count per status by month, by quarter and overall.

    Each row is added to one monthly HyperLogLog sketch; longer time spans are unions of the monthly sketches.
    """
    time_spans = array(
        date_format("period_end", "yyyy-MM"),
        date_format("period_end", QUARTER_FORMAT),
        lit("all"),
    )
    return (
        filter_trackable_leases(leases_df)
        .groupBy("period_end", "lease_status")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*CONTRACT_KEY), precision).alias("sketch"),
        )
        .withColumn("time_span", explode(time_spans))
        .groupBy("time_span", "lease_status")
        .agg(
            F.sum("rows").alias("lease_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("contract_estimate"),
        )
    )


def build_expiry_schedule(priced_leases_df: DataFrame) -> DataFrame:
    """Aggregate one month's billed leases and their monthly fees by customer and expiry period.

    `span` is a quarter, 'expired' or 'open-ended'. `fees_remaining` is the sum of monthly fees in all later spans.
    """
    expiry_date = col("expiry_date")
    span = when(expiry_date <= col("period_end"), "expired").otherwise(
        date_format(expiry_date, QUARTER_FORMAT)
    )
    later_spans_window = (
        Window.partitionBy("customer")
        .orderBy(F.min(expiry_date).asc_nulls_last())
        .rowsBetween(1, Window.unboundedFollowing)
    )
    return priced_leases_df.groupBy(
        "customer", coalesce(span, lit("open-ended")).alias("span")
    ).agg(
        count("*").alias("lease_rows"),
        sum_amount("unit_charge").alias("monthly_fees"),
        coalesce_zero(F.sum(sum_amount("unit_charge")).over(later_spans_window))
        .cast(AMOUNT_TYPE)
        .alias("fees_remaining"),
    )


def draw_audit_sample(
    leases_df: DataFrame, sample_size: int = SAMPLES_PER_EXPORT, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of contracts from each export, with a sampling weight for each contract.

    Taking the lowest hashes makes the sample deterministic, and Spark applies the `sample_size` limit before
    the shuffle.
    """
    population_df = (
        filter_trackable_leases(leases_df).select(*EXPORT_KEY, "contract_id").distinct()
    )
    sample_window = Window.partitionBy(*EXPORT_KEY).orderBy(
        xxhash64(lit(seed), *EXPORT_KEY, "contract_id"), "contract_id"
    )
    population_sizes_df = population_df.groupBy(*EXPORT_KEY).agg(
        count("*").alias("population")
    )
    weight = col("population") / least("population", lit(sample_size))
    return (
        population_df.withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= sample_size)
        .join(population_sizes_df, list(EXPORT_KEY))
        .select(
            *EXPORT_KEY, "draw_no", "contract_id", "population", weight.alias("weight")
        )
    )
