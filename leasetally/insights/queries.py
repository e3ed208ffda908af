"""Query entry points that run the business reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from leasetally.insights import families, lifecycle, portfolio, revenue
from leasetally.plans import catalog, upkeep
from leasetally.plans.ledger import Ledger
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables


def lease_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that were added, were removed or changed status since the previous month."""
    return lifecycle.find_contract_movements(Tables(spark, data_dir)["leases"])


def lease_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each client's contract count per status forward from one month to the next."""
    return lifecycle.build_roll_forward(Tables(spark, data_dir)["leases"])


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contract status transition rates across all clients and months."""
    return lifecycle.compute_transition_rates(Tables(spark, data_dir)["leases"])


def lease_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the status history of every contract."""
    store = Store.scratch(spark)
    upkeep.store_status_history(Tables(spark, data_dir), store)
    return store.read(catalog.STATUS_HISTORY)


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leases and clients per month by status and territory."""
    return portfolio.build_portfolio_rollup(Tables(spark, data_dir)["leases"])


def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct contract count per status and time span."""
    return portfolio.estimate_distinct_contracts(Tables(spark, data_dir)["leases"])


def lease_expiry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly run-off of each customer's current monthly fees as its leases expire."""
    tables = Tables(spark, data_dir)
    return portfolio.build_expiry_schedule(
        Ledger(tables, catalog.LEASES.parts_in(tables["leases"])[-1:]).priced_leases
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of each export's contracts to audit against the signed leases."""
    return portfolio.draw_audit_sample(Tables(spark, data_dir)["leases"])


def customer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source keys into customer families for account consolidation."""
    tables = Tables(spark, data_dir)
    return families.build_customer_families(
        tables["leases"], tables["split_rules"], tables["customer_map"]
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in each customer's billings by driver."""
    return revenue.build_revenue_bridge(Tables(spark, data_dir)["prior_detail"])


def customer_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly billings with year-to-date, trailing-year and prior-year metrics."""
    return revenue.compute_revenue_trend(Tables(spark, data_dir)["prior_detail"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by cohort, defined by the first billed month."""
    return revenue.compute_cohort_retention(Tables(spark, data_dir)["prior_detail"])


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by annual billings, with their cumulative share."""
    return revenue.compute_revenue_concentration(
        Tables(spark, data_dir)["prior_detail"]
    )


def billed_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and size of each billed price change per type code."""
    return revenue.build_billed_price_history(Tables(spark, data_dir)["prior_detail"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billed price quantiles per service and month, as a benchmark for quotes."""
    return revenue.estimate_price_quantiles(Tables(spark, data_dir)["prior_detail"])
