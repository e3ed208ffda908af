"""Query wrappers that run each streaming job over all available input in a scratch store and return the result."""

from pyspark.sql import DataFrame, SparkSession

from leasetally.plans.ledger import Ledger
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables
from leasetally.streaming import edits, leases


def stream_running_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease charges per customer and month, computed incrementally from the stream of export rows."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    leases.maintain_running_bills(
        tables.stream("leases"), tables, store
    ).awaitTermination()
    return store.read(leases.RUNNING_BILLS)


def stream_lease_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each contract, from exports that may arrive out of order."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    leases.keep_lease_register(tables.stream("leases"), store).awaitTermination()
    return leases.read_current_contracts(store)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival counts for each month's exports."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    leases.monitor_arrivals(tables.stream("leases"), store).awaitTermination()
    return store.read(leases.DAILY_ARRIVALS)


def stream_extra_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-off charges and credits per customer and month, accrued as they are entered."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    edits.accrue_charges(tables.stream("extra_items"), tables, store).awaitTermination()
    return store.read(edits.ACCRUALS)


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated price history of each type code, handling late and duplicate changes."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    edits.keep_price_history(tables.stream("price_changes"), store).awaitTermination()
    return edits.read_price_intervals(store)


def stream_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per customer and month, updated as corrections arrive."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    edits.open_review(Ledger(tables).priced_lines, store)
    edits.follow_corrections(tables.stream("corrections"), store).awaitTermination()
    return edits.read_live_totals(store)
