"""Dry runs: run stages against a scratch store to inspect their output without modifying a real store."""

from pyspark.sql import DataFrame

from leasetally.operators import reports
from leasetally.plans import catalog, stages
from leasetally.plans.ledger import Ledger
from leasetally.sources.store import Store, StoredTable


def round_trip_table(table: StoredTable, df: DataFrame) -> DataFrame:
    """Write `df` to a table in a scratch store and read it back."""
    store = Store.scratch(df.sparkSession)
    store.replace(table, df)
    return store.read(table)


def run_report_stage(ledger: Ledger) -> Store:
    """Run the report stage on the ledger's reviewed detail and return the scratch store holding the output."""
    store = Store.scratch(ledger.tables.spark)
    store.replace(catalog.REVIEWED_DETAIL, ledger.reviewed, ledger.months)
    stages.report(store, ledger.months)
    return store


def run_upload_stage(ledger: Ledger) -> Store:
    """Run the upload stage on the ledger's summary and return the scratch store holding the output."""
    store = Store.scratch(ledger.tables.spark)
    store.replace(
        catalog.SUMMARY,
        reports.SUMMARY_LAYOUT.with_totals(ledger.summary, ledger.months),
        ledger.months,
    )
    stages.write_invoice_uploads(store, ledger.months)
    return store
