"""Maintenance jobs between monthly closes: merge late exports and price changes, and refresh derived tables.

Merged rows are stored separately from the copy of the input and applied on top of it at read time (merge-on-read).
A merge therefore writes only its own rows, and a change to the input never reverts it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day, lit

from leasetally.insights.lifecycle import build_status_spells
from leasetally.operators.intake import WorkbookIngestion, replace_exports, with_origin
from leasetally.operators.pricing import (
    apply_price_changes,
    to_price_matrix,
    latest_changes,
)
from leasetally.plans import catalog
from leasetally.plans.ledger import Ledger
from leasetally.plans.terms import DEFAULT_TERMS, Terms
from leasetally.session import run_concurrently
from leasetally.sources.store import Store, StoredTable
from leasetally.sources.tables import Tables


def merge_workbooks(tables: Tables, store: Store) -> None:
    """Sync the stored leases with `leases` and upsert each accepted workbook by client and month."""
    tables.require("leases", "workbooks")
    run_concurrently(
        store.spark,
        lambda: store_exports(tables["leases"], store),
        lambda: store.merge(
            catalog.MAILED_EXPORTS, WorkbookIngestion(tables["workbooks"]).exports
        ),
        lambda: record_stray_files(tables["workbooks"], store),
    )


def store_exports(leases: DataFrame, store: Store) -> None:
    """Write the billing columns of `leases` for new or changed months."""
    store.mirror(catalog.LEASES, with_origin(leases, "stored"))


def record_stray_files(files: DataFrame, store: Store) -> None:
    """Record the paths of inbox files that are outside any month folder and therefore never billed."""
    unassigned_files = files.filter(col("period_end").isNull()).withColumn(
        "reason", lit("no_month_folder")
    )
    store.replace(catalog.STRAY_FILES, unassigned_files, ["no_month_folder"])


def read_stored_leases(store: Store, months: Sequence[date] | None = None) -> DataFrame:
    """Read the stored exports for `months` (default: all), with merged workbooks replacing or adding exports."""
    return replace_exports(
        store.read(catalog.LEASES, months), store.read(catalog.MAILED_EXPORTS, months)
    )


def merge_price_changes(tables: Tables, store: Store) -> None:
    """Sync the stored price matrix with `prices`, merge price changes, and quarantine those with no type code."""
    tables.require("prices", "price_changes")
    changes = tables["price_changes"]
    changes_without_code = (
        changes.filter(col("type_code").isNull())
        .distinct()
        .withColumn("period_end", last_day(col("changed_at").cast("date")))
    )
    run_concurrently(
        store.spark,
        lambda: store.mirror(catalog.PRICE_MATRIX, to_price_matrix(tables["prices"])),
        lambda: store.merge(catalog.LATEST_CHANGES, latest_changes(changes)),
        lambda: store.merge(catalog.CODELESS_CHANGES, changes_without_code),
    )


def stored_prices(store: Store) -> DataFrame:
    """Return the stored price matrix with all merged changes applied."""
    return apply_price_changes(
        store.require(catalog.PRICE_MATRIX), store.read(catalog.LATEST_CHANGES)
    )


def store_priced_lines(
    tables: Tables,
    store: Store,
    months: Sequence[date] | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> None:
    """Price the lines for `months` (default: all) and overwrite only those partitions."""
    _overwrite_table(
        store,
        catalog.PRICED_LINES,
        Ledger(tables, months, terms=terms).priced_lines,
        months,
    )


def store_invoice_backup(
    tables: Tables,
    store: Store,
    months: Sequence[date] | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> None:
    """Write the individual leases that make up the aggregated billing lines for `months` (default: all)."""
    priced_leases = Ledger(tables, months, terms=terms).priced_leases.withColumn(
        "price", col("listed_price")
    )
    _overwrite_table(store, catalog.INVOICE_BACKUP, priced_leases, months)


def store_status_history(tables: Tables, store: Store) -> None:
    """Rebuild every contract's status history from the stored exports."""
    _overwrite_table(
        store, catalog.STATUS_HISTORY, build_status_spells(tables["leases"]), None
    )


def _overwrite_table(
    store: Store, table: StoredTable, df: DataFrame, months: Sequence[date] | None
) -> None:
    """Overwrite the partitions for `months`, or the whole table if `months` is None."""
    store.replace(table, df, store.held_parts(table) if months is None else months)
