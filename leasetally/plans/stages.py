"""The stages of a monthly run. Each overwrites its month partitions in the store, so reruns are idempotent."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leasetally.operators import reports
from leasetally.operators.charges import get_rejected_charges
from leasetally.operators.detail import (
    apply_corrections,
    compact_measures,
    expand_measures,
)
from leasetally.operators.intake import (
    WorkbookIngestion,
    filter_accepted_files,
    find_rejected_workbooks,
)
from leasetally.operators.joins import approx_semi_join
from leasetally.operators.pricing import unpriced_codes
from leasetally.operators.routing import split_brands
from leasetally.plans import catalog, upkeep
from leasetally.plans.ledger import Ledger
from leasetally.session import run_concurrently
from leasetally.sources.store import Store, StoredTable
from leasetally.sources.upload import write_upload

log = logging.getLogger(__name__)

ANALYSIS_INPUTS = (
    "leases",
    "split_rules",
    "regional_clients",
    "customer_map",
    "extra_items",
    "prices",
    "prior_detail",
)


def prepare_exports(
    ingestion: WorkbookIngestion,
    split_rules_df: DataFrame,
    store: Store,
    months: Sequence[date],
) -> int:
    """Write mailed lease rows by brand, and equipment separately. Return the number of lease workbooks ingested."""
    dfs_by_table = {
        catalog.MANIFEST: ingestion.manifest,
        catalog.SKIPPED_FILES: ingestion.manifest.filter(col("outcome") != "accepted"),
        catalog.MAILED_LEASES: split_brands(ingestion.lease_rows, split_rules_df),
        catalog.EQUIPMENT: ingestion.equipment_cells,
    }
    overwrite_month_partitions(store, dfs_by_table, months)
    ingested_count = filter_accepted_files(ingestion.manifest).count()
    log.log(
        logging.INFO if ingested_count else logging.WARNING,
        "Took in %d lease workbooks",
        ingested_count,
    )
    return ingested_count


def prepare_inbox(files_df: DataFrame, split_rules_df: DataFrame, store: Store) -> int:
    """Run `prepare_exports` for every month with workbooks in the inbox, and record files that belong to no month."""
    ingestion, _ = run_concurrently(
        store.spark,
        lambda: WorkbookIngestion(files_df),
        lambda: upkeep.record_stray_files(files_df, store),
    )
    return prepare_exports(
        ingestion, split_rules_df, store, catalog.MANIFEST.parts_in(ingestion.manifest)
    )


def analyse_billing(ledger: Ledger, store: Store) -> None:
    """Write the unreviewed detail, along with the unmapped keys, rejected inputs and unpriced codes."""
    ledger.tables.require(*ANALYSIS_INPUTS)
    ledger.keep_row_counts()
    store.replace(catalog.DETAIL, ledger.detail, ledger.months)
    # Only codes with a null description can be missing from the price matrix, so pre-filter both sides of the join.
    null_description_df = store.read(catalog.DETAIL, ledger.months).filter(
        col("invoice_description").isNull()
    )
    lines_df = approx_semi_join(
        ledger.materialized_lines, null_description_df, ["type_code"]
    )
    prices_df = approx_semi_join(ledger.prices, null_description_df, ["type_code"])
    dfs_by_table = {
        catalog.UNMAPPED_KEYS: ledger.unmapped_keys,
        catalog.REJECTED_INPUTS: find_rejected_inputs(
            ledger, store.read(catalog.MANIFEST, ledger.months)
        ),
        catalog.UNPRICED_CODES: unpriced_codes(lines_df, prices_df, per=["period_end"]),
    }
    overwrite_month_partitions(store, dfs_by_table, ledger.months)


def review_detail(
    corrections_df: DataFrame, store: Store, months: Sequence[date]
) -> None:
    """Apply each month's corrections to its stored detail. The result is the next month's comparison baseline."""
    month_corrections_df = corrections_df.filter(col("period_end").isin(list(months)))
    store.replace(
        catalog.REVIEWED_DETAIL,
        apply_corrections(store.require(catalog.DETAIL, months), month_corrections_df),
        months,
    )


def report(store: Store, months: Sequence[date]) -> None:
    """Write the detail, summary and customer reports from the stored reviewed detail, each sorted and with totals."""
    reviewed_df = store.require(catalog.REVIEWED_DETAIL, months)

    def write_summaries() -> None:
        store.replace(
            catalog.SUMMARY,
            reports.SUMMARY_LAYOUT.report(
                reports.summarise_detail(reviewed_df), months
            ),
            months,
        )
        customer_summary_df = reports.summarise_customers(
            reports.drop_totals_rows(store.read(catalog.SUMMARY, months))
        )
        store.replace(
            catalog.CUSTOMER_SUMMARY,
            reports.CUSTOMER_LAYOUT.report(customer_summary_df, months),
            months,
        )

    def write_detail() -> None:
        layout = reports.DETAIL_LAYOUT
        sorted_df = expand_measures(
            layout.sort(compact_measures(layout.with_totals(reviewed_df, months)))
        )
        store.replace(catalog.ROUNDED_DETAIL, reports.round_detail(sorted_df), months)

    run_concurrently(store.spark, write_summaries, write_detail)


def write_invoice_uploads(
    store: Store, months: Sequence[date], memo: str = reports.DEFAULT_MEMO
) -> None:
    """Write each month's invoice upload from its stored summary, and record the invoiced lines."""

    def read_invoiceable_rows(selected_months: Sequence[date]) -> DataFrame:
        return reports.filter_invoiceable_rows(
            reports.drop_totals_rows(store.require(catalog.SUMMARY, selected_months))
        )

    def write_month(month: date) -> None:
        write_upload(
            reports.to_invoice_lines(read_invoiceable_rows([month]), memo), store, month
        )

    record_invoiced = partial(
        store.replace, catalog.INVOICED, read_invoiceable_rows(months), months
    )
    run_concurrently(
        store.spark, record_invoiced, *(partial(write_month, month) for month in months)
    )


def find_rejected_inputs(ledger: Ledger, manifest_df: DataFrame) -> DataFrame:
    """Return the rejected workbooks from the manifest and the rejected charges from the ledger."""
    rejected_workbooks_df = find_rejected_workbooks(
        manifest_df, ledger.tables["split_rules"], ledger.tables["regional_clients"]
    )
    return rejected_workbooks_df.unionByName(
        get_rejected_charges(ledger.monthly("extra_items"))
    )


def overwrite_month_partitions(
    store: Store, dfs_by_table: Mapping[StoredTable, DataFrame], months: Sequence[date]
) -> None:
    """Overwrite the given month partitions of several tables concurrently."""
    run_concurrently(
        store.spark,
        *(
            partial(store.replace, table, df, months)
            for table, df in dfs_by_table.items()
        )
    )
