"""The monthly billing run, exposed as queries over a data directory.

Queries that persist their results write to a temporary store and return the data read back from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasetally.functions.periods import billing_month
from leasetally.operators import intake, pricing, reports, routing
from leasetally.operators.charges import get_rejected_charges
from leasetally.operators.intake import WorkbookIngestion
from leasetally.plans import catalog, close, office, stages, upkeep
from leasetally.plans.ledger import DEFAULT_AS_OF, Ledger
from leasetally.plans.trial import run_report_stage, round_trip_table, run_upload_stage
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables
from leasetally.sources.upload import read_upload

DEFAULT_RERUN_MONTH = date(2024, 4, 30)


def workbook_lease_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract rows from all accepted lease workbooks."""
    return WorkbookIngestion(Tables(spark, data_dir)["workbooks"]).lease_rows


def equipment_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell of the accepted equipment exports, stored separately from the leases."""
    return round_trip_table(
        catalog.EQUIPMENT,
        WorkbookIngestion(Tables(spark, data_dir)["workbooks"]).equipment_cells,
    )


def intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lease workbooks ingested per month and the outcomes of the other files."""
    files_df = Tables(spark, data_dir)["workbooks"]
    return intake.summarise_ingestion(files_df, intake.read_manifest(files_df))


def office_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained office files that are corrupt or have invalid headers and must be re-sent."""
    return office.find_rejected_files(Tables(spark, data_dir))


def brand_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored lease and brand, routed by the client's split rules."""
    return Ledger.open(spark, data_dir).brand_leases.select(
        *intake.EXPORT_KEY, "brand_key", *intake.LEASE_HEADERS
    )


def nested_brand_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease counts per final brand, after resolving nested split rules."""
    tables = Tables(spark, data_dir)
    return routing.count_nested_brands(tables["leases"], tables["split_rules"])


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer billed for each source key, flagging keys with conflicting mappings."""
    return Ledger.open(spark, data_dir).directory


def lease_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's lease counts as billing lines with type codes."""
    return Ledger.open(spark, data_dir).lease_lines


def extra_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid one-off charges as billing lines with type codes, and quarantine invalid ones with a reason."""
    ledger = Ledger.open(spark, data_dir)
    Store.scratch(spark).replace(
        catalog.REJECTED_INPUTS, get_rejected_charges(ledger.monthly("extra_items"))
    )
    return ledger.charge_lines


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced lease counts and one-off charges for all unbilled months."""
    return Ledger.open(spark, data_dir).priced_lines


def unmapped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source keys that have leases or charges but no customer mapping."""
    return Ledger.open(spark, data_dir).unmapped_keys


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: workbooks and charges that cannot be billed, with the rejection reason."""
    ledger = Ledger.open(spark, data_dir)
    manifest_df = intake.read_manifest(ledger.monthly("workbooks"))
    return round_trip_table(
        catalog.REJECTED_INPUTS, stages.find_rejected_inputs(ledger, manifest_df)
    )


def unpriced_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type codes that are missing from the price matrix."""
    ledger = Ledger.open(spark, data_dir)
    return pricing.unpriced_codes(ledger.lines, ledger.prices)


def invoice_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual leases behind each lease count line, so customers can reconcile their invoices."""
    store = Store.scratch(spark)
    upkeep.store_invoice_backup(Tables(spark, data_dir), store)
    return store.read(catalog.INVOICE_BACKUP)


def rebill_at_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unbilled month's lines at the prices effective as of that month's end."""
    ledger = Ledger.open(spark, data_dir)
    return pricing.price_at_month_end(
        ledger.lines, ledger.prices, ledger.tables["price_changes"]
    )


def initial_analysis(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's unreviewed detail compared with last month, in report order with the totals row last."""
    ledger = Ledger.open(spark, data_dir, as_of)
    store = Store.scratch(spark)
    stages.analyse_billing(ledger, store)
    return reports.DETAIL_LAYOUT.report(store.read(catalog.DETAIL), ledger.months).drop(
        "period_end"
    )


def reviewed_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's detail with corrections applied."""
    ledger = Ledger.open(spark, data_dir, as_of)
    store = Store.scratch(spark)
    store.replace(catalog.DETAIL, ledger.detail, ledger.months)
    stages.review_detail(ledger.tables["corrections"], store, ledger.months)
    return store.read(catalog.REVIEWED_DETAIL).drop("period_end")


def final_analysis(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's summary by customer and invoice description, with a totals row."""
    store = run_report_stage(Ledger.open(spark, data_dir, as_of))
    return reports.SUMMARY_LAYOUT.sort(store.read(catalog.SUMMARY)).drop("period_end")


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's amount due per customer compared with last month, with a grand total."""
    ledger = Ledger.open(spark, data_dir, as_of)
    customer_summary_df = reports.summarise_customers(ledger.summary)
    return reports.CUSTOMER_LAYOUT.report(customer_summary_df, ledger.months).drop(
        "period_end"
    )


def weighted_invoice_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's summary at quantity-weighted prices, excluding lines that are not billed."""
    return reports.summarise_weighted(
        Ledger.open(spark, data_dir, as_of).reviewed
    ).drop("period_end")


def invoice_upload(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's invoice lines, read back from the upload CSV."""
    return read_upload(
        run_upload_stage(Ledger.open(spark, data_dir, as_of)), billing_month(as_of)
    )


def month_end_close(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the invoice lines from a full close, in which mailed workbooks replace or add to the stored exports."""
    store = Store.scratch(spark)
    close.close_month(Tables(spark, data_dir), store, as_of)
    return read_upload(store, billing_month(as_of))


def close_warnings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the unmapped clients, rejected workbooks and charges, and unpriced codes from the month's close."""
    store = Store.scratch(spark)
    close.close_month(Tables(spark, data_dir), store, as_of)
    return close.read_warnings(store, [billing_month(as_of)])


def billing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all unbilled months in order and return the amount due per customer and month."""
    store = Store.scratch(spark)
    close.backfill(Tables(spark, data_dir), store)
    return reports.drop_totals_rows(store.read(catalog.CUSTOMER_SUMMARY))


def late_export_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges and credits that correct the invoices when mailed exports arrive after all months are closed."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    counts_df = close.count_stored_exports(tables)
    close.backfill(tables, store, counts=counts_df)
    close.adjust_for_late_exports(tables, store, counts=counts_df)
    return store.read(catalog.ADJUSTMENTS)


def rerun_one_month(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_RERUN_MONTH
) -> DataFrame:
    """Return the stored priced lines for all months, after repricing `month` with the updated price matrix."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    upkeep.store_priced_lines(tables, store)
    updated_prices_df = pricing.apply_price_changes(
        pricing.to_price_matrix(tables["prices"]), tables["price_changes"]
    )
    upkeep.store_priced_lines(tables.using(prices=updated_prices_df), store, [month])
    return store.read(catalog.PRICED_LINES)


def lease_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored leases after upserting late-arriving and re-sent exports."""
    store = Store.scratch(spark)
    upkeep.merge_workbooks(Tables(spark, data_dir), store)
    return upkeep.read_stored_leases(store)


def price_matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored price matrix after upserting all price changes."""
    store = Store.scratch(spark)
    upkeep.merge_price_changes(Tables(spark, data_dir), store)
    return upkeep.stored_prices(store).drop("changed_at")
