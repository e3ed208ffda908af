"""Month-end close for multiple offices in one run, and reports on their manually edited detail sheets.

Source keys, customers and codes can collide across offices, so each is namespaced with an `OFFICE/` prefix. All
offices are then processed in a single standard ledger, and the results are split by that prefix.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    get,
    instr,
    lit,
    regexp_extract,
    split,
    substr,
    substring_index,
)

from leasetally.functions.periods import billing_month
from leasetally.operators import reports
from leasetally.operators.intake import WorkbookIngestion
from leasetally.operators.joins import union_by_name, semi_join, without
from leasetally.operators.pricing import unpriced_codes
from leasetally.plans import catalog, stages
from leasetally.plans.ledger import Ledger
from leasetally.plans.terms import DEFAULT_TERMS, Terms
from leasetally.session import materialize, run_concurrently
from leasetally.sources import offices
from leasetally.sources.store import MergedTable, Store, StoredTable, keep_latest_by_key
from leasetally.sources.tables import SCHEMAS, Tables, create_empty_df
from leasetally.sources.upload import write_office_uploads

READERS = {
    "names": offices.read_names,
    "charges": offices.charge_records,
    "prices": offices.load_prices,
    "last_month": offices.load_last_month,
}
UNCLOSED_OFFICES = StoredTable(
    "unclosed_offices",
    "period_end date, office string, file_kind string, file_path string, reason string",
)


def to_office_table(table: StoredTable) -> StoredTable:
    """Return the per-office variant of a table definition, with an `office_` name prefix and an `office` column."""
    return StoredTable(f"office_{table.name}", f"office string, {table.schema}")


def _define_sheet_table(name: str, schema: str) -> MergedTable:
    return MergedTable(
        f"sheet_{name}",
        f"file_path string, {schema}, is_total boolean",
        keep_latest_by_key(["file_path"]),
    )


SHEET_DETAIL = _define_sheet_table("rounded_detail", catalog.SHEET_DETAIL_SCHEMA)
SHEET_SUMMARY = _define_sheet_table("summary", catalog.SHEET_SUMMARY_SCHEMA)
SHEET_CUSTOMER_SUMMARY = _define_sheet_table(
    "customer_summary", catalog.CUSTOMER_SCHEMA
)


def with_file_kinds(files_df: DataFrame) -> DataFrame:
    """Keep files in `offices/OFFICE/` whose names start with a known kind such as 'prices', and add it as `file_kind`."""
    kind = regexp_extract(
        "file_path", rf"\A[^/]*/[^/]*/({'|'.join(READERS)})[^/]*\z", 1
    )
    return files_df.withColumn("file_kind", kind).filter(col("file_kind") != "")


def close_offices(
    files_df: DataFrame,
    exports_df: DataFrame,
    store: Store,
    as_of: date,
    terms: Terms = DEFAULT_TERMS,
) -> None:
    """Write each office's detail, reports, exception tables and invoice upload for the billing month of `as_of`.

    `files_df` holds the manually maintained files with their `file_kind`, and `exports_df` the mailed exports with
    their `period_end`. The second path segment identifies the office. An office without a valid file of every kind
    is skipped and recorded in `UNCLOSED_OFFICES`.
    """
    month = billing_month(as_of, terms.cutoff_days)
    files_df = _with_office(files_df.drop("period_end"))
    exports_df = _with_office(exports_df.filter(col("period_end") == month))
    latest_paths_df = materialize(
        files_df.groupBy("office", "file_kind").agg(
            F.max("file_path").alias("file_path")
        )
    )
    latest_files_df = semi_join(files_df, latest_paths_df, ["file_path"])
    load_tasks = (
        partial(reader, latest_files_df.filter(col("file_kind") == kind))
        for kind, reader in READERS.items()
    )
    load_results = dict(zip(READERS, run_concurrently(store.spark, *load_tasks)))

    all_offices_df = (
        union_by_name(latest_paths_df, exports_df.select("office"))
        .select(lit(month).alias("period_end"), "office")
        .distinct()
    )
    required_df = all_offices_df.withColumn("file_kind", explode(lit(list(READERS))))
    missing_df = without(
        required_df, latest_paths_df, ["file_kind", "office"]
    ).withColumn("reason", lit("missing"))
    rejected_dfs = (
        _with_office(result.rejected).withColumn("file_kind", lit(kind))
        for kind, result in load_results.items()
    )
    store.replace(
        UNCLOSED_OFFICES,
        union_by_name(missing_df, *rejected_dfs).withColumn("period_end", lit(month)),
        [month],
    )
    valid_offices_df = materialize(
        without(all_offices_df, store.read(UNCLOSED_OFFICES, [month]), ["office"])
    )

    dfs_by_kind = {
        kind: semi_join(_with_office(result.rows), valid_offices_df, ["office"])
        for kind, result in load_results.items()
    }
    ingestion = WorkbookIngestion(
        semi_join(exports_df, valid_offices_df, ["office"]),
        key_prefix=concat(_extract_office("file_path"), lit("/")),
    )
    ledger = _build_shared_ledger(dfs_by_kind, ingestion, month, terms)
    # Include previously closed offices so that any that now fail validation do not keep stale invoices.
    previously_closed_df = store.read(to_office_table(catalog.SUMMARY), [month])
    upload_offices_df = materialize(
        union_by_name(valid_offices_df, previously_closed_df)
        .select("office")
        .distinct()
    )
    stages.overwrite_month_partitions(
        store, _build_office_results(ledger, ingestion, valid_offices_df), [month]
    )
    write_office_uploads(
        read_office_invoice_lines(store, month, terms.memo),
        upload_offices_df,
        store,
        month,
    )


def read_office_invoice_lines(
    store: Store, month: date, memo: str = reports.DEFAULT_MEMO
) -> DataFrame:
    """Return the invoice lines of all offices, with the office and the current and previous month's totals."""
    summary_df = reports.drop_totals_rows(
        store.require(to_office_table(catalog.SUMMARY), [month])
    )
    return reports.filter_invoiceable_rows(summary_df).select(
        "office", *reports.build_invoice_columns(memo), "total", "lm_total"
    )


def report_edited_sheets(files_df: DataFrame, store: Store) -> None:
    """Upsert the three reports for each manually edited detail workbook, keyed by file path.

    Line totals and variances are taken from the sheet without recalculation, even if an edit has left them stale.
    """
    sheets = offices.load_edited_sheets(files_df)
    valid_paths_df = without(
        files_df.select("file_path"), sheets.rejected, ["file_path"]
    )
    summary_df = materialize(reports.summarise_sheets(sheets.rows))
    customer_summary_df = reports.summarise_customers(summary_df, "file_path")
    dfs_by_table = {
        SHEET_DETAIL: reports.DETAIL_LAYOUT.report(sheets.rows, valid_paths_df),
        SHEET_SUMMARY: reports.SUMMARY_LAYOUT.report(summary_df, valid_paths_df),
        SHEET_CUSTOMER_SUMMARY: reports.CUSTOMER_LAYOUT.report(
            customer_summary_df, valid_paths_df
        ),
    }
    # Each rejected file gets a tombstone row (null `is_total`) that supersedes the reports of its earlier version.
    tombstones_df = sheets.rejected.select("file_path")
    rejected_df = sheets.rejected.withColumn("file_kind", lit("edited_sheet"))
    run_concurrently(
        store.spark,
        *(
            partial(store.merge, table, union_by_name(df, tombstones_df))
            for table, df in dfs_by_table.items()
        ),
        lambda: store.replace(
            catalog.REJECTED_OFFICE_FILES, rejected_df, ["edited_sheet"]
        ),
    )


def read_sheet_report(store: Store, table: MergedTable) -> DataFrame:
    """Read one of the three edited-sheet reports, excluding tombstone rows."""
    return store.read(table).dropna(subset="is_total")


def _extract_office(path_col: str) -> Column:
    return get(split(path_col, "/"), 1)


def _with_office(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    return df.withColumn("office", _extract_office(path_col)).dropna(subset="office")


def _add_office_prefix(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumns(
        {col_name: concat("office", lit("/"), col_name) for col_name in col_names}
    )


def _strip_office_prefix(col_name: str) -> Column:
    return substr(col_name, instr(col_name, "/") + 1)


def _split_office_prefix(df: DataFrame, *col_names: str) -> DataFrame:
    """Strip the office prefix from the given columns and derive `office` from the first, which must be non-null."""
    stripped_cols = {col_name: _strip_office_prefix(col_name) for col_name in col_names}
    return df.withColumn("office", substring_index(col_names[0], "/", 1)).withColumns(
        stripped_cols
    )


def _build_shared_ledger(
    dfs_by_kind: dict[str, DataFrame],
    ingestion: WorkbookIngestion,
    month: date,
    terms: Terms,
) -> Ledger:
    spark = dfs_by_kind["names"].sparkSession
    period_cols = {"period_end": lit(month)}
    id_cols = {"item_id": concat_ws(":", "file_path", "row_no")}
    tables = Tables(
        spark,
        "",
        leases=ingestion.lease_rows,
        customer_map=_add_office_prefix(dfs_by_kind["names"], "source_key", "customer"),
        extra_items=_add_office_prefix(
            dfs_by_kind["charges"], "source_key"
        ).withColumns(period_cols | id_cols),
        prices=materialize(_add_office_prefix(dfs_by_kind["prices"], "type_code")),
        **{
            name: create_empty_df(spark, SCHEMAS[name])
            for name in ("split_rules", "regional_clients")
        },
    )
    last_month_df = _add_office_prefix(dfs_by_kind["last_month"], "type_code").select(
        "type_code", "lm_quantity", "lm_price"
    )
    ledger = Ledger(
        tables, [month], materialize(last_month_df.withColumns(period_cols)), terms
    )
    ledger.keep_row_counts()
    return ledger


def _build_office_results(
    ledger: Ledger, ingestion: WorkbookIngestion, valid_offices_df: DataFrame
) -> dict[StoredTable, DataFrame]:
    prefixed_detail_df = materialize(ledger.detail.withColumn("corrected", lit(False)))
    summary_df = materialize(reports.summarise_detail(prefixed_detail_df))
    detail_df = _split_office_prefix(prefixed_detail_df, "type_code", "customer")
    customer_summary_df = _split_office_prefix(
        reports.summarise_customers(summary_df), "customer"
    )
    unpriced_df = unpriced_codes(
        ledger.materialized_lines, ledger.prices, per=["period_end"]
    )
    rejected_df = _with_office(
        stages.find_rejected_inputs(ledger, ingestion.manifest), "input_ref"
    )
    dfs_by_table = {
        catalog.DETAIL: detail_df,
        catalog.ROUNDED_DETAIL: reports.round_detail(
            reports.DETAIL_LAYOUT.report(detail_df, valid_offices_df)
        ),
        catalog.SUMMARY: reports.SUMMARY_LAYOUT.report(
            _split_office_prefix(summary_df, "customer"), valid_offices_df
        ),
        catalog.CUSTOMER_SUMMARY: reports.CUSTOMER_LAYOUT.report(
            customer_summary_df, valid_offices_df
        ),
        catalog.UNMAPPED_KEYS: _split_office_prefix(ledger.unmapped_keys, "source_key"),
        catalog.REJECTED_INPUTS: rejected_df.withColumn(
            "source_key", _strip_office_prefix("source_key")
        ),
        catalog.UNPRICED_CODES: _split_office_prefix(
            unpriced_df, "type_code", "customer"
        ),
    }
    return {to_office_table(table): df for table, df in dfs_by_table.items()}
