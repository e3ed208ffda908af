"""Intermediate outputs of the monthly billing run, for tracing an invoice figure back to its input.

Steps are listed in pipeline order and use the same operators as the full run.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, date_format, lit

from leasetally.functions import labels, periods
from leasetally.functions.money import parse_quantity
from leasetally.operators import charges, counting, detail, pricing, reports, routing
from leasetally.operators.intake import (
    EXPORT_KEY,
    LEASE_HEADERS,
    WorkbookIngestion,
    read_manifest,
)
from leasetally.operators.joins import union_by_name, semi_join
from leasetally.plans import catalog, stages
from leasetally.plans.ledger import DEFAULT_AS_OF, Ledger
from leasetally.plans.office import get_files_by_kind
from leasetally.plans.trial import run_report_stage, round_trip_table, run_upload_stage
from leasetally.sources import offices
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables
from leasetally.sources.upload import read_upload


def workbook_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's title, or the error that prevented reading it."""
    return read_manifest(Tables(spark, data_dir)["workbooks"]).select(
        "file_path", "title", "error"
    )


def report_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report kind (lease or equipment) parsed from each workbook title."""
    return read_manifest(Tables(spark, data_dir)["workbooks"]).select(
        "file_path", "title", "report_kind"
    )


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client key extracted from each workbook title."""
    return read_manifest(Tables(spark, data_dir)["workbooks"]).select(
        "file_path", "title", "source_key"
    )


def file_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client key extracted from each mailed file's name."""
    return Tables(spark, data_dir)["workbooks"].select(
        "file_path", labels.extract_key_from_path("file_path").alias("name_key")
    )


def lease_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readable lease workbooks."""
    manifest = read_manifest(Tables(spark, data_dir)["workbooks"])
    return manifest.agg(count_if(col("report_kind") == "lease").alias("lease_files"))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing columns of every readable workbook, including superseded and equipment files."""
    ingestion = WorkbookIngestion(Tables(spark, data_dir)["workbooks"])
    return ingestion.contract_rows(
        ingestion.manifest.filter(col("outcome") != "unreadable")
    )


def routed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sheet rows written to the lease and equipment tables, per client and month."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    stages.prepare_inbox(tables["workbooks"], tables["split_rules"], store)
    tables_by_kind = {"lease": catalog.MAILED_LEASES, "equipment": catalog.EQUIPMENT}
    routed_df = union_by_name(
        *(
            store.read(table).withColumn("report_kind", lit(kind))
            for kind, table in tables_by_kind.items()
        )
    )
    return routed_df.groupBy(*EXPORT_KEY, "report_kind").agg(
        count_distinct("row_no").alias("sheet_rows")
    )


def name_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the offices' customer name lists, before deduplication by key."""
    return offices.read_names(get_files_by_kind(Tables(spark, data_dir), "names")).rows


def charge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the offices' charge sheets, before mostly blank ones are dropped."""
    return offices.charge_records(
        get_files_by_kind(Tables(spark, data_dir), "charges")
    ).rows


def office_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offices' price workbooks in the price matrix schema."""
    return offices.load_prices(
        get_files_by_kind(Tables(spark, data_dir), "prices")
    ).rows.select(*pricing.PRICE_COLUMNS)


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lease of a split client against the prefixes of each of that client's rules."""
    tables = Tables(spark, data_dir)
    leases_with_rules = tables["leases"].join(
        routing.pack_rules(tables["split_rules"]), "source_key"
    )
    matched = routing.matches_rule(col("rule")).alias("matched")
    return leases_with_rules.select(
        *EXPORT_KEY, "contract_id", "contract_name", "rule.target_key", matched
    )


def multi_brand_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routed leases of clients with multiple sub-brands, where one lease can match more than one."""
    return _get_split_client_leases(Ledger.open(spark, data_dir), col("sub_brands") > 1)


def two_way_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routed leases of split clients with at most one sub-brand, where parent exclusions can drop leases."""
    return _get_split_client_leases(
        Ledger.open(spark, data_dir), col("sub_brands") <= 1
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease counts for brands billed by status only."""
    return (
        Ledger.open(spark, data_dir)
        .lease_counts.filter(col("region").isNull())
        .drop("region")
    )


def status_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease counts for brands billed by status and region."""
    return Ledger.open(spark, data_dir).lease_counts.filter(col("region").isNotNull())


def named_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease counts with their customer. Brands with no customer mapping are not billed."""
    return Ledger.open(spark, data_dir).lease_lines.select(
        *counting.COUNT_KEY, "customer", "quantity"
    )


def regional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional counts, classified as domestic or international."""
    return Ledger.open(spark, data_dir).lease_lines.filter(col("region").isNotNull())


def filled_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-off charges, excluding mostly blank rows."""
    return charges.drop_blank_charges(Tables(spark, data_dir)["extra_items"])


def charge_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charge's raw quantity and the parsed integer quantity that is billed."""
    billed_quantity = parse_quantity("quantity").alias("billed_quantity")
    return Tables(spark, data_dir)["extra_items"].select(
        "item_id", "quantity", billed_quantity
    )


def named_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each one-off charge's customer in the directory, falling back to the source key."""
    ledger = Ledger.open(spark, data_dir)
    mapped_charges = charges.name_customers(
        ledger.monthly("extra_items"), ledger.directory
    )
    return mapped_charges.select("item_id", "source_key", "customer", "mapped")


def billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of lease counts and one-off charges, before pricing."""
    return Ledger.open(spark, data_dir).lines


def type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct type codes used to price the billing lines."""
    return (
        Ledger.open(spark, data_dir)
        .lines.select("customer", "line_type", "type_code")
        .distinct()
    )


def sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail sheets of all billed months, excluding totals rows."""
    return detail.drop_sheet_totals(Tables(spark, data_dir)["prior_detail"])


def last_month_sheet(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the type code, quantity and price from last month's sheet."""
    return Ledger.open(spark, data_dir, as_of).prior_sheet.select(
        "type_code", "quantity", "price"
    )


def last_month_lines(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows of last month's sheet used for the month-over-month comparison."""
    return Ledger.open(spark, data_dir, as_of).last_month.drop("period_end")


def paired_months(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join this month's lines to last month's, keeping codes that appear in only one month."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return detail.join_last_month(ledger.materialized_lines, ledger.last_month).drop(
        "period_end"
    )


def priced_pairs(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the joined lines with the current price and invoice description."""
    return pricing.join_prices(
        paired_months(spark, data_dir, as_of), Tables(spark, data_dir)["prices"]
    )


def zero_filled_pairs(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the priced lines with null quantities and prices filled with 0."""
    return detail.fill_missing_measures(priced_pairs(spark, data_dir, as_of))


def line_totals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the joined lines with totals for both months."""
    return detail.with_totals(zero_filled_pairs(spark, data_dir, as_of))


def line_variances(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the joined lines with month-over-month variances."""
    return detail.with_variances(line_totals(spark, data_dir, as_of))


def detail_rows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the unreviewed detail in its 14-column schema."""
    return Ledger.open(spark, data_dir, as_of).detail.drop("period_end")


def stored_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the detail to its monthly partition in a scratch store and read it back."""
    return round_trip_table(catalog.DETAIL, Ledger.open(spark, data_dir, as_of).detail)


def sorted_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the detail sorted in report order."""
    return reports.DETAIL_LAYOUT.sort(detail_rows(spark, data_dir, as_of))


def detail_grand_total(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the totals row of the detail."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return reports.DETAIL_LAYOUT.totals(ledger.detail, ledger.months).drop("period_end")


def corrected_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the detail with the month's corrections applied, without writing it to the store."""
    return Ledger.open(spark, data_dir, as_of).reviewed.drop("period_end")


def rounded_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the reviewed detail rounded to cents."""
    return reports.round_detail(corrected_detail(spark, data_dir, as_of))


def invoice_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the summary aggregated by customer and invoice description."""
    return Ledger.open(spark, data_dir, as_of).summary.drop("period_end")


def sorted_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the summary sorted in report order."""
    return reports.SUMMARY_LAYOUT.sort(invoice_summary(spark, data_dir, as_of))


def summary_grand_total(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the totals row of the summary."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return reports.SUMMARY_LAYOUT.totals(ledger.summary, ledger.months).drop(
        "period_end"
    )


def summary_with_totals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the summary as it is stored, including the flagged totals row."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return reports.SUMMARY_LAYOUT.with_totals(ledger.summary, ledger.months)


def customer_grand_total(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the totals row of the customer summary."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return reports.CUSTOMER_LAYOUT.totals(
        reports.summarise_customers(ledger.summary), ledger.months
    ).drop("period_end")


def stored_reports(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the customer and totals of every row in the three reports, read back from the store."""
    store = run_report_stage(Ledger.open(spark, data_dir, as_of))
    tables = catalog.CUSTOMER_SUMMARY, catalog.SUMMARY, catalog.ROUNDED_DETAIL
    reports_df = union_by_name(
        *(store.read(table).withColumn("report", lit(table.name)) for table in tables)
    )
    return reports_df.select(
        "report", "customer", *reports.CUSTOMER_MEASURES, "is_total"
    )


def stored_upload_input(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the four columns that the upload stage reads from the stored summary."""
    summary = round_trip_table(
        catalog.SUMMARY, summary_with_totals(spark, data_dir, as_of)
    )
    return reports.drop_totals_rows(summary).select(
        *reports.INVOICE_LINE_KEY, "quantity", "price"
    )


def external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external invoice ID for each customer and unbilled month."""
    customer_months = (
        Ledger.open(spark, data_dir).lines.select("period_end", "customer").distinct()
    )
    return customer_months.withColumn(
        "external_id", labels.build_external_id("period_end", "customer")
    )


def invoice_lines(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every summary row in the upload schema."""
    return reports.to_invoice_lines(Ledger.open(spark, data_dir, as_of).summary)


def invoiced_lines(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the invoice lines that have a quantity, before they are written."""
    return reports.build_upload_lines(Ledger.open(spark, data_dir, as_of).summary)


def upload_files(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the written invoice lines, each with its CSV file name."""
    lines = read_upload(
        run_upload_stage(Ledger.open(spark, data_dir, as_of)),
        periods.billing_month(as_of),
    )
    return lines.withColumn("file_name", col("_metadata.file_name"))


def run_day_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period that a run would bill on each date a client's export was received."""
    received_dates = Tables(spark, data_dir)["leases"].select(
        "source_key", col("received_at").cast("date").alias("as_of")
    )
    return received_dates.distinct().withColumn(
        "billed_period_end", periods.billing_period_end("as_of")
    )


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's billing period in the four output date formats."""
    formats = {
        "invoice_date": periods.INVOICE_DATE_FORMAT,
        "file_label": periods.FILE_LABEL_FORMAT,
        "id_label": periods.ID_LABEL_FORMAT,
        "upload_label": periods.UPLOAD_LABEL_FORMAT,
    }
    exports = Tables(spark, data_dir)["leases"].select(*EXPORT_KEY).distinct()
    return exports.withColumns(
        {name: date_format("period_end", pattern) for name, pattern in formats.items()}
    )


def _get_split_client_leases(ledger: Ledger, condition: Column) -> DataFrame:
    sub_brand_counts = (
        ledger.tables["split_rules"]
        .groupBy("source_key")
        .agg(count_if(~col("negate")).alias("sub_brands"))
    )
    leases = semi_join(
        ledger.brand_leases, sub_brand_counts.filter(condition), ["source_key"]
    )
    return leases.select(*EXPORT_KEY, "brand_key", *LEASE_HEADERS)
