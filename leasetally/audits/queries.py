"""Query entry points that run the audit checks against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasetally.audits import (
    exports,
    history,
    matrix,
    month,
    rows,
    similarity,
    spelling,
)
from leasetally.operators import charges, pricing, reports
from leasetally.operators.intake import read_manifest
from leasetally.plans.ledger import DEFAULT_AS_OF, Ledger
from leasetally.session import materialize
from leasetally.sources.tables import Tables


def export_cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored export as early, on time or late for its billing period."""
    return exports.check_cutoff_timing(Tables(spark, data_dir)["leases"])


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with a stored export last month but none this month."""
    tables = Tables(spark, data_dir)
    return exports.find_missing_exports(
        tables["leases"], read_manifest(tables["workbooks"])
    )


def unchanged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports identical to the previous month's, for example because a stale file was left in place."""
    return exports.find_unchanged_exports(Tables(spark, data_dir)["leases"])


def similar_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolios that were exported under two source keys in the same month."""
    return similarity.find_similar_exports(Tables(spark, data_dir)["leases"])


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emailed exports with columns added or removed since the client's previous export."""
    return exports.detect_header_drift(
        read_manifest(Tables(spark, data_dir)["workbooks"])
    )


def file_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lease workbook's file name matches the client in its title."""
    ledger = Ledger.open(spark, data_dir)
    manifest = read_manifest(ledger.tables["workbooks"])
    return exports.check_file_keys(
        manifest, ledger.directory, ledger.tables["split_rules"]
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leases that the brand split rules bill more than once or not at all."""
    tables = Tables(spark, data_dir)
    return rows.find_split_leakage(tables["leases"], tables["split_rules"])


def lease_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per export, the leases that reach a priced line and those excluded at each step."""
    ledger = Ledger.open(spark, data_dir)
    tables = ledger.tables
    return rows.reconcile_leases(
        tables["leases"],
        tables["split_rules"],
        tables["regional_clients"],
        ledger.directory,
        ledger.prices,
    )


def duplicate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that are duplicated within an export and therefore billed more than once."""
    return rows.find_duplicate_contracts(Tables(spark, data_dir)["leases"])


def duplicate_extra_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-off charges that were probably entered twice."""
    return rows.find_duplicate_charges(Tables(spark, data_dir)["extra_items"])


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of statuses, regions and charge descriptions."""
    tables = Tables(spark, data_dir)
    return spelling.find_label_variants(tables["leases"], tables["extra_items"])


def unpriced_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest price matrix code for each unpriced code."""
    ledger = Ledger.open(spark, data_dir)
    return spelling.suggest_codes(
        pricing.unpriced_codes(ledger.lines, ledger.prices), ledger.prices
    )


def unmapped_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest directory key for each source key that is not mapped to a customer."""
    ledger = Ledger.open(spark, data_dir)
    return spelling.suggest_keys(ledger.unmapped_keys, ledger.directory)


def price_matrix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting, incomplete and unused codes in the price matrix."""
    ledger = Ledger.open(spark, data_dir)
    return matrix.validate_price_matrix(ledger.prices, ledger.lines)


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's totals for unbilled months under the current and updated price matrices."""
    ledger = Ledger.open(spark, data_dir)
    updated_prices = pricing.apply_price_changes(
        pricing.to_price_matrix(ledger.prices), ledger.tables["price_changes"]
    )
    return matrix.compute_price_change_impact(
        ledger.lines, ledger.prices, updated_prices
    )


def close_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the issues in manually maintained tables that must be resolved before each month can be closed."""
    ledger = Ledger.open(spark, data_dir)
    ledger.keep_row_counts()
    rejected = charges.get_rejected_charges(ledger.monthly("extra_items"))
    return month.summarize_open_issues(
        ledger.unmapped_keys, rejected, ledger.lines, ledger.prices
    )


def code_fanout(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find duplicate codes that cause join fan-out in the month's detail."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return month.compute_code_fanout(ledger.lines, ledger.last_month, ledger.prices)


def vanished_lines(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find codes that were billed last month but have no line this month."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return month.find_dropped_lines(ledger.materialized_lines, ledger.prior_sheet)


def top_variances(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's three largest month-over-month variances."""
    return month.get_top_variances(Ledger.open(spark, data_dir, as_of).detail)


def correction_impact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the audit trail of the month's review, with one row per corrected code."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return month.compute_correction_impact(
        ledger.detail, ledger.reviewed, ledger.monthly("corrections")
    )


def detail_to_upload_bridge(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile each customer's reviewed detail with the amount invoiced in the upload."""
    reviewed = materialize(Ledger.open(spark, data_dir, as_of).reviewed)
    return month.reconcile_upload(
        reviewed, reports.build_upload_lines(reports.summarise_detail(reviewed))
    )


def external_id_collisions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find customers that share an external id in the month's upload."""
    return month.find_external_id_collisions(
        reports.build_upload_lines(Ledger.open(spark, data_dir, as_of).summary)
    )


def sheet_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sheets of billed months for stale line totals and totals rows."""
    return history.check_sheet_totals(Tables(spark, data_dir)["prior_detail"])


def quantity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-month quantity spikes in past invoices."""
    return history.detect_quantity_spikes(Tables(spark, data_dir)["prior_detail"])
