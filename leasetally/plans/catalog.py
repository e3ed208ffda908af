"""Definitions of the tables that the batch jobs persist. Tables are partitioned by month unless specified otherwise."""

from leasetally.functions.money import AMOUNT_TYPE, CENTS_TYPE, PRICE_TYPE
from leasetally.operators.detail import LABEL_COLUMNS, MEASURES
from leasetally.operators.intake import EXPORT_KEY
from leasetally.operators.pricing import latest_changes
from leasetally.sources.store import MergedTable, StoredTable, keep_latest_by_key
from leasetally.sources.tables import SCHEMAS

_CONTRACT_SCHEMA = (
    "contract_id string, contract_name string, lease_status string, region string"
)
_LABEL_SCHEMA = "billing_date date, customer string, line_type string, type_code string, invoice_description string"


def _build_measures_schema(price_type: str, amount_type: str) -> str:
    return f"""quantity bigint, price {price_type}, total {amount_type},
        lm_quantity bigint, lm_price {price_type}, lm_total {amount_type},
        quantity_vs_lm bigint, price_vs_lm {amount_type}, total_vs_lm {amount_type}"""


MANIFEST = StoredTable(
    "manifest",
    """file_path string, period_end date, title string, report_kind string, source_key string,
    has_status boolean, has_region boolean, row_count bigint, outcome string""",
)
SKIPPED_FILES = StoredTable(
    "skipped_files",
    "period_end date, file_path string, source_key string, outcome string, error string",
)
STRAY_FILES = StoredTable(
    "stray_files", "file_path string, reason string", partition_by="reason"
)
MAILED_LEASES = StoredTable(
    "mailed_leases",
    f"period_end date, file_path string, row_no int, source_key string, brand_key string, {_CONTRACT_SCHEMA}",
)
EQUIPMENT = StoredTable(
    "equipment",
    "period_end date, source_key string, row_no int, column_no int, header string, cell_text string",
)
REJECTED_OFFICE_FILES = StoredTable(
    "rejected_office_files",
    "file_kind string, file_path string, reason string, error string",
    partition_by="file_kind",
)
LEASES = StoredTable(
    "leases", f"period_end date, source_key string, {_CONTRACT_SCHEMA}, origin string"
)
MAILED_EXPORTS = MergedTable(
    "mailed_exports", LEASES.schema, keep_latest_by_key(EXPORT_KEY)
)

DETAIL = StoredTable(
    "detail",
    f"period_end date, {_LABEL_SCHEMA}, {_build_measures_schema(PRICE_TYPE, AMOUNT_TYPE)}",
)
UNMAPPED_KEYS = StoredTable(
    "unmapped_keys",
    "period_end date, origin string, source_key string, affected_rows bigint",
)
REJECTED_INPUTS = StoredTable(
    "rejected_inputs",
    "origin string, input_ref string, period_end date, source_key string, reason string",
)
UNPRICED_CODES = StoredTable(
    "unpriced_codes",
    "period_end date, customer string, type_code string, line_count bigint, quantity bigint",
)
REVIEWED_DETAIL = StoredTable("reviewed_detail", f"{DETAIL.schema}, corrected boolean")

ROUNDED_DETAIL = StoredTable(
    "rounded_detail",
    f"period_end date, {_LABEL_SCHEMA}, {_build_measures_schema(CENTS_TYPE, CENTS_TYPE)}, corrected boolean, is_total boolean",
)
SUMMARY = StoredTable(
    "summary",
    f"period_end date, customer string, invoice_description string, {_build_measures_schema(CENTS_TYPE, CENTS_TYPE)}, is_total boolean",
)
CUSTOMER_SCHEMA = f"customer string, total {CENTS_TYPE}, lm_total {CENTS_TYPE}, total_vs_lm {CENTS_TYPE}"
CUSTOMER_SUMMARY = StoredTable(
    "customer_summary", f"period_end date, {CUSTOMER_SCHEMA}, is_total boolean"
)
INVOICED = StoredTable(
    "invoiced",
    f"period_end date, customer string, invoice_description string, quantity bigint, price {CENTS_TYPE}",
)
ADJUSTMENTS = StoredTable(
    "adjustments",
    f"""period_end date, customer string, invoice_description string, billed_quantity bigint, billed_amount {CENTS_TYPE},
    due_quantity bigint, due_amount {CENTS_TYPE}, adjustment {CENTS_TYPE}""",
)

PRICED_LINES = StoredTable(
    "priced_lines",
    f"""period_end date, origin string, customer string, line_type string, type_code string,
    invoice_description string, quantity bigint, price {PRICE_TYPE}, total {AMOUNT_TYPE}""",
)
INVOICE_BACKUP = StoredTable(
    "invoice_backup",
    f"""period_end date, customer string, type_code string, brand_key string,
    contract_id string, contract_name string, price {PRICE_TYPE}""",
)
STATUS_HISTORY = StoredTable(
    "status_history",
    """source_key string, contract_id string, first_period_end date, last_period_end date,
    lease_status string, month_count int, is_current boolean""",
    partition_by="first_period_end",
)
# The base price matrix loaded from `prices`. Every row has merge_action 'kept', so there is a single partition.
PRICE_MATRIX = StoredTable(
    "price_matrix",
    f"{SCHEMAS['prices']}, change_id bigint, merge_action string, changed_at timestamp_ntz",
    partition_by="merge_action",
)
LATEST_CHANGES = MergedTable(
    "latest_price_changes", SCHEMAS["price_changes"], latest_changes
)
CODELESS_CHANGES = MergedTable(
    "codeless_price_changes",
    f"period_end date, {SCHEMAS['price_changes']}",
    keep_latest_by_key(["change_id"]),
)

# Manually edited sheets can contain arbitrary values, so the date stays a string and quantities are decimals.
_SHEET_MEASURES_SCHEMA = ", ".join(f"{name} {CENTS_TYPE}" for name in MEASURES)
SHEET_DETAIL_SCHEMA = (
    f"{', '.join(f'{name} string' for name in LABEL_COLUMNS)}, {_SHEET_MEASURES_SCHEMA}"
)
SHEET_SUMMARY_SCHEMA = (
    f"customer string, invoice_description string, {_SHEET_MEASURES_SCHEMA}"
)
