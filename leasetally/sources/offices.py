"""Loaders for an office's four manually maintained files: customer names, charges, prices and last month's detail.

Each loader takes a DataFrame of files, either from `Folder.read` or with a `file_bytes` column, and reads the
files of any number of offices at once. CSV files go through the same decoder as workbooks, because Spark's
CSV reader supports neither record numbers nor a different column order per file.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bround,
    coalesce,
    col,
    lit,
    size,
    try_element_at,
    when,
)

from leasetally.functions.money import PRICE_TYPE, coalesce_zero, round_money
from leasetally.operators.charges import drop_blank_charges
from leasetally.operators.customers import customer_directory
from leasetally.operators.detail import LABEL_COLUMNS, MEASURES
from leasetally.sources.decoding import SheetReader, open_csv, open_xlsx
from leasetally.sources.sheets import (
    parse_cell_number,
    cell_text,
    decode_sheets,
    header_position,
)

# Mappings from output column name to the header in the manually maintained sheet.
CHARGE_HEADERS = {
    "source_key": "Customer_File_Name",
    "description": "Description",
    "quantity": "Quantity",
}
PRICE_HEADERS = {
    "type_code": "Lx_Type_Code",
    "invoice_description": "Invoice_Description",
    "price": "Price",
}
LAST_MONTH_HEADERS = {
    "type_code": "Lx_Type_Code",
    "quantity": "Quantity",
    "price": "Price",
}
DETAIL_HEADERS = {
    "billing_date": "Date",
    "customer": "Customer",
    "line_type": "Lx_Type",
    "type_code": "Lx_Type_Code",
    "invoice_description": "Invoice_Description",
    "quantity": "Quantity",
    "price": "Price",
    "total": "Total",
    "lm_quantity": "LM_Quantity",
    "lm_price": "LM_Price",
    "lm_total": "LM_Total",
    "quantity_vs_lm": "Qnty_vs_LM",
    "price_vs_lm": "Price_vs_LM",
    "total_vs_lm": "Total_vs_LM",
}


class LoadResult(NamedTuple):
    """The loaded rows, and the (file_path, reason, error) of each rejected file."""

    rows: DataFrame
    rejected: DataFrame


def read_names(files: DataFrame) -> LoadResult:
    """Read all records from the headerless CSV files that map source keys to customer names."""
    sheets = decode_sheets(files, open_csv, header_row=0)
    records = sheets.rows_of(sheets.files.filter(col("error").isNull())).select(
        "file_path",
        col("row_no").cast("bigint").alias("line_no"),
        try_element_at("cells", lit(1)).alias("source_key"),
        try_element_at("cells", lit(2)).alias("customer"),
    )
    return LoadResult(
        records,
        sheets.files.select(
            "file_path", lit("unreadable").alias("reason"), "error"
        ).dropna(),
    )


def load_names(files: DataFrame) -> DataFrame:
    """Load the customer lookup for each file, keeping the last record per source key."""
    return customer_directory(read_names(files).rows, per=["file_path"])


def charge_records(files: DataFrame) -> LoadResult:
    """Read all records from the one-off charge sheets as untrimmed text."""
    rows, rejected = _load_rows_with_headers(
        files, open_csv, CHARGE_HEADERS, leading=True
    )
    return LoadResult(
        rows.select("file_path", "row_no", *map(cell_text, CHARGE_HEADERS)), rejected
    )


def load_charges(files: DataFrame) -> LoadResult:
    """Load the one-off charges, dropping mostly blank records."""
    records, rejected = charge_records(files)
    return LoadResult(drop_blank_charges(records).drop("row_no"), rejected)


def load_prices(files: DataFrame) -> LoadResult:
    """Load the price workbooks as a typed price matrix. `bad_price` flags non-empty prices that fail to parse."""
    rows, rejected = _load_rows_with_headers(
        files, open_xlsx, PRICE_HEADERS, leading=True
    )
    prices = rows.filter(coalesce(*map(cell_text, PRICE_HEADERS)).isNotNull()).select(
        "file_path",
        "row_no",
        cell_text("type_code"),
        cell_text("invoice_description"),
        _parse_cell_price().alias("price"),
        (cell_text("price").isNotNull() & _parse_cell_price().isNull()).alias(
            "bad_price"
        ),
    )
    return LoadResult(prices, rejected)


def load_last_month(files: DataFrame) -> LoadResult:
    """Load last month's figures from reviewed detail workbooks, excluding credits and the totals row (no type code)."""
    rows, rejected = _load_rows_with_headers(
        files, open_xlsx, LAST_MONTH_HEADERS, leading=False
    )
    lines = rows.select(
        "file_path",
        "row_no",
        cell_text("type_code"),
        parse_cell_number("quantity").cast("bigint").alias("lm_quantity"),
        coalesce_zero(_parse_cell_price()).alias("lm_price"),
    )
    return LoadResult(
        lines.filter(col("type_code").isNotNull() & (col("lm_quantity") > 0)), rejected
    )


def load_edited_sheets(files: DataFrame) -> LoadResult:
    """Load all 14 columns of manually edited detail workbooks: labels as text, measures rounded to stored precision."""
    optional_columns = ("billing_date", "line_type", "type_code")
    rows, rejected = _load_rows_with_headers(
        files, open_xlsx, DETAIL_HEADERS, leading=False, optional=optional_columns
    )
    measures = (round_money(_parse_cell_price(name)).alias(name) for name in MEASURES)
    lines = rows.select("file_path", *map(cell_text, LABEL_COLUMNS), *measures)
    return LoadResult(
        lines.dropna(
            how="all", subset=["customer", "type_code", "invoice_description"]
        ),
        rejected,
    )


def _parse_cell_price(name: str = "price") -> Column:
    return bround(parse_cell_number(name), 4).try_cast(PRICE_TYPE)


def _load_rows_with_headers(
    files: DataFrame,
    reader: SheetReader,
    headers: Mapping[str, str],
    leading: bool,
    optional: Sequence[str] = (),
) -> LoadResult:
    """Load rows from files whose row 1 has all non-`optional` `headers`. With `leading`, these must come first."""
    sheets = decode_sheets(files, reader, header_row=1)
    required_headers = [
        header for name, header in headers.items() if name not in optional
    ]
    positions = array_compact(array(*map(header_position, required_headers)))
    has_valid_header = size(positions) == len(required_headers)
    if leading:
        has_valid_header &= array_max(positions) == len(headers)
    reason = when(col("error").isNotNull(), "unreadable").when(
        ~has_valid_header, "wrong_header"
    )
    return LoadResult(
        rows=sheets.rows_of(sheets.files.filter(reason.isNull()), headers),
        rejected=sheets.files.filter(reason.isNotNull()).select(
            "file_path", reason.alias("reason"), "error"
        ),
    )
