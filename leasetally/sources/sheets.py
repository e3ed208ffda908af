"""Decode spreadsheet files into a file-level and a row-level DataFrame, with columns looked up by header."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    map_filter,
    map_keys,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasetally.operators.joins import repartition_for_fanout
from leasetally.session import materialize
from leasetally.sources import decoding, task_files

cloudpickle.register_pickle_by_value(decoding)

PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
CELL_NUMBER_TYPE = "decimal(38,20)"


@dataclass(frozen=True)
class DecodedSheets:
    """File metadata and rows of decoded spreadsheets.

    `files` has file_path, period_end (if in the input), title, header, row_count and error. `rows` has file_path,
    row_no, cells and kinds. Headers and cells map a column number to its text. A corrupt file
    may have produced partial rows, so always access rows through `rows_of`.
    """

    files: DataFrame
    rows: DataFrame

    def rows_of(
        self, selected_files: DataFrame, headers: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the rows of `selected_files`. `headers` names the columns for `cell_text` and `parse_cell_number`."""
        index_columns = {
            _get_index_column_name(name): header_position(header)
            for name, header in (headers or {}).items()
        }
        return self.rows.join(selected_files.withColumns(index_columns), "file_path")


def decode_sheets(
    files: DataFrame,
    reader: decoding.SheetReader,
    header_row: int,
    cell_filter: decoding.CellFilter | None = lambda title, header: True,
) -> DecodedSheets:
    """Decode each file once, on the executors. A corrupt file is recorded with an error and does not fail the job.

    Each file has either `file_bytes` or an `address` that its task reads from. Decoding costs far more than
    shuffling either column, so the files are first repartitioned evenly across tasks.
    """
    has_address = "address" in files.columns
    content_column = "address" if has_address else "file_bytes"
    files = files.select(
        *(name for name in ("file_path", "period_end") if name in files.columns),
        content_column,
    )
    schema = StructType(
        files.drop(content_column).schema.fields
        + StructType.fromDDL(decoding.RECORD_SCHEMA).fields
    )
    read_bytes = task_files.read_file if has_address else bytes
    parse_records = decoding.file_records
    decode = partial(
        decoding.decode_files,
        read=lambda file: parse_records(
            read_bytes(file[content_column]), reader, header_row, cell_filter
        ),
        schema=to_arrow_schema(schema),
    )
    partitioned_df = (
        repartition_for_fanout(files, ["file_path"])
        if has_address
        else files.hint("rebalance", "file_path")
    )
    records = materialize(partitioned_df.mapInArrow(decode, schema))
    is_data_row = col("row_no").isNotNull()
    return DecodedSheets(
        files=records.where(~is_data_row).select(
            *files.drop(content_column).columns,
            "title",
            col("cells").alias("header"),
            "row_count",
            "error",
        ),
        rows=records.where(is_data_row).select("file_path", "row_no", "cells", "kinds"),
    )


def header_position(header: str) -> Column:
    """Return the 1-based index of the first column that exactly matches `header`, or null if there is none."""
    return array_min(map_keys(map_filter("header", lambda _, text: text == header)))


def cell_text(name: str) -> Column:
    """Return a cell's raw text, or null if the cell is empty or the file lacks the column."""
    return try_element_at("cells", _get_index_column_name(name)).alias(name)


def parse_cell_number(name: str) -> Column:
    """Parse a numeric cell, or text in plain decimal notation, as a decimal. Other values become null."""
    is_number = coalesce(
        try_element_at("kinds", _get_index_column_name(name)) == "number",
        cell_text(name).rlike(PLAIN_DECIMAL_PATTERN),
    )
    return when(is_number, cell_text(name).try_cast(CELL_NUMBER_TYPE))


def _get_index_column_name(name: str) -> str:
    return f"{name}_column"
