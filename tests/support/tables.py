"""Helpers for writing small input tables and comparing results regardless of row order."""

import csv
import re
import textwrap
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leasetally.sources.tables import SCHEMAS

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 31)
APR = date(2024, 4, 30)
MAY = date(2024, 5, 31)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(28,4)": pa.decimal128(28, 4),
    "array<string>": pa.list_(pa.string()),
}
# Defaults for non-nullable columns that are irrelevant to most tests.
COLUMN_DEFAULTS = {
    "period_end": FEB,
    "received_at": "2024-03-01",
    "entered_at": "2024-03-01",
    "negate": False,
}


def parse_csv_rows(text: str) -> list[dict]:
    """Parse an indented CSV block into rows, treating empty fields as null."""
    records = csv.DictReader(textwrap.dedent(text).strip().splitlines())
    return [
        {name: field or None for name, field in record.items()} for record in records
    ]


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Values may be strings, and IDs default to the row number."""
    rows_with_defaults = [
        {**COLUMN_DEFAULTS, "line_no": row_no, "item_id": row_no, **row}
        for row_no, row in enumerate(rows, 1)
    ]
    columns = {}
    for column, data_type in re.findall(
        r"(\w+) ([\w<>]+(?:\(\d+,\d+\))?)", SCHEMAS[table_name]
    ):
        values = [row.get(column) for row in rows_with_defaults]
        if data_type in ("binary", "array<string>"):
            columns[column] = pa.array(values, ARROW_TYPES[data_type])
        else:
            string_values = [None if value is None else str(value) for value in values]
            columns[column] = pa.array(string_values, pa.string()).cast(
                ARROW_TYPES[data_type]
            )
    return pa.table(columns)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the folder path. Tables without given rows are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to nine significant digits."""

    def normalise(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalise, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert (
        actual_df.columns == expected.columns
    ), f"{actual_df.columns} are not {expected.columns}"
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
