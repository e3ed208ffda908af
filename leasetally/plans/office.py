"""Billing directly from manually maintained files, for an office that has no input tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leasetally.errors import InvalidInputError
from leasetally.functions.periods import previous_month_end
from leasetally.operators.joins import union_by_name
from leasetally.plans import catalog
from leasetally.sources import offices
from leasetally.sources.store import Store
from leasetally.sources.tables import SCHEMAS, Tables, conform_to_schema

# Loaders for the file kinds that have a header and can therefore fail validation.
LOADERS = {
    "charges": offices.load_charges,
    "prices": offices.load_prices,
    "last_month": offices.load_last_month,
}
# The input table that each file kind overrides.
TABLE_BY_KIND = {
    "names": "customer_map",
    "charges": "extra_items",
    "prices": "prices",
    "last_month": "prior_detail",
}


def get_files_by_kind(tables: Tables, kind: str) -> DataFrame:
    """Return the archived office files of the given kind."""
    return tables["input_files"].filter(col("file_kind") == kind).drop("file_kind")


def load_and_record_rejects(files_df: DataFrame, kind: str, store: Store) -> DataFrame:
    """Load files of one kind from any number of offices, and record the rejected files in the store."""
    if kind == "names":
        return offices.load_names(files_df)
    valid_df, rejected_df = LOADERS[kind](files_df)
    store.replace(
        catalog.REJECTED_OFFICE_FILES,
        rejected_df.withColumn("file_kind", lit(kind)),
        [kind],
    )
    return valid_df


def find_rejected_files(tables: Tables) -> DataFrame:
    """Return the rejected archived office files of all kinds, with the rejection reason."""
    rejected_dfs = (
        loader(get_files_by_kind(tables, kind)).rejected.select(
            lit(kind).alias("file_kind"), "*"
        )
        for kind, loader in LOADERS.items()
    )
    return union_by_name(*rejected_dfs)


def with_office_files(
    tables: Tables, files_by_kind: Mapping[str, DataFrame], month: date
) -> Tables:
    """Return `tables` with the matching input tables overridden by one office's files for `month`."""
    overrides = {
        TABLE_BY_KIND[kind]: conform_to_schema(
            _load_table_rows(file_df, kind, month), SCHEMAS[TABLE_BY_KIND[kind]]
        )
        for kind, file_df in files_by_kind.items()
    }
    return tables.using(**overrides)


def _load_table_rows(file_df: DataFrame, kind: str, month: date) -> DataFrame:
    match kind:
        case "names":
            return _get_rows_or_raise(offices.read_names(file_df))
        case "charges":
            charges_df = _get_rows_or_raise(offices.charge_records(file_df))
            return charges_df.withColumns(
                {"item_id": col("row_no"), "period_end": lit(month)}
            )
        case "prices":
            return _get_rows_or_raise(offices.load_prices(file_df))
        case _:
            prior_df = _get_rows_or_raise(offices.load_last_month(file_df)).withColumn(
                "period_end", lit(previous_month_end(month))
            )
            return prior_df.withColumnsRenamed(
                {"lm_quantity": "quantity", "lm_price": "price"}
            )


def _get_rows_or_raise(load_result: offices.LoadResult) -> DataFrame:
    """Return the loaded rows, or raise if a file was rejected, since billing without it would produce wrong invoices."""
    if rejected_file := load_result.rejected.first():
        raise InvalidInputError(
            f"Cannot use {rejected_file.file_path}: {rejected_file.reason}"
        )
    return load_result.rows
