"""Read and write the invoice upload, a monthly CSV file for the accounting system."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_count, sha1, url_encode

from leasetally.filesystem import Location
from leasetally.operators.joins import repartition_for_fanout
from leasetally.session import new_scratch_folder, working_tables
from leasetally.sources import task_files
from leasetally.sources.store import Store

# Maps each column name to the CSV header that the accounting system expects.
UPLOAD_HEADERS = {
    "external_id": "External ID",
    "invoice_date": "Date",
    "customer": "Customer",
    "invoice_description": "Invoice_Description",
    "memo": "Memo",
    "quantity": "Quantity",
    "price": "Price",
}
UPLOAD_SCHEMA = """external_id string, invoice_date string, customer string, invoice_description string,
    memo string, quantity bigint, price decimal(28,2)"""
HEADER_LINE = ",".join(UPLOAD_HEADERS.values()) + "\n"

# Escape quotes by doubling them and preserve leading and trailing whitespace. Neither is Spark's default.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
UPLOAD_SORT_COLUMNS = ("customer", "invoice_description")


def get_upload_location(store: Store, month: date) -> Location:
    return store.root / f"uploads/{month:%Y-%m}/{_format_file_name(month)}"


def write_upload(lines: DataFrame, store: Store, month: date) -> None:
    """Write `MMYY_invoice_upload.csv`, ordered by customer and description, in place of an earlier one.

    Ranges of the lines are sorted and formatted in parallel, and a task joins their finished bytes under the header.
    Only where tasks cannot open the files themselves are they joined through the session's Hadoop file system.
    """
    store.claim()
    with working_tables():
        parts_dir = _write_parts(lines)
        target = get_upload_location(store, month)
        sc = store.spark.sparkContext
        if all(
            sc.parallelize([str(parts_dir), str(store.root)], 1)
            .map(task_files.can_see)
            .collect()
        ):
            concat_args = sc.parallelize(
                [(str(parts_dir), HEADER_LINE, str(target))], 1
            )
            concat_args.foreach(lambda args: task_files.concat_part_files(*args))
        else:
            target.publish(HEADER_LINE, parts_dir.matching("part-*.csv"))


def write_office_uploads(
    lines: DataFrame, offices: DataFrame, store: Store, month: date
) -> None:
    """Write one upload per office, even if empty, under `office_uploads`. Executors concatenate the part files."""
    store.claim()
    # Office names may not be path-safe, so part files are partitioned by hash and upload paths are URL-encoded.
    office_hash = sha1("office").alias("office_hash")
    output_dir = store.root / f"office_uploads/{month:%Y-%m}"
    target = concat(
        lit(f"{output_dir}/office="),
        url_encode("office"),
        lit(f"/{_format_file_name(month)}"),
    )
    with working_tables():
        parts_dir = _write_parts(lines.select("*", office_hash), ["office_hash"])
        source = concat(lit(f"{parts_dir}/office_hash="), office_hash)
        concat_args = repartition_for_fanout(offices, ["office"]).select(
            source, lit(HEADER_LINE), target
        )
        concat_args.foreach(lambda args: task_files.concat_part_files(*args))


def read_upload(store: Store, month: date) -> DataFrame:
    """Read a month's upload as the accounting system would. The read is parallel unless a field is multiline."""
    path = get_upload_location(store, month).require(f"upload of {month}")
    # Embedded quotes are doubled, so a line with an odd number of quotes starts or ends inside a field.
    is_multiline = (regexp_count("value", lit('"')) % 2 == 1) | col("value").contains(
        "\r"
    )
    has_line_breaks = (
        not store.spark.read.text(str(path), lineSep=CSV_DIALECT["lineSep"])
        .filter(is_multiline)
        .isEmpty()
    )
    reader = store.spark.read.schema(UPLOAD_SCHEMA).options(
        header=True, multiLine=has_line_breaks, **CSV_DIALECT
    )
    return reader.csv(str(path)).fillna("")


def _write_parts(lines: DataFrame, apart: Sequence[str] = ()) -> Location:
    """Write headerless CSV files, partitioned by `apart`, to a scratch directory. File names follow row order."""
    parts_dir = new_scratch_folder(lines.sparkSession)
    sort_cols = [*apart, *UPLOAD_SORT_COLUMNS]
    sorted_df = (
        lines.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*apart, *UPLOAD_HEADERS)
    )
    sorted_df.write.options(**CSV_DIALECT).partitionBy(*apart).csv(parts_dir)
    return Location(lines.sparkSession, parts_dir)


def _format_file_name(month: date) -> str:
    return f"{month:%m%y}_invoice_upload.csv"
