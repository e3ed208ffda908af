"""Streaming ingestion of emailed workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from leasetally.operators.intake import (
    EXPORT_KEY,
    WorkbookIngestion,
    filter_accepted_files,
)
from leasetally.operators.joins import union_by_name, without
from leasetally.operators.routing import split_brands
from leasetally.session import materialize, run_concurrently
from leasetally.sources.folders import Inbox
from leasetally.sources.store import MergedTable, Store, keep_latest_by_key
from leasetally.sources.tables import Tables
from leasetally.streaming.runner import start

# In addition to its counts, every accepted file has a sentinel row with a null status. This ensures that a file with
# no leases still takes precedence over files that arrive later but have a lower-sorting path.
STATUS_COUNTS = MergedTable(
    "status_counts",
    "period_end date, source_key string, brand_key string, lease_status string, quantity bigint, file_path string",
    keep_latest_by_key(EXPORT_KEY, by=["file_path"]),
)
UNREADABLE_FILES = MergedTable(
    "unreadable_files",
    "period_end date, file_path string, error string",
    keep_latest_by_key(["file_path"]),
)
SEEN_FILES = MergedTable("seen_files", "file_path string", lambda df: df)
NO_MONTH_ERROR = "The file is in no month's folder"


def ingest_workbooks(
    inbox: Inbox, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain status counts per client and month, taken from the lease workbook whose path sorts last.

    Spark's file stream source skips empty and hidden files, so each micro-batch lists the inbox on the executors and
    ingests the unseen files. Ingestion is idempotent and files are marked as seen last, so none are lost on failure.
    Each path is read only once, so files must be fully written before they are moved into the inbox.
    """

    def process_batch(_trigger_df: DataFrame, _change_id: str) -> None:
        new_files = materialize(
            without(inbox.read(), store.read(SEEN_FILES), ["file_path"])
        )
        if new_files.isEmpty():
            return
        ingestion = WorkbookIngestion(new_files)
        counts = (
            split_brands(
                ingestion.lease_rows.dropna(subset="lease_status"),
                tables["split_rules"],
            )
            .groupBy(*EXPORT_KEY, "file_path", "brand_key", "lease_status")
            .agg(count("*").alias("quantity"))
        )
        accepted_files = filter_accepted_files(ingestion.manifest).select(
            *EXPORT_KEY, "file_path"
        )
        unreadable_files = ingestion.manifest.filter(col("outcome") == "unreadable")
        undated_files = new_files.filter(col("period_end").isNull()).withColumn(
            "error", lit(NO_MONTH_ERROR)
        )
        run_concurrently(
            store.spark,
            lambda: store.merge(STATUS_COUNTS, union_by_name(counts, accepted_files)),
            lambda: store.merge(
                UNREADABLE_FILES, union_by_name(unreadable_files, undated_files)
            ),
        )
        store.merge(SEEN_FILES, new_files)

    trigger_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(trigger_stream, store, STATUS_COUNTS, process_batch, every)


def read_current_counts(store: Store) -> DataFrame:
    """Return the status counts from the current workbook for each client and month."""
    return store.read(STATUS_COUNTS).dropna(subset="lease_status")
