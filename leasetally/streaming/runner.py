"""Shared `foreachBatch` runner for all streaming jobs.

Billing must not drop late data, so all streams are stateless and have no watermark. Each micro-batch goes through the
same operators as the monthly job and is merged into a stored table. Spark replays interrupted batches and the store
applies each batch ID only once, which together give exactly-once processing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leasetally.session import working_tables
from leasetally.sources.store import MergedTable, Store


def start(
    stream_df: DataFrame,
    store: Store,
    table: MergedTable,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the query that maintains `table`, passing each micro-batch and change ID to `process_batch`.

    With a trigger interval in `every`, such as '1 minute', the query runs until stopped. Otherwise it processes all
    available data and terminates. Spark does not prune columns across the `foreachBatch` boundary, so `stream_df`
    should contain only the columns that `process_batch` needs.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables():
            process_batch(batch_df, f"batch-{batch_id}")

    store.claim()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", str(store.root / f"checkpoints/{table.name}"))
        .trigger(**trigger)
        .start()
    )
