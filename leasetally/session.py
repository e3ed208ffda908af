"""Spark session setup, the shared working folder and helpers for running jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leasetally.errors import MissingInputError
from leasetally.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Lease rows expand to about 20x their compressed size in a hash table.
SMALL_TASK_BYTES = 8 * 2**20

# These settings do not affect results; they help with data skew, planning time and long-running streams.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

Result = TypeVar("Result")
_scratch_folders: ContextVar[list[Location] | None] = ContextVar(
    "scratch_folders", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, which `settings` may override."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("leasetally").config(map=conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The working folder that all executors can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise MissingInputError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leasetally-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder. An enclosing `working_tables` block deletes it on exit."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/leasetally-{uuid.uuid4().hex}"
    if (tracked_folders := _scratch_folders.get()) is not None:
        tracked_folders.append(Location(spark, folder))
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table in the shared folder and read it back, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table gives Spark accurate size statistics for choosing broadcast joins.
    """
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the temporary tables and scratch stores created inside the block on exit."""
    tracked_folders: list[Location] = []
    token = _scratch_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in the block finishes, instead of waiting for garbage collection."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Use small scan and shuffle partitions inside the block, scaling the partition count with the size of `rows`.

    A task that groups by a nearly unique key holds all its rows in memory, which is millions at Spark's default sizes.
    Unlike repartitioning by key, this still allows map-side aggregation of hot keys before the shuffle.
    """
    spark = rows.sparkSession
    overrides = {
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": estimate_partition_count(
            rows
        ),
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, size in overrides.items():
            spark.conf.set(name, str(size))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def task_count(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster: the larger of default parallelism and shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partition count that keeps shuffle tasks for `rows` small at any input size. Triggers no job."""
    # Overestimate: rows expand in a shuffle, and Spark can coalesce partitions afterwards but not split them.
    return max(
        task_count(rows.sparkSession),
        4 * _estimate_source_bytes(rows) // SMALL_TASK_BYTES,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold. Triggers no job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, wait for all, and return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows`, skipping those of unknown size. Triggers no job."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size < default_size)
