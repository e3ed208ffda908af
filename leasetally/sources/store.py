"""Storage for job outputs: Parquet tables under a single root directory.

A `StoredTable` is replaced per partition using Spark's dynamic partition overwrite. A `MergedTable` is appended to in
batches, so the cost of a merge depends only on the batch size. A job that fails while computing or writing leaves
either table type unchanged. Each table supports one writer at a time.
"""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, struct, xxhash64
from pyspark.sql.types import StructType

from leasetally.errors import InvalidInputError
from leasetally.filesystem import Location
from leasetally.operators.joins import union_by_name, with_group_figures
from leasetally.session import new_scratch_folder
from leasetally.sources.tables import conform_to_schema, create_empty_df

STORE_MARKER_FILE = "_LEASETALLY_STORE"
# When a merged table exceeds this many batches, the most recent ones are compacted into one.
MAX_BATCHES = 8
# Keeping one file writer open per partition lets a task write its rows without sorting and spilling them first.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16

Combiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A partitioned table, defined by its directory name, schema and partition column."""

    name: str
    schema: str
    partition_by: str = "period_end"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def parts_in(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`. They are calendar-based, so few enough to collect."""
        return sorted(
            partition
            for (partition,) in df.select(self.partition_by).distinct().collect()
        )


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table, stored as batches of rows that `combine` merges.

    `combine` receives the rows of consecutive batches, with a `batch_no` column that increases over time. It must be
    associative: combining some of the batches first must not change the result.
    """

    name: str
    schema: str
    combine: Combiner


def sum_by_key(*key: str) -> Combiner:
    """Return a combiner that groups by `key` and sums all other columns."""
    return lambda df: df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in df.drop(*key).columns)
    )


def keep_latest_by_key(key: Sequence[str], by: Sequence[str] = ()) -> Combiner:
    """Return a combiner that keeps the rows with the greatest `by` per key, breaking ties by latest batch."""

    def combine(df: DataFrame) -> DataFrame:
        sort_key = struct(*by, "batch_no")
        return with_group_figures(df, key, F.max(sort_key).alias("winner")).filter(
            sort_key == col("winner")
        )

    return combine


class Store:
    """Reads and writes the tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._claiming = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory, for dry runs."""
        return cls(spark, new_scratch_folder(spark))

    def claim(self) -> None:
        """Verify that the root is a store, or mark it as one if empty, so unrelated files are never overwritten."""
        marker = self.root / STORE_MARKER_FILE
        with self._claiming:
            if not marker.exists():
                if self.root.matching("[^.]*"):
                    raise InvalidInputError(
                        f"{self.root} holds other files; give a new or empty folder as the store."
                    )
                marker.write_note("")

    def holds(self, table: StoredTable, partition: object) -> bool:
        """Return whether a partition has been written, even if it is empty."""
        return self._part_folder(table, partition).exists()

    def held_parts(self, table: StoredTable) -> list[str]:
        """Return the values of all written partitions as strings."""
        partition_dirs = (self.root / table.name).matching(f"{table.partition_by}=*")
        return [
            str(partition_dir).rpartition("=")[2] for partition_dir in partition_dirs
        ]

    def require(
        self, table: StoredTable, partitions: Sequence | None = None
    ) -> DataFrame:
        """Read an upstream job's output, raising an error if the table or a requested partition is missing."""
        (self.root / table.name).require(f"stored {table.name}")
        for partition in partitions or ():
            self._part_folder(table, partition).require(
                f"stored {table.name} of {partition}"
            )
        return self.read(table, partitions)

    def read(
        self, table: StoredTable | MergedTable, partitions: Sequence | None = None
    ) -> DataFrame:
        """Read the given partitions (months, for a merged table), or the whole table by default."""
        if isinstance(table, MergedTable):
            df = self._combined(table, self._contents(table)["batches"])
            return (
                df
                if partitions is None
                else df.filter(col("period_end").isin(list(partitions)))
            )
        # Pass explicit partition paths so that Spark does not list all the other partitions.
        table_dir = self.root / table.name
        requested_dirs = (
            [table_dir]
            if partitions is None
            else [self._part_folder(table, p) for p in partitions]
        )
        if not (paths := [str(path) for path in requested_dirs if path.exists()]):
            return create_empty_df(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).option("basePath", str(table_dir))
        return reader.parquet(*paths).select(table.columns)

    def replace(
        self, table: StoredTable, df: DataFrame, partitions: Sequence = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any of `partitions` that receive no rows.

        Dynamic overwrite skips partitions that receive no rows. They are detected by a marker file that is written
        beforehand and still exists afterwards.
        """
        self.claim()
        partition_dirs = [
            self._part_folder(table, partition) for partition in partitions
        ]
        for partition_dir in filter(Location.exists, partition_dirs):
            (partition_dir / "_OUTGOING").write_note("")
        if self.spark.conf.get(OPEN_FILES_SETTING, None) is None:
            self.spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        writer = df.select(table.columns).write.options(
            partitionOverwriteMode="dynamic", compression="zstd"
        )
        writer.parquet(
            str(self.root / table.name),
            mode="overwrite",
            partitionBy=table.partition_by,
        )
        for partition_dir in partition_dirs:
            if not partition_dir.exists() or (partition_dir / "_OUTGOING").exists():
                create_empty_df(self.spark, table.schema).drop(
                    table.partition_by
                ).write.parquet(str(partition_dir), mode="overwrite")

    def mirror(self, table: StoredTable, df: DataFrame) -> None:
        """Like `replace`, but skip partitions whose checksum is unchanged."""

        def compute_checksums(data: DataFrame) -> dict:
            row_hash = xxhash64(
                *table.columns, array(*map(isnull, table.columns))
            ).cast("decimal(20,0)")
            return dict(
                conform_to_schema(data, table.schema)
                .groupBy(table.partition_by)
                .agg(F.sum(row_hash))
                .collect()
            )

        if existing_partitions := self.held_parts(table):
            new_checksums = compute_checksums(
                df.filter(
                    col(table.partition_by).cast("string").isin(existing_partitions)
                )
            )
            unchanged = [
                p
                for p, _ in new_checksums.items()
                & compute_checksums(self.read(table, list(new_checksums))).items()
            ]
            df = df.filter(~col(table.partition_by).isin(unchanged))
        self.replace(table, df)

    def merge(
        self, table: MergedTable, df: DataFrame, change_id: str | None = None
    ) -> None:
        """Atomically append a batch. The rows within `df` must already be combined.

        The batch is committed once the table's manifest lists it. Repeating the last `change_id` is a no-op,
        which makes replayed micro-batches idempotent.
        """
        self.claim()
        manifest = self._contents(table)
        if change_id and manifest["change_id"] == change_id:
            return
        batch_ids = self._add_batch(
            table, df, manifest["batches"], len(manifest["batches"]), change_id
        )
        if len(batch_ids) > MAX_BATCHES:
            # Only compact a batch once newer batches total half its size, so large batches are rarely rewritten.
            sizes = [
                self._batch_folder(table, batch_id).size() for batch_id in batch_ids
            ]
            num_retained = next(
                (
                    i
                    for i, size in enumerate(sizes[:-2])
                    if size <= 2 * sum(sizes[i + 1 :])
                ),
                len(sizes) - 2,
            )
            self._add_batch(
                table,
                self._combined(table, batch_ids[num_retained:]),
                batch_ids,
                num_retained,
                change_id,
            )

    def _add_batch(
        self,
        table: MergedTable,
        df: DataFrame,
        batch_ids: list[int],
        num_retained: int,
        change_id: str | None,
    ) -> list[int]:
        """Write `df` under an unused batch ID and list it in the manifest after the first `num_retained` batches."""
        new_batch_id = next(
            batch_id for batch_id in count() if batch_id not in batch_ids
        )
        partition_cols = [
            name
            for name in StructType.fromDDL(table.schema).names
            if name == "period_end"
        ]
        batch_dir = self._batch_folder(table, new_batch_id)
        conform_to_schema(df, table.schema).write.parquet(
            str(batch_dir), mode="overwrite", partitionBy=partition_cols
        )
        manifest = {
            "change_id": change_id,
            "batches": [*batch_ids[:num_retained], new_batch_id],
        }
        (self.root / f"{table.name}/_contents").write_note(json.dumps(manifest))
        return manifest["batches"]

    def _contents(self, table: MergedTable) -> dict:
        manifest_json = (self.root / f"{table.name}/_contents").read_note()
        return (
            json.loads(manifest_json)
            if manifest_json
            else {"change_id": None, "batches": []}
        )

    def _combined(self, table: MergedTable, batch_ids: list[int]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        batch_dfs = [
            reader.parquet(str(self._batch_folder(table, batch_id))).withColumn(
                "batch_no", lit(batch_no)
            )
            for batch_no, batch_id in enumerate(batch_ids)
        ]
        if not batch_dfs:
            return create_empty_df(self.spark, table.schema)
        return conform_to_schema(
            table.combine(union_by_name(*batch_dfs)) if batch_dfs[1:] else batch_dfs[0],
            table.schema,
        )

    def _part_folder(self, table: StoredTable, partition: object) -> Location:
        return self.root / f"{table.name}/{table.partition_by}={partition}"

    def _batch_folder(self, table: MergedTable, batch_id: int) -> Location:
        return self.root / f"{table.name}/batch-{batch_id}"
