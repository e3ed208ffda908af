"""Tests for stored tables, working tables and the upload file, including their state after a failure."""

import csv
import uuid
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from leasetally.errors import MissingInputError, InvalidInputError
from leasetally.filesystem import Location
from leasetally.session import (
    materialize,
    run_concurrently,
    get_shared_folder,
    working_tables,
)
from leasetally.sources import upload
from leasetally.sources.store import (
    MAX_BATCHES,
    MergedTable,
    Store,
    StoredTable,
    sum_by_key,
    keep_latest_by_key,
)
from leasetally.sources.upload import (
    UPLOAD_HEADERS,
    UPLOAD_SCHEMA,
    read_upload,
    write_upload,
)
from tests.support.tables import APR, FEB, MAR, to_multiset, settings

COUNTS_TABLE = StoredTable("counts", "period_end date, name string, n bigint")
KEY_COLUMNS = ["period_end", "name"]
SUMS_TABLE = MergedTable("sums", COUNTS_TABLE.schema, sum_by_key(*KEY_COLUMNS))
LATEST_TABLE = MergedTable(
    "latest", COUNTS_TABLE.schema, keep_latest_by_key(KEY_COLUMNS)
)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), COUNTS_TABLE.schema)


def test_replace_leaves_other_partitions_untouched(store, counts, tmp_path):
    store.replace(COUNTS_TABLE, counts((FEB, "a", 1), (MAR, "a", 2), (APR, "a", 3)))
    february_files = set(tmp_path.glob("store/counts/*02-29/*"))
    store.replace(COUNTS_TABLE, counts((MAR, "b", 5)), [MAR, APR])
    assert to_multiset(store.read(COUNTS_TABLE)) == to_multiset(
        [(FEB, "a", 1), (MAR, "b", 5)]
    )
    assert set(tmp_path.glob("store/counts/*02-29/*")) == february_files


def test_replace_rejects_folder_with_unrelated_files(store, counts, tmp_path):
    unrelated_file = tmp_path / "store/counts/period_end=2024-02-29/notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(InvalidInputError, match="holds other files"):
        store.replace(COUNTS_TABLE, counts((FEB, "a", 1)))
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [unrelated_file]


def test_require_distinguishes_empty_from_missing_partition(store, counts):
    store.replace(COUNTS_TABLE, counts(), [FEB])
    assert store.require(COUNTS_TABLE, [FEB]).count() == 0
    with pytest.raises(MissingInputError, match="counts of 2024-03-31"):
        store.require(COUNTS_TABLE, [FEB, MAR])


def test_failed_replace_or_merge_preserves_existing_rows(store, counts):
    store.replace(COUNTS_TABLE, counts((FEB, "a", 1)))
    store.merge(LATEST_TABLE, counts((FEB, "a", 1)))
    failing_df = counts((FEB, "a", 2), (FEB, "b", 0)).withColumn("n", expr("10 div n"))
    with pytest.raises(PySparkException):
        store.replace(COUNTS_TABLE, failing_df, [FEB])
    with pytest.raises(PySparkException):
        store.merge(LATEST_TABLE, failing_df)
    assert (
        to_multiset(store.read(COUNTS_TABLE))
        == to_multiset(store.read(LATEST_TABLE))
        == to_multiset([(FEB, "a", 1)])
    )


def test_interrupted_merge_is_atomic_and_idempotent(store, counts, monkeypatch):
    initial_df = counts((FEB, "a", 1), (MAR, "a", 1), (APR, "a", 1))
    increment_df = counts((FEB, "a", 10), (MAR, "a", 10))
    store.merge(SUMS_TABLE, initial_df, "batch-0")

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "write_note", simulate_crash)
        store.merge(SUMS_TABLE, increment_df, "batch-1")
    assert to_multiset(store.read(SUMS_TABLE)) == to_multiset(initial_df)
    for _ in range(2):
        store.merge(SUMS_TABLE, increment_df, "batch-1")
        assert to_multiset(store.read(SUMS_TABLE)) == to_multiset(
            [(FEB, "a", 11), (MAR, "a", 11), (APR, "a", 1)]
        )


def test_small_batches_are_compacted_in_order_without_rewriting_large_batch(
    spark, store, tmp_path
):
    def make_batch(num_rows, n):
        return (
            spark.range(num_rows, numPartitions=1)
            .select(lit(FEB), "id", lit(n))
            .toDF(*KEY_COLUMNS, "n")
        )

    store.merge(LATEST_TABLE, make_batch(100_000, 0))
    large_batch_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for n in range(1, MAX_BATCHES + 3):
        store.merge(LATEST_TABLE, make_batch(100 - n, n))
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in large_batch_mtimes.items()
    )
    assert len(list(tmp_path.glob("store/latest/batch-*"))) <= MAX_BATCHES + 2
    assert len(store.read(LATEST_TABLE).inputFiles()) < MAX_BATCHES
    expected = {0: 99_901, **dict.fromkeys(range(1, n), 1), n: 100 - n}
    assert dict(store.read(LATEST_TABLE).groupBy("n").count().collect()) == expected


def test_mirror_writes_only_new_or_changed_partitions(store, counts, tmp_path):
    store.mirror(COUNTS_TABLE, counts((FEB, "a", 1), (MAR, "a", 1)))
    february_files = set(tmp_path.glob("store/counts/*02-29/*"))
    updated_df = counts((FEB, "a", 1), (MAR, "a", 1), (MAR, "a", 1), (APR, "b", 1))
    store.mirror(COUNTS_TABLE, updated_df)
    assert to_multiset(store.read(COUNTS_TABLE)) == to_multiset(updated_df)
    assert set(tmp_path.glob("store/counts/*02-29/*")) == february_files


def test_working_tables_context_cleans_up_only_its_own_tables(spark):
    def get_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_folder = get_folder(materialize(spark.range(3)))
    inner_folders = []
    with working_tables():
        run_concurrently(
            spark, lambda: inner_folders.append(get_folder(materialize(spark.range(3))))
        )
        assert inner_folders[0].exists()
    assert outer_folder.exists() and not inner_folders[0].exists()
    assert outer_folder.parent == Path(urlparse(get_shared_folder(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


class TestUpload:
    # Synthetic names covering every case that needs CSV quoting.
    CUSTOMERS = sorted(
        [
            'A "B", C',
            " pad ",
            "",
            "#é商😀",
            "back\\slash\\",
            "lf\nlf",
            "cr\r\nlf",
            "lone\rcr",
            '""',
        ]
    )

    @pytest.fixture
    def lines(self, spark):
        rows = [
            ("id", "02/29/2024", customer, description, "memo", -1, Decimal("0.50"))
            for description in "ba"
            for customer in reversed(self.CUSTOMERS)
        ]
        return spark.createDataFrame(rows, UPLOAD_SCHEMA)

    @pytest.fixture
    def mounted_store(self, spark, tmp_path):
        """Return a store on a ViewFS mount, accessible only through the Hadoop FileSystem API."""
        mount_name = f"mount{uuid.uuid4().hex}"
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{mount_name}.link./data", tmp_path.as_uri()
        )
        return Store(spark, f"viewfs://{mount_name}/data/store")

    def records(self, tmp_path):
        records_by_file = {}
        for path in sorted(tmp_path.glob("store/uploads/2024-02/*.csv")):
            with path.open(encoding="utf-8", newline="") as csv_file:
                header, *rows = csv.reader(csv_file)
            assert header == list(UPLOAD_HEADERS.values())
            records_by_file[path.name] = [tuple(row[2:4]) for row in rows]
        return records_by_file

    def test_special_characters_round_trip_in_sorted_order(
        self, store, lines, tmp_path
    ):
        write_upload(lines, store, FEB)
        expected = list(product(self.CUSTOMERS, "ab"))
        assert self.records(tmp_path) == {"0224_invoice_upload.csv": expected}
        assert to_multiset(read_upload(store, FEB)) == to_multiset(lines)

    def test_writes_partitions_to_one_sorted_file_and_overwrites_on_rerun(
        self, spark, store, lines, tmp_path
    ):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            write_upload(lines.repartition(5), store, FEB)
        assert self.records(tmp_path) == {
            "0224_invoice_upload.csv": list(product(self.CUSTOMERS, "ab"))
        }

        write_upload(lines.limit(0), store, FEB)
        assert self.records(tmp_path) == {"0224_invoice_upload.csv": []}

    def test_concatenates_part_files_in_a_spark_task(
        self, store, lines, tmp_path, monkeypatch
    ):
        store.claim()
        monkeypatch.delattr(Location, "publish")
        write_upload(lines, store, FEB)
        assert self.records(tmp_path) == {
            "0224_invoice_upload.csv": list(product(self.CUSTOMERS, "ab"))
        }

    def test_writes_to_hadoop_only_filesystem(self, mounted_store, lines, tmp_path):
        write_upload(lines, mounted_store, FEB)
        assert self.records(tmp_path) == {
            "0224_invoice_upload.csv": list(product(self.CUSTOMERS, "ab"))
        }

    @pytest.mark.parametrize(
        ("left_out", "is_split"), [("[\r\n]", True), ("\r", False), ("\n", False)]
    )
    def test_reads_in_parallel_only_without_embedded_newlines(
        self, spark, store, lines, left_out, is_split
    ):
        lines = lines.filter(~col("customer").rlike(left_out))
        write_upload(lines, store, FEB)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
            actual_df = read_upload(store, FEB)
            assert (actual_df.rdd.getNumPartitions() > 1) == is_split and to_multiset(
                actual_df
            ) == to_multiset(lines)

    def test_task_failure_during_write_preserves_existing_file(
        self, store, lines, tmp_path, monkeypatch
    ):
        write_upload(lines, store, FEB)
        original_records = self.records(tmp_path)
        original_write_parts = upload._write_parts

        def write_with_unreadable_last_part(df):
            folder = original_write_parts(df)
            Path(urlparse(str(folder)).path, "part-99999.csv").mkdir()
            return folder

        monkeypatch.setattr(upload, "_write_parts", write_with_unreadable_last_part)
        with pytest.raises((Py4JJavaError, PySparkException), match="part-99999"):
            write_upload(lines.limit(3), store, FEB)
        assert self.records(tmp_path) == original_records

    def test_crash_before_publish_preserves_existing_file(
        self, mounted_store, lines, tmp_path, monkeypatch
    ):
        write_upload(lines, mounted_store, FEB)
        original_records = self.records(tmp_path)
        original_matching = Location.matching

        def crash_after_first_part(folder, pattern):
            yield original_matching(folder, pattern)[0]
            raise SimulatedCrash

        monkeypatch.setattr(Location, "matching", crash_after_first_part)
        with pytest.raises(SimulatedCrash):
            write_upload(lines.limit(3), mounted_store, FEB)
        assert self.records(tmp_path) == original_records
