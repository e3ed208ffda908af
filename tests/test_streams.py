"""Tests that each streaming query matches the batch result, regardless of micro-batch boundaries and restarts."""

import os
import random
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leasetally.operators.charges import get_rejected_charges
from leasetally.plans.ledger import Ledger
from leasetally.sources.folders import Inbox
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables
from leasetally.statements import load_statement
from leasetally.streaming import edits, leases, workbooks
from tests.support import plain
from tests.support.tables import (
    FEB,
    build_arrow_table,
    assert_matches_sql,
    to_multiset,
    read_rows,
)
from tests.support.workbooks import write_files, build_client_export, make_workbook_row


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def run_with_a_stop(monkeypatch, tmp_path):
    """Deliver shuffled rows in three batches, failing the stream after the second is stored to force a replay.

    The third batch's modification times are backdated by years to simulate files moved in long after being written.
    """
    original_merge = Store.merge

    def merge_and_fail(*args):
        original_merge(*args)
        raise OSError("connection lost")

    def run(rows, write_batch, start_query):
        random.Random(0).shuffle(rows)
        write_batch(0, rows[0::3])
        start_query().awaitTermination()
        write_batch(1, rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="connection lost"
        ):
            patch.setattr(Store, "merge", merge_and_fail)
            start_query().awaitTermination()
        existing_paths = set(tmp_path.rglob("*"))
        write_batch(2, rows[2::3])
        for path in set(tmp_path.rglob("*")) - existing_paths:
            os.utime(path, (1e9, 1e9))
        start_query().awaitTermination()

    return run


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, run_with_a_stop):
    def run(table_name, start_query):
        folder = tmp_path / f"{table_name}.parquet"
        folder.mkdir()
        run_with_a_stop(
            read_rows(awkward_dir, table_name),
            lambda index, rows: pq.write_table(
                build_arrow_table(table_name, rows), folder / f"lot-{index}.parquet"
            ),
            lambda: start_query(Tables(spark, str(tmp_path)).stream(table_name)),
        )

    return run


def test_running_bills(feed, tables, store, awkward_dir):
    feed("leases", lambda stream: leases.maintain_running_bills(stream, tables, store))
    assert_matches_sql(
        store.read(leases.RUNNING_BILLS),
        awkward_dir,
        load_statement("stream_running_bill"),
    )


def test_lease_register(feed, store, awkward_dir):
    feed("leases", lambda stream: leases.keep_lease_register(stream, store))
    assert_matches_sql(
        leases.read_current_contracts(store),
        awkward_dir,
        load_statement("stream_lease_register"),
    )


def test_arrival_monitor(feed, store, awkward_dir):
    feed("leases", lambda stream: leases.monitor_arrivals(stream, store))
    assert_matches_sql(
        store.read(leases.DAILY_ARRIVALS),
        awkward_dir,
        load_statement("stream_arrival_monitor"),
    )


def test_month_partitioned_table_streams_in_micro_batches(
    spark, tables, store, awkward_dir, tmp_path
):
    tables["leases"].write.parquet(
        str(tmp_path / "leases.parquet"), partitionBy="period_end"
    )
    query = leases.keep_lease_register(
        Tables(spark, str(tmp_path)).stream("leases", maxFilesPerTrigger=3), store
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert_matches_sql(
        leases.read_current_contracts(store),
        awkward_dir,
        load_statement("stream_lease_register"),
    )


def test_charges(feed, tables, store, awkward_dir):
    feed("extra_items", lambda stream: edits.accrue_charges(stream, tables, store))
    assert_matches_sql(
        store.read(edits.ACCRUALS), awkward_dir, load_statement("stream_extra_charges")
    )
    assert_matches_sql(
        store.read(edits.CHARGES).drop("batch"),
        awkward_dir,
        load_statement("extra_item_lines"),
    )
    assert to_multiset(
        store.read(edits.QUARANTINED_CHARGES).drop("batch")
    ) == to_multiset(get_rejected_charges(tables["extra_items"]))


def test_price_history(feed, store, awkward_dir):
    feed("price_changes", lambda stream: edits.keep_price_history(stream, store))
    assert_matches_sql(
        edits.read_price_intervals(store),
        awkward_dir,
        load_statement("stream_price_history"),
    )


def test_corrections(feed, tables, store, awkward_dir):
    def start_query(stream):
        edits.open_review(Ledger(tables).priced_lines, store)
        return edits.follow_corrections(stream, store)

    feed("corrections", start_query)
    assert_matches_sql(
        edits.read_live_totals(store),
        awkward_dir,
        load_statement("stream_review_edits"),
    )


def test_workbooks(spark, run_with_a_stop, tables, store, awkward_dir, tmp_path):
    files = read_rows(awkward_dir, "workbooks")
    rules = read_rows(awkward_dir, "split_rules")
    run_with_a_stop(
        files,
        lambda index, batch: write_files(tmp_path / "inbox", *batch),
        lambda: workbooks.ingest_workbooks(
            Inbox(spark, str(tmp_path / "inbox")), tables, store
        ),
    )
    parsed_workbooks = plain.parse_workbooks(files)
    counts = Counter(
        ((workbook.month, workbook.key, brand, status), workbook.path)
        for workbook in plain.filter_accepted_workbooks(parsed_workbooks)
        for contract_id, name, status, _ in workbook.contracts.values()
        for brand in plain.resolve_brand_keys(workbook.key, contract_id, name, rules)
        if status is not None
    )
    assert to_multiset(workbooks.read_current_counts(store)) == to_multiset(
        (*key, count, path) for (key, path), count in counts.items()
    )
    assert to_multiset(
        store.read(workbooks.UNREADABLE_FILES).select("file_path")
    ) == to_multiset(
        [workbook.path]
        for workbook in parsed_workbooks
        if workbook.outcome == "unreadable"
    )


def test_empty_workbook_clears_counts_despite_late_older_files(
    spark, tables_of, store, tmp_path
):
    inbox = write_files(
        tmp_path / "inbox",
        make_workbook_row("2.xlsx", build_client_export("a", ["1", "Mall", "Active"])),
    )
    query = workbooks.ingest_workbooks(
        Inbox(spark, inbox), tables_of(), store, every="0 seconds"
    )

    def get_last_batch_id():
        return (query.lastProgress or {"batchId": -1})["batchId"]

    def ingest_and_read_counts(file_name, content):
        (tmp_path / file_name).write_bytes(content)
        (tmp_path / file_name).rename(f"{inbox}/2024-02/{file_name}")
        # Wait three micro-batches: both the running one and the one about to finish may have already listed the inbox.
        target_batch_id = get_last_batch_id() + 3
        while get_last_batch_id() < target_batch_id:
            assert query.isActive
            time.sleep(0.05)
        return to_multiset(workbooks.read_current_counts(store))

    try:
        assert ingest_and_read_counts(
            "1.xlsx", build_client_export("a")
        ) == to_multiset([(FEB, "a", "a", "Active", 1, "2024-02/2.xlsx")])
        assert not ingest_and_read_counts("4.xlsx", build_client_export("a"))
        assert not ingest_and_read_counts(
            "3.xlsx", build_client_export("a", ["1", "Mall", "Closed"])
        )
    finally:
        query.stop()


def test_ingestion_quarantines_single_empty_file_and_file_without_month(
    spark, tables_of, store, tmp_path
):
    expected = []
    for file in (
        make_workbook_row("_empty.xlsx", b""),
        {
            "file_path": "d.xlsx",
            "period_end": None,
            "file_bytes": build_client_export("a"),
        },
    ):
        inbox = Inbox(spark, write_files(tmp_path / "inbox", file))
        workbooks.ingest_workbooks(inbox, tables_of(), store).awaitTermination()
        expected.append((file["period_end"], file["file_path"]))
        assert to_multiset(
            store.read(workbooks.UNREADABLE_FILES).dropna(subset="error").drop("error")
        ) == to_multiset(expected)
