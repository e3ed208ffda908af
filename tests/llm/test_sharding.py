"""Sharding assigns every row exactly once, numbers slots contiguously and balances shards by byte size."""

import re
import zlib
from collections import Counter, defaultdict

from leasetally.llm.queries import shard_layout
from leasetally.llm.sharding import shard_documents, write_shards
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)
from tests.support.tables import to_multiset, read_rows, settings


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(shards, sizes, shard_count):
    totals = Counter()
    for shard, size in zip(shards, sizes):
        totals[shard] += size
    target_size = sum(sizes) / shard_count
    assert sorted(totals) == list(range(shard_count))
    assert all(
        abs(total - target_size) <= max(0.002 * target_size, *sizes)
        for total in totals.values()
    )


def test_sample_data(spark, sample_dir):
    layout_df = shard_layout(spark, sample_dir)
    assert get_executed_plan(layout_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(layout_df)
    )
    rows = layout_df.collect()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, "documents")
    }
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_slots(rows)
    assert_balanced([row.shard for row in rows], [row.size for row in rows], 16)


def test_sizes_and_checksums_are_computed_after_shuffle(spark, sample_dir):
    after_exchange, _, up_to_exchange = get_executed_plan(
        shard_layout(spark, sample_dir)
    ).partition("Exchange")
    assert all(
        call in after_exchange and call not in up_to_exchange
        for call in ("octet_length(", "crc32(")
    )


def test_large_duplicate_group_is_split_and_layout_is_independent_of_partitioning(
    spark,
):
    docs_df = documents(
        spark, [generate_text(10, 0 if i % 3 == 0 else i) for i in range(9000)]
    )
    rows = shard_documents(docs_df, 7).drop("part").collect()
    assert_contiguous_slots(rows)
    assert_balanced([row.shard for row in rows], [len(row.text) + 1 for row in rows], 7)
    with settings(spark, {"spark.sql.shuffle.partitions": "35"}):
        repartitioned_df = shard_documents(docs_df.repartition(3), 7)
    assert to_multiset(repartitioned_df.drop("part")) == to_multiset(rows)
    assert (
        max(row["count"] for row in repartitioned_df.groupBy("part").count().collect())
        < 2 * 9000 / 35
    )


def test_small_duplicate_groups_stay_in_one_shard(spark):
    texts = [generate_text(400, 0), *(generate_text(10, i // 3) for i in range(900))]
    assignments_df = (
        shard_documents(documents(spark, texts), 8).select("text", "shard").distinct()
    )
    assert assignments_df.count() == len(set(texts))


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    sharded_df = shard_documents(docs_df, 16)
    assert_contiguous_slots(sharded_df.collect())
    assert to_multiset(sharded_df.drop("shard", "slot", "part")) == to_multiset(
        docs_df.drop("part")
    )


def test_writes_one_directory_per_shard_and_handles_empty_table(spark, tmp_path):
    write_shards(
        documents(spark, [generate_text(20, i) for i in range(90)]),
        str(tmp_path / "out"),
        3,
    )
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 90
    assert (
        shard_documents(spark.createDataFrame([], DOCUMENT_SCHEMA), 3).collect() == []
    )
