"""Tests that audits grouping by lease scale their task count with input size, so each hash table fits in memory."""

import pytest

from leasetally import session
from leasetally.audits import queries
from tests.support.tables import settings


@pytest.fixture
def grouping_tasks(spark, monkeypatch, tmp_path):
    """Run a query on a single leases file and return the task counts before and after its first shuffle."""
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 2**15, raising=False)
    leases_df = spark.range(60_000, numPartitions=1).selectExpr(
        "DATE'2024-02-29' AS period_end",
        "string(id % 50) AS source_key",
        "md5(string(id)) AS contract_id",
        "'Mall' AS contract_name",
    )
    leases_df.write.option("parquet.block.size", 2**15).parquet(
        str(tmp_path / "leases.parquet")
    )
    sc, job_group = spark.sparkContext, str(tmp_path)

    def get_task_counts(query):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        ):
            original_conf = spark.conf.getAll
            assert query(spark, str(tmp_path)).collect() == []
            assert spark.conf.getAll == original_conf
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(job_group))[:2])
        return [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_similar_exports_groups_contracts_in_small_tasks(grouping_tasks):
    assert min(grouping_tasks(queries.similar_exports)) >= 20


def test_duplicate_contracts_groups_contracts_in_small_tasks(grouping_tasks):
    assert min(grouping_tasks(queries.duplicate_contracts)) >= 20
