"""Scalability tests: column pruning, predicate pushdown, shuffle counts and skew handling for hot keys."""

import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from leasetally.audits import queries as audit_queries
from leasetally.insights.queries import audit_sample, lease_expiry_schedule
from leasetally.operators import counting, detail, joins
from leasetally.operators.charges import name_customers
from leasetally.operators.customers import customer_directory
from leasetally.operators.intake import replace_exports
from leasetally.operators.ordering import with_adjacent_row, with_ranking
from leasetally.operators.routing import split_brands, split_tallied, with_brand_keys
from leasetally.plans import catalog, close
from leasetally.plans import queries as plan_queries
from leasetally.plans.ledger import DEFAULT_AS_OF, Ledger
from leasetally.session import materialize
from leasetally.sources.tables import Tables
from tests.support import example
from tests.support.tables import APR, FEB, JAN, MAR, to_multiset, settings

# Disable auto-broadcast and lower the AQE thresholds so that a partition of a few kilobytes can count as skewed.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def cluster(spark):
    with settings(spark, SIMULATED_CLUSTER_CONF):
        yield spark


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_lease_counts_use_pushdown_column_pruning_and_codegen(
    spark, sample_dir, plan_of
):
    counts = Ledger.open(spark, sample_dir, DEFAULT_AS_OF).lease_counts
    lease_scan = re.search(
        r"leases\.parquet.*?ReadSchema: [^\n]*", plan_of(counts, "formatted"), re.S
    )[0]
    assert "EqualTo(period_end,2024-02-29)" in lease_scan
    assert not re.search("remarks|expiry_date|received_at", lease_scan)
    counts.collect()
    assert re.search(r"\*\(\d+\) Filter .*StartsWith", plan_of(counts))


@pytest.fixture
def lease_scans_of(monkeypatch, plan_of):
    """Return a function that finds the `leases` scans in the plans of a query result and its intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df, "formatted"))
        original_write(writer, *args, **kwargs)

    def find_lease_scans(result_df):
        return re.findall(
            r"/leases\.parquet.*?ReadSchema",
            "".join([*plans, plan_of(result_df, "formatted")]),
            re.S,
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return find_lease_scans


def test_close_readiness_scans_leases_once_without_broadcast_joins(
    cluster, awkward_dir, lease_scans_of
):
    assert len(lease_scans_of(audit_queries.close_readiness(cluster, awkward_dir))) == 1


def test_late_exports_scan_leases_once_to_count_and_once_to_store(
    spark, awkward_dir, lease_scans_of
):
    assert (
        len(lease_scans_of(plan_queries.late_export_adjustments(spark, awkward_dir)))
        == 2
    )


class TestSeveralMonths:
    def test_hot_keys_are_detected_once_and_prior_detail_is_not_materialized(
        self, spark, tables_of, plan_of, monkeypatch
    ):
        ledger = Ledger(tables_of(**example.INPUTS), [FEB, MAR, APR])
        detection_calls = []
        # Every hot key detection calls task_count; returning 1 means that no key is considered hot.
        monkeypatch.setattr(
            joins, "task_count", lambda session: detection_calls.append(session) or 1
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
            assert "/prior_detail.parquet" in plan_of(ledger.detail, "formatted")
        assert len(detection_calls) == 1

    def test_counts_are_written_once_when_no_workbook_has_been_merged(
        self, tables_of, store, monkeypatch
    ):
        tables = tables_of(**example.INPUTS)
        written_columns = []
        original_write = DataFrameWriter.parquet

        def record_columns_and_write(writer, *args, **kwargs):
            written_columns.append(writer._df.columns)
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_columns_and_write)
        close.backfill(tables, store, counts=close.count_stored_exports(tables))
        assert sum("brand_key" in columns for columns in written_columns) == 1

    def test_matches_month_by_month_runs_for_null_duplicate_and_hot_keys(
        self, cluster, tables_of
    ):
        fee = {"source_key": "a", "description": "Fee", "quantity": 2}
        charges = [
            *[fee] * 30,
            *({**fee, "source_key": key} for key in ("b", "b", "c", None)),
            {**fee, "quantity": -1},
        ]
        codes = ["a_Fee", "a_Fee", "b_Fee", "b_Fee", "gone", None, None]
        tables = tables_of(
            extra_items=[
                {**charge, "period_end": month}
                for charge in charges
                for month in (FEB, MAR)
            ],
            prices=[
                {"type_code": code, "price": index or None}
                for index, code in enumerate(codes)
            ],
            prior_detail=[
                {"type_code": code, "period_end": JAN, "quantity": 1} for code in codes
            ],
            corrections=[
                {"type_code": "c_Fee", "quantity": 7, "price": 3},
                {"type_code": None, "quantity": 1},
            ],
        )
        with settings(cluster, {"spark.sql.shuffle.partitions": "4"}):
            february = Ledger(tables, [FEB])
            march = Ledger(
                tables,
                [MAR],
                materialize(detail.carry_forward_by_code(february.reviewed)),
            )
            assert to_multiset(Ledger(tables, [FEB, MAR]).detail) == to_multiset(
                february.detail
            ) + to_multiset(march.detail)


class TestRecount:
    @staticmethod
    def leases(spark, origin, *exports):
        """Build leases where each export has a duplicated contract, a second contract and a row of nulls."""
        contracts = [
            *[("1", "Mall", "Active", "Europe")] * 2,
            ("2", "Shop", origin, None),
            (None,) * 4,
        ]
        rows = [
            (*export, *contract, origin) for export in exports for contract in contracts
        ]
        return spark.createDataFrame(rows, catalog.LEASES.schema)

    def test_incremental_update_matches_full_recount(self, cluster, tables_of):
        rule_pairs = [
            ("a", "c"),
            ("b", "c"),
            *((f"key{i}", f"brand{i}") for i in range(500)),
        ]
        tables = tables_of(
            split_rules=[
                {"source_key": source, "target_key": target, "id_prefixes": ["1"]}
                for source, target in rule_pairs
            ]
        )
        stored_leases = self.leases(
            cluster,
            "stored",
            *((FEB, key) for key in "abcd"),
            (MAR, "a"),
            (FEB, None),
            (None, "a"),
        )
        export_markers = cluster.createDataFrame(
            [(FEB, key) for key in "ade"], "period_end date, source_key string"
        )
        exports = joins.union_by_name(
            self.leases(cluster, "workbook", (FEB, "a"), (FEB, "e")), export_markers
        )
        rules = tables["split_rules"]
        actual = counting.update_lease_counts(
            counting.count_leases_by_export(stored_leases, rules), exports, rules
        )
        expected = counting.count_leases_by_brand(
            replace_exports(stored_leases, exports), rules
        )
        assert to_multiset(
            actual.groupBy(*counting.COUNT_KEY).sum("quantity")
        ) == to_multiset(expected)

    def test_brand_shared_by_many_clients_has_one_row_per_count_key(
        self, spark, tables_of
    ):
        keys = [str(i) for i in range(50)]
        tables = tables_of(
            split_rules=[
                {"source_key": key, "target_key": "all", "id_prefixes": ["1"]}
                for key in keys
            ]
        )
        stored_leases = self.leases(spark, "stored", *((FEB, key) for key in keys))
        rules = tables["split_rules"]
        actual = counting.update_lease_counts(
            counting.count_leases_by_export(stored_leases, rules),
            stored_leases.limit(0),
            rules,
        )
        assert to_multiset(actual) == to_multiset(
            [(FEB, "all", "Active", "Europe", 100)]
        )


def test_expiry_schedule_pushes_down_latest_month_filter(
    spark, awkward_dir, lease_scans_of
):
    scans = lease_scans_of(lease_expiry_schedule(spark, awkward_dir))
    assert scans and all("EqualTo(period_end,2024-07-31)" in scan for scan in scans)


def test_lookup_joins_on_counts_share_shuffles(cluster, awkward_dir, plan_of):
    def count_shuffles(df):
        return plan_of(df).count("Exchange hashpartitioning")

    ledger = Ledger.open(cluster, awkward_dir)
    assert count_shuffles(ledger.lease_lines) - count_shuffles(ledger.row_counts) == 3


SKEWED_JOINS = {
    "split_tallied": lambda df, tables: split_tallied(df, tables["split_rules"], []),
    "split_brands": lambda df, tables: split_brands(df, tables["split_rules"]),
    "with_brand_keys": lambda df, tables: with_brand_keys(df, tables["split_rules"]),
    "name_customers": lambda df, tables: name_customers(
        df, customer_directory(tables["customer_map"])
    ),
    "without": lambda df, tables: joins.without(
        df, tables["customer_map"], ["source_key"]
    ),
    "full_outer_left": lambda df, tables: joins.skew_safe_full_outer_join(
        df, tables["customer_map"], ["source_key"]
    ),
    "full_outer_right": lambda df, tables: joins.skew_safe_full_outer_join(
        tables["customer_map"], df, ["source_key"]
    ),
    "grouped_afterwards": lambda df, tables: joins.semi_join(
        df, tables["leases"], ["source_key"]
    ).distinct(),
    "with_group_figures": lambda df, tables: joins.with_group_figures(
        df, ["source_key"], count("*").alias("n")
    ),
}


@pytest.mark.parametrize("join", SKEWED_JOINS)
def test_hot_key_triggers_skew_join_optimization(cluster, awkward_dir, plan_of, join):
    skewed_df = cluster.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'bee', string(id)) AS source_key",
        "string(id) AS contract_id",
        "md5(string(id)) AS contract_name",
    )
    joined_df = SKEWED_JOINS[join](skewed_df, Tables(cluster, awkward_dir))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("words", [2, 2**20], ids=["overfull", "roomy"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_bloom_filtered_join_matches_plain_join(
    cluster, monkeypatch, plan_of, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = cluster.range(5000).selectExpr(
        "id", "nullif(string(id % 2000), '7') AS key"
    )
    right_df = cluster.range(100).selectExpr(
        "nullif(string(id % 80 * 30), '0') AS key", "id AS value"
    )
    actual = joins.bloom_filtered_join(left_df, right_df, ["key"], how)
    assert to_multiset(actual) == to_multiset(left_df.join(right_df, "key", how))
    assert "filter_bits" in plan_of(actual)


@pytest.mark.parametrize("words", [2, 2**20], ids=["overfull", "roomy"])
def test_bloom_filtered_anti_join_matches_plain_anti_join(cluster, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = cluster.range(5000).selectExpr(
        "nullif(string(id % 2000), '7') AS key", "id"
    )
    right_df = cluster.range(100).selectExpr("nullif(string(id % 80 * 30), '0') AS key")
    assert to_multiset(
        joins.bloom_filtered_anti_join(left_df, right_df, ["key"])
    ) == to_multiset(left_df.join(right_df, "key", "left_anti"))


class TestLargeDetail:
    @staticmethod
    def inputs(spark, line_code_expr):
        month_expr = "add_months(DATE'2024-01-31', int(id % 7)) AS period_end"
        price_expr = "CAST(id / 8 AS decimal(18,4))"
        lookup_code_expr = "nullif(string(500 + id % 700), '600') AS type_code"
        line_exprs = (
            f"{line_code_expr} AS type_code",
            "'A' AS customer",
            "'Active' AS line_type",
            "id AS quantity",
        )
        return (
            spark.range(9000).selectExpr(month_expr, *line_exprs),
            spark.range(1500).selectExpr(
                month_expr,
                lookup_code_expr,
                "id AS lm_quantity",
                f"{price_expr} AS lm_price",
            ),
            spark.range(800).selectExpr(
                lookup_code_expr,
                "string(id) AS invoice_description",
                f"{price_expr} AS price",
            ),
        )

    def test_last_month_and_price_joins_share_one_shuffle(self, cluster, plan_of):
        detail_df = detail.build_detail(*self.inputs(cluster, "string(id % 1000)"))
        assert plan_of(detail_df).count("Exchange hashpartitioning") == 2

    def test_matches_plain_joins_for_hot_duplicate_and_null_keys(
        self, cluster, plan_of
    ):
        lines, last_month, prices = self.inputs(
            cluster, "if(id % 3 = 0, '501', nullif(string(id % 1000), '1'))"
        )
        joined_df = lines.withColumn("billing_date", col("period_end")).join(
            last_month, list(detail.MONTH_CODE_KEY), "full"
        )
        detail_df = detail.build_detail(lines, last_month, prices)
        assert to_multiset(detail_df.collect()) == to_multiset(
            detail.to_detail_rows(joined_df.join(prices, "type_code", "left")).collect()
        )
        assert "skew=true" in plan_of(detail_df)

    def test_compact_measures_keeps_only_non_derivable_totals(self, cluster):
        detail_df = detail.build_detail(*self.inputs(cluster, "string(id)"))
        edited_df = detail_df.withColumn(
            "total", when(~col("type_code").eqNullSafe("5"), col("total"))
        )
        assert to_multiset(
            detail.compact_measures(edited_df)
            .dropna(subset="stated")
            .select("type_code")
        ) == to_multiset([("5",)])
        assert to_multiset(
            detail.expand_measures(detail.compact_measures(edited_df)).select(
                edited_df.columns
            )
        ) == to_multiset(edited_df)


@pytest.mark.parametrize("query", [audit_sample, audit_queries.top_variances])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query(spark, awkward_dir)))


class TestSlicedWindows:
    @pytest.fixture
    def rows(self, cluster):
        return cluster.range(3000).selectExpr(
            "id", "if(id % 2 = 0, 0, id % 101) AS team", "id * 7919 % 13 AS score"
        )

    @pytest.mark.parametrize("later", [False, True])
    def test_adjacent_row_matches_lag_and_lead(self, rows, later):
        offset_fn = lead if later else lag
        expected = offset_fn(struct("score", "id")).over(
            Window.partitionBy("team").orderBy("score", "id")
        )
        actual = with_adjacent_row(rows, ["team"], ["score", "id"], later)
        assert to_multiset(actual.select("id", "neighbour")) == to_multiset(
            rows.select("id", expected)
        )

    def test_ranking_matches_plain_window_and_splits_hot_key_across_partitions(
        self, rows
    ):
        team_window = Window.partitionBy("team")
        ordered_window = team_window.orderBy(desc("score"), "id")
        score_sum = F.sum("score")
        expected = rows.select(
            "id",
            row_number().over(ordered_window),
            score_sum.over(ordered_window),
            score_sum.over(team_window),
        )
        actual = (
            with_ranking(rows, ["team"], "score", ties=["id"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
        assert to_multiset(
            (row.id, row.place, row.running_sum, row.group_sum) for row in actual
        ) == to_multiset(expected)
        assert len({row.task for row in actual if row.team == 0}) >= 5
