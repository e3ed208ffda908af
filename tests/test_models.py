"""Model tests: accuracy on held-out data, no data leakage, and handling of edge cases and sparse input."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from leasetally.functions.periods import month_range
from leasetally.models import forecast, prices, queries, risk, segments
from leasetally.plans.ledger import Ledger
from leasetally.sources.tables import Tables
from leasetally.statements import load_statement
from tests.support.tables import FEB, JAN, MAR, to_multiset, connect_duckdb

LATEST_PERIOD_END = date(2024, 7, 31)


def area_under_curve(scored_df, label_col):
    pdf = scored_df.toPandas()
    num_positives = pdf[label_col].sum()
    num_negatives = (~pdf[label_col]).sum()
    return (
        pdf.risk.rank()[pdf[label_col]].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def query_sql_statement(data_dir, statement_name, query):
    connection = connect_duckdb(data_dir)
    return (
        connection.sql(load_statement(statement_name)).query("stated", query).fetchall()
    )


class TestProjection:
    def test_matches_per_client_markov_chain(self, spark, awkward_dir):
        transitions = query_sql_statement(
            awkward_dir,
            "status_transitions",
            "SELECT from_status, to_status, step_share FROM stated",
        )
        latest_statuses_sql = f"SELECT source_key, list(lease_status) FROM stated WHERE period_end = '{LATEST_PERIOD_END}' GROUP BY 1"
        from_statuses = {transition[0] for transition in transitions}
        expected = []
        for client, statuses in query_sql_statement(
            awkward_dir, "contract_months", latest_statuses_sql
        ):
            counts = Counter(statuses)
            for month in range(1, 13):
                next_counts = Counter(
                    {
                        status: n
                        for status, n in counts.items()
                        if status not in from_statuses
                    }
                )
                for source, target, probability in transitions:
                    next_counts[target] += counts[source] * probability
                del next_counts[None]
                counts = next_counts
                expected.append(
                    (client, month, float(counts["Active"]), float(counts.total()))
                )
        assert to_multiset(
            queries.status_projection(spark, awkward_dir)
        ) == to_multiset(expected)

    def test_unseen_statuses_stay_constant_and_exiting_statuses_drop_to_zero(
        self, spark, tables_of
    ):
        lease_rows = [
            ("a", FEB, "1", "Closed"),
            ("a", MAR, "2", "Closed"),
            ("b", MAR, "1", "Active"),
        ]
        columns = ("source_key", "period_end", "contract_id", "lease_status")
        tables = tables_of(leases=[dict(zip(columns, row)) for row in lease_rows])
        assert to_multiset(
            queries.status_projection(spark, tables.folder)
        ) == to_multiset(
            (client, month, remaining, remaining)
            for client, remaining in [("a", 0.0), ("b", 1.0)]
            for month in range(1, 13)
        )


class TestForecast:
    def test_beats_naive_baseline_without_leaking_held_out_amounts(
        self, spark, sample_dir
    ):
        prior_detail = Tables(spark, sample_dir)["prior_detail"]
        result = forecast.backtest_forecast(prior_detail)
        error_exprs = [
            F.sum(F.abs(col(name) - col("actual"))).cast("double")
            for name in ("forecast", "baseline")
        ]
        forecast_error, baseline_error = result.agg(*error_exprs).first()
        assert forecast_error <= 0.9 * baseline_error

        perturbed_df = prior_detail.withColumn(
            "total", expr("if(period_end > '2023-10-31', 7, total)")
        )
        assert to_multiset(
            forecast.backtest_forecast(perturbed_df).drop("actual")
        ) == to_multiset(result.drop("actual"))

    def test_beats_naive_baseline_at_earlier_cutoffs(self, spark, sample_dir):
        prior_detail = Tables(spark, sample_dir)["prior_detail"]
        for cutoff in ("2023-01-31", "2023-05-31", "2023-09-30"):
            rows = forecast.backtest_forecast(
                prior_detail.where(col("period_end") <= cutoff)
            ).collect()
            forecast_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
            assert forecast_error < sum(abs(row.baseline - row.actual) for row in rows)

    def test_actual_and_baseline_match_monthly_revenue(self, spark, awkward_dir):
        revenue = {
            row[:2]: row[2]
            for row in query_sql_statement(
                awkward_dir, "monthly_revenue", "FROM stated"
            )
        }
        baseline_month, *held_out_months = month_range(
            date(2023, 9, 1), date(2023, 12, 1)
        )
        prior_detail = Tables(spark, awkward_dir)["prior_detail"].where(
            col("period_end") <= held_out_months[-1]
        )
        result = forecast.backtest_forecast(prior_detail).collect()
        assert to_multiset(row[:4] for row in result) == to_multiset(
            (customer, month, revenue.get((customer, month), 0), baseline)
            for (customer, billing_month), baseline in revenue.items()
            for month in held_out_months
            if billing_month == baseline_month
        )
        assert result and all(math.isfinite(row.forecast) for row in result)


class TestRisks:
    def test_exit_risk_meets_auc_threshold_without_leaking_latest_month(
        self, spark, sample_dir
    ):
        leases = Tables(spark, sample_dir)["leases"]
        scored_df = risk.score_exit_risk(leases)
        assert area_under_curve(scored_df, "left_active") >= 0.62

        perturbed_df = leases.withColumns(
            {
                "lease_status": expr(
                    f"if(period_end = '{LATEST_PERIOD_END}', 'Closed', lease_status)"
                ),
                "expiry_date": expr(
                    f"if(period_end = '{LATEST_PERIOD_END}', NULL, expiry_date)"
                ),
            }
        )
        assert to_multiset(
            risk.score_exit_risk(perturbed_df).drop("left_active")
        ) == to_multiset(scored_df.drop("left_active"))

    def test_correction_risk_meets_auc_threshold_without_leaking_latest_review(
        self, spark, sample_dir
    ):
        ledger = Ledger.open(spark, sample_dir)
        scored_df = queries.correction_risk(spark, sample_dir)
        assert area_under_curve(scored_df, "corrected") >= 0.75

        earlier_corrections = ledger.tables["corrections"].where(
            col("period_end") < LATEST_PERIOD_END
        )
        rescored_df = risk.score_correction_risk(
            ledger.priced_lines, earlier_corrections
        )
        assert to_multiset(rescored_df.drop("corrected")) == to_multiset(
            scored_df.drop("corrected")
        )

    def test_scores_every_edge_case_example(self, spark, awkward_dir):
        exits_sql = f"""SELECT source_key, contract_id, new_status IS DISTINCT FROM 'Active' FROM stated
            WHERE period_end = '{LATEST_PERIOD_END}' AND old_status = 'Active'"""
        corrections_sql = f"""SELECT DISTINCT type_code, c.entered_at IS NOT NULL
            FROM stated LEFT JOIN corrections c USING (period_end, type_code) WHERE period_end = '{LATEST_PERIOD_END}'"""
        for query, expected in {
            queries.lease_exit_risk: query_sql_statement(
                awkward_dir, "contract_steps", exits_sql
            ),
            queries.correction_risk: query_sql_statement(
                awkward_dir, "priced_lines", corrections_sql
            ),
        }.items():
            scored_rows = query(spark, awkward_dir).collect()
            assert to_multiset(row[:-1] for row in scored_rows) == to_multiset(expected)
            assert scored_rows and all(0 <= row.risk <= 1 for row in scored_rows)

    def test_risk_defaults_to_one_half_without_training_data(self, tables_of):
        lease = {"source_key": "a", "contract_id": "1", "lease_status": "Active"}
        leases = tables_of(
            leases=[{**lease, "period_end": month} for month in (FEB, MAR)]
        )["leases"]
        assert to_multiset(risk.score_exit_risk(leases)) == to_multiset(
            [("a", "1", False, 0.5)]
        )


class TestPriceSuggestions:
    def test_mostly_within_tolerance_and_independent_of_own_listed_price(
        self, spark, sample_dir
    ):
        ledger = Ledger.open(spark, sample_dir)
        suggestions = (
            prices.suggest_prices(ledger.lines, ledger.prices)
            .where("listed_price > 0")
            .collect()
        )
        assert (
            np.mean(
                [
                    abs(row.suggested_price / float(row.listed_price) - 1) <= 0.1
                    for row in suggestions
                ]
            )
            >= 0.7
        )

        is_target_code = col("type_code") == suggestions[0].type_code
        perturbed_prices = ledger.prices.withColumn(
            "price", when(is_target_code, 9999).otherwise(col("price"))
        )
        new_suggestion = (
            prices.suggest_prices(ledger.lines, perturbed_prices)
            .where(is_target_code)
            .first()
        )
        assert (new_suggestion.listed_price, new_suggestion.suggested_price) == (
            9999,
            suggestions[0].suggested_price,
        )

    def test_suggests_price_for_every_edge_case_code(self, spark, awkward_dir):
        result = queries.price_suggestion(spark, awkward_dir).collect()
        listed_prices_sql = "SELECT type_code, max(price) FROM stated LEFT JOIN prices USING (type_code) GROUP BY type_code"
        assert to_multiset(row[:2] for row in result) == to_multiset(
            query_sql_statement(awkward_dir, "billing_lines", listed_prices_sql)
        )
        assert all(0 <= row.suggested_price < math.inf for row in result)


class TestSegments:
    def test_four_segments_explain_at_least_half_the_variance(self, spark, sample_dir):
        clients = queries.client_segments(spark, sample_dir).toPandas()
        shares = clients[list(segments.SHARE_COLUMNS)]
        within_cluster_sse = (
            ((shares - shares.groupby(clients.segment).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert sorted(set(clients.segment)) == [0, 1, 2, 3]
        assert (
            within_cluster_sse <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
        )

    def test_handles_fewer_distinct_points_than_segments(self, tables_of):
        portfolios = {
            "a": ["Active", "active"],
            "b": ["Active", "Holdover", None],
            "c": ["Closed"],
            "d": [None],
        }
        leases = [
            {"source_key": key, "lease_status": status}
            for key, statuses in portfolios.items()
            for status in statuses
        ]
        assert to_multiset(
            segments.segment_clients(tables_of(leases=leases)["leases"])
        ) == to_multiset(
            [("a", 0.5, 0, 0, 0.5, 0), ("b", 0.5, 0, 0, 0.5, 0), ("c", 0, 0, 1, 0, 1)]
        )


def test_alerts_flag_each_injected_anomaly_and_rank_by_amount(spark, tables_of):
    quantity_history = {
        name: [20] * 6
        for name in (
            "steady",
            "jump",
            "slump",
            "dear",
            "cheap",
            "gone",
            "lost",
            "twice",
        )
    }
    quantity_history["lumpy"] = [5, 40, 10, 60, 20, 30]
    current_quantities = {name: 20 for name in quantity_history if name != "gone"} | {
        "steady": 22,
        "jump": 131,
        "slump": 3,
        "lumpy": 70,
        "new": 9,
    }
    current_prices = {
        name: 10 for name in [*quantity_history, "new"] if name != "lost"
    } | {"dear": 100, "cheap": 1}
    tables = tables_of(
        prior_detail=[
            {
                "type_code": f"c_{name}",
                "customer": "c",
                "period_end": month,
                "quantity": quantity,
                "price": 10,
            }
            for name, quantities in quantity_history.items()
            for month, quantity in zip(month_range(date(2023, 8, 1), JAN), quantities)
        ],
        extra_items=[
            {"source_key": "c", "description": name, "quantity": quantity}
            for name, quantity in current_quantities.items()
        ],
        prices=[
            {"type_code": f"c_{name}", "price": price}
            for name, price in [*current_prices.items(), ("twice", 10)]
        ],
    )
    alerts = (
        queries.unusual_line_alerts(spark, tables.folder).orderBy("place").collect()
    )
    assert [
        (row.place, row.type_code, row.reasons, row.at_stake) for row in alerts
    ] == [
        (1, "c_dear", ["price_high"], Decimal(1800)),
        (2, "c_jump", ["quantity_high"], Decimal(1110)),
        (3, "c_gone", ["regular_code_missing"], Decimal(200)),
        (4, "c_lost", ["price_lost"], Decimal(200)),
        (5, "c_twice", ["priced_twice"], Decimal(200)),
        (6, "c_cheap", ["price_low"], Decimal(180)),
        (7, "c_slump", ["quantity_low"], Decimal(170)),
        (8, "c_new", ["large_new_code"], Decimal(90)),
    ]


def test_code_last_billed_a_year_ago_is_price_checked_and_not_flagged_as_new(
    spark, tables_of
):
    prices = {"same": 10, "tenfold": 100}
    tables = tables_of(
        prior_detail=[
            {
                "type_code": f"c_{n}",
                "period_end": "2023-01-31",
                "quantity": 20,
                "price": 10,
            }
            for n in prices
        ],
        extra_items=[
            {"source_key": "c", "description": name, "quantity": 20} for name in prices
        ],
        prices=[
            {"type_code": f"c_{name}", "price": price} for name, price in prices.items()
        ],
    )
    alerts = queries.unusual_line_alerts(spark, tables.folder)
    assert to_multiset(alerts.select("type_code", "reasons")) == to_multiset(
        [("c_tenfold", ["price_high"])]
    )
