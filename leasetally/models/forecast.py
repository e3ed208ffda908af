"""Forecast each customer's billings three months ahead.

Last month's bill is a poor forecast because it includes one-off charges and errors. Each code therefore uses its last
amount only if that is within a tolerance of its three-month median, and falls back to the median otherwise.
The tolerance and growth rate are tuned by backtesting from every earlier month whose actuals are known.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from leasetally.functions.money import sum_amount
from leasetally.functions.periods import get_latest_month, shift_months
from leasetally.insights.revenue import filter_billed_lines
from leasetally.session import materialize

HORIZON_MONTHS = 3
RECENT_MONTH_OFFSETS = (-2, -1, 0)
# Hyperparameter grid: the allowed relative deviation from the median, and the monthly growth rate.
TOLERANCES = tuple(map(Decimal, ("0.3", "0", "0.1", "0.2", "0.5", "1")))
GROWTH_RATES = tuple(
    map(
        Decimal,
        ("0", "-0.002", "0.002", "-0.005", "0.005", "-0.01", "0.01", "-0.02", "0.02"),
    )
)


def backtest_forecast(prior_detail: DataFrame) -> DataFrame:
    """Forecast the last three billed months from earlier ones, alongside the actuals and a last-bill baseline."""
    latest_month = get_latest_month(prior_detail)
    test_start = shift_months(latest_month, -HORIZON_MONTHS)
    train_cutoff = shift_months(latest_month, -2 * HORIZON_MONTHS)
    is_train = col("start") <= train_cutoff
    examples = materialize(
        _build_forecast_examples(prior_detail, is_train | (col("start") == test_start))
    )
    tolerance_idx, growth_idx = _select_hyperparameters(examples.filter(is_train))
    return examples.filter(col("start") == test_start).select(
        "customer",
        shift_months("start", col("months_ahead")).alias("period_end"),
        "actual",
        "baseline",
        _forecast(col("levels")[tolerance_idx], lit(GROWTH_RATES[growth_idx]))
        .cast("double")
        .alias("forecast"),
    )


def _build_forecast_examples(
    prior_detail: DataFrame, start_filter: Column
) -> DataFrame:
    """Return the actual amount and each tolerance's level per start month, customer billed in it and month ahead."""
    offset = col("offset")

    def billed_amount(month_offset: int) -> Column:
        return sum_amount(when(offset == month_offset, col("total")))

    code_amounts = (
        filter_billed_lines(prior_detail)
        .withColumn(
            "offset",
            explode(sequence(lit(RECENT_MONTH_OFFSETS[0]), lit(HORIZON_MONTHS))),
        )
        .withColumn("start", shift_months("period_end", -offset))
        .filter(start_filter)
        .groupBy("start", "customer", "type_code")
        .agg(
            billed_amount(0).alias("last"),
            sort_array(array(*map(billed_amount, RECENT_MONTH_OFFSETS)))[1].alias(
                "median"
            ),
            array(*(billed_amount(step + 1) for step in range(HORIZON_MONTHS))).alias(
                "later"
            ),
            array(*(bool_or(offset == month) for month in RECENT_MONTH_OFFSETS)).alias(
                "seen"
            ),
        )
    )
    last, median = col("last"), col("median")
    billed_flags = [
        bool_or(col("seen")[index]) for index in range(len(RECENT_MONTH_OFFSETS))
    ]

    def estimate_level(tolerance: Decimal) -> Column:
        robust_amount = when(
            F.abs(last - median) <= tolerance * F.abs(median), last
        ).otherwise(median)
        return when(least(*billed_flags), sum_amount(robust_amount)).otherwise(
            sum_amount(last)
        )

    return (
        code_amounts.groupBy("start", "customer")
        .agg(
            billed_flags[-1].alias("billed_at_start"),
            sum_amount(last).alias("baseline"),
            array(*map(estimate_level, TOLERANCES)).alias("levels"),
            array(
                *(sum_amount(col("later")[step]) for step in range(HORIZON_MONTHS))
            ).alias("actuals"),
        )
        .filter("billed_at_start")
        .select(
            "start",
            "customer",
            "baseline",
            "levels",
            posexplode("actuals").alias("position", "actual"),
        )
        .withColumn("months_ahead", col("position") + 1)
    )


def _select_hyperparameters(train_df: DataFrame) -> tuple[int, int]:
    """Return the tolerance and growth rate indices that minimise absolute error, or (0, 0) without training data."""
    best = (
        train_df.select("*", posexplode("levels").alias("tolerance_no", "level"))
        .select("*", posexplode(lit(list(GROWTH_RATES))).alias("growth_no", "growth"))
        .groupBy("tolerance_no", "growth_no")
        .agg(
            F.sum(F.abs(_forecast(col("level"), col("growth")) - col("actual"))).alias(
                "error"
            )
        )
        .orderBy("error", "tolerance_no", "growth_no")
        .first()
    )
    return (best.tolerance_no, best.growth_no) if best else (0, 0)


def _forecast(level: Column, growth_rate: Column) -> Column:
    return level * (1 + growth_rate * col("months_ahead"))
