"""Anomaly detection for monthly billing lines, based on each code's billing history and ranked by monetary impact."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile,
    size,
    when,
)

from leasetally.functions.money import (
    PRICE_TYPE,
    line_total,
    coalesce_zero,
    round_money,
)
from leasetally.functions.periods import previous_month_end, month_index
from leasetally.operators.ordering import with_ranking
from leasetally.operators.pricing import with_price_stats

# Every past month contributes to a code's baseline, with a weight that decays exponentially down to a minimum.
MONTHLY_DECAY = 0.75
LATEST_WEIGHT = 100
LEAST_WEIGHT = 1
# A code is regular if it was billed in each of the last N months.
MIN_REGULAR_MONTHS = 6
# Outlier threshold in standard deviations, which are estimated from the interquartile range.
MAX_DEVIATIONS = 4
IQR_PER_STDDEV = 1.349
# Stable codes have zero spread, so changes within these tolerances are never flagged.
QUANTITY_TOLERANCE = 5
QUANTITY_TOLERANCE_RATIO = 0.25
PRICE_TOLERANCE_RATIO = 0.2


def compute_code_baselines(sheets: DataFrame, month: date) -> DataFrame:
    """Compute each code's weighted median quantity and price, and their tolerances, over all months before `month`."""
    history_df = (
        sheets.filter(col("period_end") <= previous_month_end(month))
        .filter(col("type_code").isNotNull() & (col("quantity") != 0))
        .groupBy("type_code", "period_end")
        .agg(
            F.min("customer").alias("customer"),
            F.sum("quantity").alias("quantity"),
            F.max("price").alias("price"),
        )
    )
    age_months = month_index(lit(month)) - month_index("period_end")
    weight = greatest(
        F.round(LATEST_WEIGHT * F.pow(MONTHLY_DECAY, age_months - 1)), lit(LEAST_WEIGHT)
    ).cast("int")
    qty_quartiles, price_quartiles = (
        percentile(name, [0.25, 0.5, 0.75], weight) for name in ("quantity", "price")
    )
    iqr_scale = MAX_DEVIATIONS / IQR_PER_STDDEV
    return history_df.groupBy("type_code").agg(
        F.min("customer").alias("past_customer"),
        count("*").alias("months_billed"),
        (count_if(age_months <= MIN_REGULAR_MONTHS) == MIN_REGULAR_MONTHS).alias(
            "regular"
        ),
        qty_quartiles[1].alias("usual_quantity"),
        price_quartiles[1].cast(PRICE_TYPE).alias("usual_price"),
        greatest(
            iqr_scale * (qty_quartiles[2] - qty_quartiles[0]),
            QUANTITY_TOLERANCE_RATIO * F.abs(qty_quartiles[1]),
            lit(QUANTITY_TOLERANCE),
        ).alias("quantity_slack"),
        greatest(
            iqr_scale * (price_quartiles[2] - price_quartiles[0]),
            PRICE_TOLERANCE_RATIO * F.abs(price_quartiles[1]),
        ).alias("price_slack"),
    )


def detect_anomalous_lines(
    lines: DataFrame, prices: DataFrame, sheets: DataFrame, month: date
) -> DataFrame:
    """Flag codes in the month's lines that deviate from their baselines, and regular codes that are missing.

    `at_stake` is the absolute difference between the code's billed and baseline totals; `place` ranks it, largest first.
    """
    current_df = lines.groupBy("type_code").agg(
        F.min("customer").alias("customer"), F.sum("quantity").alias("quantity")
    )
    joined_df = with_price_stats(current_df, prices).join(
        compute_code_baselines(sheets, month), "type_code", "full"
    )

    has_lines = col("quantity").isNotNull()
    quantity_delta = col("quantity") - col("usual_quantity")
    price_delta = col("listed_price") - col("usual_price")
    alert_rules = {
        "quantity_high": quantity_delta > col("quantity_slack"),
        "quantity_low": -quantity_delta > col("quantity_slack"),
        "price_high": price_delta > col("price_slack"),
        "price_low": -price_delta > col("price_slack"),
        "price_lost": has_lines
        & col("listed_price").isNull()
        & (col("usual_price") > 0),
        "priced_twice": (col("price_rows") > 1)
        & (col("unit_charge") != col("listed_price")),
        "large_new_code": col("months_billed").isNull()
        & (F.abs("quantity") > QUANTITY_TOLERANCE),
        "regular_code_missing": ~has_lines & col("regular"),
    }
    baseline_total = line_total(
        col("usual_quantity").cast("decimal(19,1)"), "usual_price"
    )
    alerts_df = joined_df.select(
        lit(month).alias("period_end"),
        coalesce("customer", "past_customer").alias("customer"),
        "type_code",
        array_compact(
            array(*(when(condition, name) for name, condition in alert_rules.items()))
        ).alias("reasons"),
        coalesce_zero("quantity").alias("quantity"),
        "usual_quantity",
        col("listed_price").alias("price"),
        "usual_price",
        round_money(F.abs(line_total(price="unit_charge") - baseline_total)).alias(
            "at_stake"
        ),
    ).filter(size("reasons") > 0)
    return with_ranking(
        alerts_df, ["period_end"], "at_stake", ties=["type_code"]
    ).select("place", *alerts_df.columns)
