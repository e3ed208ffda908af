"""Suggest a price for every billed code: the service's median price times the customer's median markup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    explode,
    expm1,
    lit,
    log1p,
    median,
    pmod,
    rint,
    trim,
)

from leasetally.functions.labels import ascii_lower, extract_service
from leasetally.operators.joins import skew_safe_join
from leasetally.operators.pricing import match_codes_to_customers
from leasetally.session import materialize

NUM_FOLDS = 5


def suggest_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each billed code's listed price and an out-of-fold price estimate.

    Codes are hashed into folds, and each fold's suggestions are learned from the other folds only. A mistyped
    price therefore cannot leak into its own estimate, and medians keep the other estimates robust to it.
    """
    code_features = _build_code_features(
        materialize(lines.select("type_code", "customer").distinct()), prices
    )
    train_df = (
        code_features.filter(col("listed_price") >= 0)
        .withColumn(
            "fold", explode(array_remove(lit(list(range(NUM_FOLDS))), col("fold")))
        )
        .select(
            "fold",
            "customer",
            "service",
            col("listed_price").cast("double").alias("price"),
        )
    )
    base_prices = materialize(
        train_df.groupBy("fold", "service").agg(
            _log_binned_median(col("price")).alias("level")
        )
    )
    fallbacks = (
        base_prices.filter(col("level") > 0)
        .groupBy("fold")
        .agg(_log_binned_median(col("level")).alias("fallback"))
    )
    markups = (
        train_df.join(base_prices, ["fold", "service"])
        .filter((col("price") > 0) & (col("level") > 0))
        .groupBy("fold", "customer")
        .agg(_log_binned_median(col("price") / col("level")).alias("markup"))
    )
    billed_codes = code_features.filter("billed").join(
        base_prices, ["fold", "service"], "left"
    )
    suggested_price = coalesce("level", "fallback", lit(0.0)) * coalesce(
        "markup", lit(1.0)
    )
    return skew_safe_join(
        skew_safe_join(billed_codes, markups, ["fold", "customer"]), fallbacks, ["fold"]
    ).select(
        "type_code",
        "listed_price",
        F.round(suggested_price, 4).alias("suggested_price"),
    )


def _build_code_features(billed_codes: DataFrame, prices: DataFrame) -> DataFrame:
    """Build features for billed customers' billed and listed codes, using the longest matching customer name."""
    codes = (
        billed_codes.select("type_code", lit(True).alias("billed"))
        .unionByName(prices.select("type_code", "price"), allowMissingColumns=True)
        .filter(col("type_code").isNotNull())
    )
    return materialize(
        match_codes_to_customers(codes, billed_codes)
        .groupBy("type_code")
        .agg(
            F.max("customer").alias("customer"),
            F.max("price").alias("listed_price"),
            bool_or("billed").alias("billed"),
        )
        .withColumns(
            {
                "service": ascii_lower(
                    trim(extract_service(col("type_code"), col("customer")))
                ),
                "fold": pmod(F.hash("type_code"), NUM_FOLDS),
            }
        )
    )


def _log_binned_median(value: Column) -> Column:
    """Aggregate to an approximate median, using a few thousand log-scale bins to bound memory usage."""
    return expm1(median(rint(log1p(value) * 1000)) / 1000)
