"""Risk models trained on earlier months to predict lease exits and billing code corrections."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    log2,
    rint,
    to_json,
    when,
)

from leasetally.functions.labels import ACTIVE_STATUS
from leasetally.functions.money import coalesce_zero, sum_where
from leasetally.functions.periods import get_latest_month, month_index, shift_months
from leasetally.insights.lifecycle import (
    CONTRACT_KEY,
    contract_months,
    filter_consecutive_exports,
    filter_trackable_leases,
)
from leasetally.operators.detail import MONTH_CODE_KEY
from leasetally.operators.intake import EXPORT_KEY
from leasetally.operators.joins import skew_safe_join
from leasetally.session import materialize

# Features are hashed into a sparse vector of this size, so high-cardinality values cannot grow the model.
NUM_HASH_FEATURES = 4096
REGULARIZATION = 1e-4
MAX_ITERATIONS = 25


def score_exit_risk(leases: DataFrame) -> DataFrame:
    """Score the exit risk of contracts active in the month before the latest, and include the actual outcome.

    The features are the lease's months to expiry and its client's historical exit rate.
    """
    latest_month = get_latest_month(leases)
    next_month = shift_months("period_end", 1)
    # Clamp before aggregating, so that even an id shared by many leases has few distinct entries.
    months_to_expiry = _clamp(
        month_index("expiry_date") - month_index("period_end"), -2, 6
    )
    active_contracts = (
        contract_months(
            leases.withColumn("months_to_expiry", months_to_expiry), "months_to_expiry"
        )
        .filter(col("lease_status") == ACTIVE_STATUS)
        .select(
            "source_key",
            next_month.alias("period_end"),
            # Training examples need no id, and nulling it lets them aggregate into counts.
            when(next_month == latest_month, col("contract_id")).alias("contract_id"),
            (~col("status_after").eqNullSafe(ACTIVE_STATUS)).alias("left_active"),
            "months_to_expiry",
        )
    )
    example_counts = active_contracts.groupBy(active_contracts.columns).agg(
        count("*").alias("cases")
    )
    examples = materialize(
        filter_consecutive_exports(example_counts, filter_trackable_leases(leases))
    )

    history_window = (
        Window.partitionBy("source_key")
        .orderBy("period_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exit_count = sum_where(col("left_active"), "cases")
    total_count = F.sum("cases")
    # Smooth with a prior of 1 exit in 50 to keep a small client's rate near the typical rate.
    exit_rate = (F.sum(exit_count).over(history_window) + 1) / (
        F.sum(total_count).over(history_window) + 50
    )
    client_rates = examples.groupBy(*EXPORT_KEY).agg(
        rint(log2(exit_rate)).alias("client_rate")
    )
    scored = score_latest_month(
        skew_safe_join(examples, client_rates, EXPORT_KEY),
        ["months_to_expiry", "client_rate"],
        "left_active",
        latest_month,
    )
    return scored.select(*CONTRACT_KEY, "left_active", "risk")


def score_correction_risk(priced_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Score the correction risk of the latest month's codes, and include the actual outcome.

    The features are a code's pricing status, origin, duplicate flag, line type and number of prior corrections.
    """
    pricing_status = (
        when(count("invoice_description") == 0, "unlisted")
        .when(F.min("price") != F.max("price"), "conflicting")
        .when(F.max("price") == 0, "free")
        .otherwise("priced")
    )
    code_features = priced_lines.groupBy(*MONTH_CODE_KEY).agg(
        pricing_status.alias("pricing"),
        concat_ws("/", F.max("origin"), pricing_status, count("*") > 1).alias("shape"),
        F.min("line_type").alias("line_type"),
    )
    labels = corrections.select(
        *MONTH_CODE_KEY, lit(True).alias("corrected")
    ).distinct()
    history_window = (
        Window.partitionBy("type_code")
        .orderBy("period_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = concat_ws(
        "/",
        "pricing",
        _clamp(F.sum(col("corrected").cast("int")).over(history_window), 0, 2),
    )
    examples = materialize(
        code_features.join(labels, list(MONTH_CODE_KEY), "left")
        .fillna({"corrected": False})
        .withColumn("record", history)
    )
    scored = score_latest_month(
        examples.withColumn("cases", lit(1)),
        ["shape", "line_type", "record"],
        "corrected",
        get_latest_month(examples),
    )
    return scored.select("type_code", "corrected", "risk")


def score_latest_month(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    latest_month: Column,
) -> DataFrame:
    """Return the examples in `latest_month` with a `risk` score from a logistic regression trained on earlier months.

    All features are categorical, so the `cases` of identical examples are summed into weights before training.
    If the training set is empty or has only one class, every example gets the smoothed base rate.
    """
    train_df = materialize(
        examples.filter(col("period_end") < latest_month)
        .groupBy(*feature_cols, col(label_col).cast("double").alias("label"))
        .agg(F.sum("cases").alias("weight"))
    )
    test_df = examples.filter(col("period_end") == latest_month)
    total, positives = train_df.agg(
        coalesce_zero(F.sum("weight")),
        coalesce_zero(F.sum(col("weight") * col("label"))),
    ).first()
    if positives in (0, total):
        return test_df.withColumn("risk", lit((positives + 1) / (total + 2)))

    # Encode features as JSON strings so that null becomes a category of its own.
    encoded_cols = {
        f"{feature}_text": to_json(array(feature)) for feature in feature_cols
    }
    hasher = FeatureHasher(
        inputCols=list(encoded_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        train_df.withColumns(encoded_cols)
    )
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(test_df.withColumns(encoded_cols)).select(
        *test_df.columns, risk.alias("risk")
    )


def _clamp(value: Column, low: int, high: int) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)
