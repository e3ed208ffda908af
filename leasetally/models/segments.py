"""Cluster clients by the status mix of their lease portfolios."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from leasetally.functions.labels import ACTIVE_STATUS
from leasetally.session import materialize, run_concurrently

STATUS_BY_SHARE_COLUMN = {
    "active_share": ACTIVE_STATUS,
    "future_share": "Future Possession",
    "closed_share": "Closed",
}
SHARE_COLUMNS = (*STATUS_BY_SHARE_COLUMN, "other_share")
NUM_SEGMENTS = 4
SEEDS = (1, 2, 3)
# A k-means run converges once no centroid moves by more than this distance.
TOLERANCE = 0.001


def compute_status_mix(leases: DataFrame) -> DataFrame:
    """Compute the share of each client's rows, across all months, with an active, future, closed or other status."""
    status = col("lease_status")
    conditions = [
        *(status == name for name in STATUS_BY_SHARE_COLUMN.values()),
        ~status.isin(*STATUS_BY_SHARE_COLUMN.values()),
    ]
    return (
        leases.filter(status.isNotNull())
        .groupBy("source_key")
        .agg(
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in zip(SHARE_COLUMNS, conditions)
            )
        )
    )


def segment_clients(leases: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each client's status mix and k-means `segment`, numbered by descending active share.

    K-means can converge to a poor local optimum, so the lowest-cost model from several seeds is used. The row
    solver, unlike the default, also handles fewer distinct points than clusters.
    """
    status_mix = materialize(compute_status_mix(leases))
    if status_mix.isEmpty():
        return status_mix.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(status_mix)
    estimators = [
        KMeans(k=num_segments, seed=seed, solver="row", tol=TOLERANCE) for seed in SEEDS
    ]
    models = run_concurrently(
        leases.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    return best_model.transform(features_df).select(
        *status_mix.columns, lit(segment_ids)[col("prediction")].alias("segment")
    )
