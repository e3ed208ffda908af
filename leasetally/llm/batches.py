"""Size limit for the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import DataFrame

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at `BATCH_BYTES` unless a limit is already set, and return `df` unchanged.

    The default allows 64 MB per batch, and a task holds several copies of a batch, all outside the JVM heap.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df
