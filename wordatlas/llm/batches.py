"""Limit the size of the Arrow batches that transfer text to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already set. Results are unaffected.

    Several copies of a batch are held off-heap at once, and Spark's default lets a batch of long
    texts grow to tens of megabytes. The setting is read at execution time, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
