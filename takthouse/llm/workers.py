"""Set up the executors' Python workers for text processing."""

from pyspark.sql import SparkSession

from takthouse.session import ship_package

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at a few megabytes, unless a size is already configured.

    Each batch is copied several times in transit, so with long texts Spark's default uses hundreds of megabytes per
    core. The batch size does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)
