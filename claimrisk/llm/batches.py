"""How much text Python workers get at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "8m"


def limit_batches(spark: SparkSession) -> None:
    """Let batches of rows for Python workers end at BATCH_BYTES, for the rest of the session.

    Batches of thousands of long documents would fill the memory of workers and executors.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
