"""Where jobs keep what they write when the caller names no location.

Jobs write to a folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Falls back to the context's checkpoint folder, then to a folder inside the warehouse
    directory (the cluster's shared table location) when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() can run, using the session's configured folder."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def store_root(spark: SparkSession, store: str | None = None) -> str:
    """Root folder for stored tables, models and audit rows."""
    if store:
        return store.rstrip("/")
    return f"{ensure_checkpoint_dir(spark)}/claimrisk"


def new_run_folder(root: str, name: str) -> str:
    """A fresh folder name for one run, so runs never overwrite each other."""
    return f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"
