"""Where jobs write their outputs when the caller does not name a place.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder checkpoints use), so every executor
can read them back. Only a local session without that setting gets a fresh
local folder, which this module then registers as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints, registered as the
    context's checkpoint folder so that ``DataFrame.checkpoint`` can use it."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get(CONF_KEY, None) or spark.sparkContext.getConf().get(CONF_KEY, None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CONF_KEY} to a folder shared by the cluster; job outputs and "
            "checkpoints are written there"
        )
    root = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, under the shared root."""
    return f"{shared_root(spark)}/orderlake/{name}-{uuid.uuid4().hex[:12]}"
