"""Where jobs keep the files they write between steps.

Intermediate tables, stores and streaming checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting (a test or a laptop run) gets a temporary
folder; on a cluster a machine-local folder would be invisible to the other
executors, so there the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, or raise if none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyedflow-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; keyedflow writes its stores and "
            "checkpoints under that shared folder"
        )
    return path.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/keyedflow/{name}-{uuid.uuid4().hex[:12]}"
