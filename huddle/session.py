"""Where jobs keep intermediate and output data.

Jobs cut long lineage with ``DataFrame.checkpoint`` and write snapshots and
stream state under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  The folder is read from the session.  Only
a local-mode session without the setting (a test or a laptop run) gets a
fresh temporary folder; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints, snapshots and stream state"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="huddle-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/huddle/{name}-{uuid.uuid4().hex[:12]}"
