"""Where jobs keep the tables they write when the caller names no location.

Jobs write into the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach, so a written table also cuts lineage and survives the
loss of an executor. Each run takes a fresh sub-folder and never deletes one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_local_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder.

    Only a local-mode session without the setting gets a fresh folder of its own
    (a local session is its own cluster); a cluster session must name one.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY)
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
    if sc.applicationId not in _local_folders:
        folder = tempfile.mkdtemp(prefix="ridelens-")
        sc.setCheckpointDir(folder)
        _local_folders[sc.applicationId] = folder
    return _local_folders[sc.applicationId]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ridelens/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, lineage cut.

    For small intermediates read by several branches of one plan: the rows survive
    the loss of the executors that computed them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
