"""Reliable checkpoints in the folder the cluster names.

``DataFrame.checkpoint`` writes to the SparkContext's checkpoint folder.  When
a session carries ``spark.checkpoint.dir`` only as a SQL setting, that folder
is applied to the context; when neither is set, a clear error says what to
configure.  No folder is ever chosen here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, applied to its context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach: "
            "jobs that number rows and streaming upkeep checkpoint data there"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
