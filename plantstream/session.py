"""Session settings and shared scratch folders.

Jobs that stage data, checkpoint streams or write intermediate tables put them
under the folder Spark names in ``spark.checkpoint.dir`` - on a cluster that is
a shared, fault-tolerant file system visible to every executor.  Only when the
setting is missing (local runs and tests) is a private temporary folder made
and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All day and hour boundaries in this library are UTC unless a zone is given."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            root = tempfile.mkdtemp(prefix="plantstream-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of one job."""
    return f"{checkpoint_root(spark)}/plantstream/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder under the shared checkpoint
    folder and return it read back: cuts the lineage, and later passes read
    columnar files instead of recomputing ``df``."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
