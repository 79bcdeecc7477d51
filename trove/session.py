"""Session-level helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Where it is unset,
    a local session gets a fresh temporary folder, recorded both in the session
    conf and on the SparkContext; on a cluster that folder would not be shared, so
    an unset ``spark.checkpoint.dir`` is an error there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that the driver and all executors of {master} share")
        conf_dir = tempfile.mkdtemp(prefix="trove-work-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one run of a job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    Used where a plan would otherwise be recomputed with a different
    partition layout (positions derived from partition ids) or where lineage
    grows with an iterative loop.  ``checkpoint`` survives executor loss,
    unlike a local checkpoint.
    """
    work_dir(df.sparkSession)
    # the eager checkpoint runs one job to count and a second to write the
    # files; persisting first makes the second read the first one's blocks
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the work folder and read it back.

    For wide intermediate tables, which take a fraction of the room that
    :func:`cut_lineage` needs for them.
    """
    path = fresh_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
