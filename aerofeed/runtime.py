"""Where jobs keep checkpoints and the tables they create.

Stream checkpoints, materialised intermediate results and tables that a job
creates for itself live under the session's ``spark.checkpoint.dir``, which
on a cluster names shared storage that survives the loss of any executor.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("aerofeed")

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Local fallback folders, one per Spark application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a new temporary folder is made and registered; on a cluster
    an unset folder is an error, because local disks do not survive.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="aerofeed-")
        log.warning("%s is unset; using the local folder %s", CHECKPOINT_CONF, _LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def new_location(spark: SparkSession, label: str) -> str:
    """A folder path that no other run uses, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/aerofeed/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored as Parquet under the checkpoint root and read back, which
    ends its lineage and gives later plans its true size."""
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_database(spark: SparkSession, label: str) -> str:
    """A new catalog database for tables that a job makes for itself, stored
    under the checkpoint root."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_location(spark, name)}'")
    return name
