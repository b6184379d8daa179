"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_ROOT_CONF = "spark.layerlake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    wins. Only a local session without one gets a fresh temporary folder, so
    that tests run anywhere; a cluster session without one is an error rather
    than a silent machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="layerlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (bronze, silver, quarantine).

    ``spark.layerlake.root`` names it; otherwise a folder inside the shared
    checkpoint directory is used.
    """
    try:
        root = spark.conf.get(LAKE_ROOT_CONF)
    except Exception:
        root = None
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lake"


def tables_root(spark: SparkSession, data_dir: str) -> str:
    """Root folder for what is landed from one tables folder; the same for every job and run."""
    name = data_dir.rstrip("/")
    return f"{lake_root(spark)}/landed/{os.path.basename(name)}-{zlib.crc32(name.encode()):08x}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Like a checkpoint, this cuts the plan. The sizes that Spark then plans with are
    those of the files; behind a checkpoint they are estimates, which multiply with
    every join of a loop.
    """
    path = fresh_folder(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Hint a broadcast only after counting the side.

    Boundary sets, registries and snapshot lists are small and do not grow with
    the feature tables, but the count proves it at run time. Above the bound the
    plan falls back to a shuffled join, which AQE may still convert.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local path can be checked on disk."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def table_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
