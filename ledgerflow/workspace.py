"""Where intermediate and pipeline tables live.

Jobs that stage data or keep progress write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so that a lost executor never
takes state with it. A local session without that setting gets a fresh
scratch folder, which is only suitable for tests and laptops.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing on a local master."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pipeline state must live on storage "
            "shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/ledgerflow/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark would use for it; local paths have none.

    Code on executors that opens files without Spark then reaches the same place.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder)
    return whole.toUri().getPath() if whole.toUri().getScheme() == "file" else whole.toString()
