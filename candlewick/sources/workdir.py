"""Shared working folders for jobs that keep state between steps.

Stateful jobs (streams, staged rewrites) keep their tables and checkpoints
under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the context's checkpoint directory).  Only a
session that runs on a single machine may do without: it gets a new temporary
folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when a cluster session has none configured."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", sc.master):
        root = tempfile.mkdtemp(prefix="candlewick-")
    if not root:
        raise RuntimeError("no shared checkpoint folder: set spark.checkpoint.dir on the session")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/candlewick/{job}/{uuid.uuid4().hex}"


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
