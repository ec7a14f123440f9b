"""Session helpers: a tuned session for local runs and the shared lake folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.cinelake.lake.root"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cinelake") -> SparkSession:
    """A session with adaptive execution, skew-join splitting, UTC time and a disk-backed state store.

    Streaming state (film-genre pairs, each person's latest credits document) can
    outgrow executor memory, so it lives in RocksDB rather than on the JVM heap.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.  Only
    when it is unset (a laptop or a unit test) do we create a local folder and
    register it as the checkpoint directory.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage that every executor can reach")
    local = tempfile.mkdtemp(prefix="cinelake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def lake_root(spark: SparkSession) -> str:
    """Root of the lake: ``spark.cinelake.lake.root`` or a folder in the shared checkpoint area."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/cinelake-lake"


def lake_for(spark: SparkSession, input_dir: str, scope: str) -> str:
    """Lake folder of one scope (zones, catalogue, a performer) built from one input folder.

    The folder is named by the input's path alone, so it stays the same as days land
    in the input.  Reruns replace the tables they write.
    """
    path = input_dir.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    return f"{lake_root(spark)}/{os.path.basename(path) or 'input'}-{digest}/{scope}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint area."""
    return f"{checkpoint_root(spark)}/cinelake-scratch/{purpose}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created in this run (never an input or a setting)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
