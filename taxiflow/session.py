"""Session defaults and the shared working folder for checkpoints and stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "taxiflow", **conf: str) -> SparkSession:
    """Build a session with the settings the jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All trip times are UTC; dates, hours and time text are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``. When the setting is absent and Spark runs in
    local mode (tests, a laptop), a fresh folder is made and recorded in the setting;
    on a cluster a missing setting is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and tables")
        root = tempfile.mkdtemp(prefix="taxiflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of a job; never reused."""
    root = shared_root(spark)
    path = os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its own file system, local or remote."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
