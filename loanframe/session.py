"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "loanframe") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


# Private work folders of local sessions started without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, intermediate tables and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, because there the
    local disk is the only storage every task can see.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    ctx_dir = sc.getCheckpointDir()
    root = conf_dir or _LOCAL_ROOTS.get(sc.applicationId) or ctx_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="loanframe-")
    if ctx_dir is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"
