"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORK_SUBDIR = "ratecraft"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ratecraft") -> SparkSession:
    """A local session configured the way the jobs expect a cluster session to be.

    On a cluster, build the session with the same SQL settings; only the master,
    memory and ``spark.checkpoint.dir`` (a shared folder) differ.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables.

    It lives inside the folder named by ``spark.checkpoint.dir`` so that every
    executor and a restarted driver see the same files. Only a local-mode
    session without that setting gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ratecraft-")
        sc.setCheckpointDir(root)
    return root.rstrip("/") + "/" + WORK_SUBDIR
