"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "civicmart", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  A local
    session without it gets a private folder, made once per session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running civicmart jobs")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK_ROOTS:
        _LOCAL_WORK_ROOTS[key] = tempfile.mkdtemp(prefix="civicmart-")
        spark.sparkContext.setCheckpointDir(_LOCAL_WORK_ROOTS[key] + "/checkpoints")
    return _LOCAL_WORK_ROOTS[key]


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for one job under the shared work root; reruns reuse it."""
    return f"{work_root(spark)}/civicmart/{job}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job."""
    return f"{work_root(spark)}/civicmart/{job}/run-{uuid.uuid4().hex}"
