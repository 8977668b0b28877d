"""Session helpers: the shared work folder and a session builder for command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, or None when unset."""
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(CHECKPOINT_KEY, None)
        except Exception:
            value = None
    return value or None


_LOCAL_FALLBACK: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Root folder for written tables, checkpoints and stream state.

    On a cluster this is ``spark.checkpoint.dir`` (a shared, fault-tolerant folder). Only when the
    session has none - a local test run - a fresh scratch folder is made once per session and
    registered as the checkpoint directory.
    """
    value = configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all machines of the cluster share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
        _LOCAL_FALLBACK[key] = path
    return _LOCAL_FALLBACK[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/tidewater/{job}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "tidewater", master: str | None = None) -> SparkSession:
    """Session for command-line runs: AQE on, UTC, UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
