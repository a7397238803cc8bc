"""Session settings and the shared work folder.

Jobs read the work folder from ``spark.checkpoint.dir``: on a cluster that
names shared storage every executor can reach.  Only when it is unset on a
local master (tests, a laptop) do we create a private folder and register it.
"""
from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Duplicate JSON keys keep the last value, as the
# feeds' own producers do; without this, variant parsing drops such records.
JOB_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Sensible defaults for building a session from the command line.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    **JOB_CONF,
}


def build_session(master: str | None = None, app: str = "caratflow",
                  conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the defaults above."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the parsers depend on."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a private folder is created
    and registered as the checkpoint folder; on a cluster this is an error,
    since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="caratflow-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


__all__ = ["build_session", "apply_job_conf", "shared_dir", "new_run_dir"]
