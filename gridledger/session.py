"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gridledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Only a local-mode session without that setting gets a fresh
    folder of its own, which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return local_path(configured.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="gridledger-")
    sc.setCheckpointDir(folder)
    return local_path(sc.getCheckpointDir().rstrip("/"))


def local_path(path: str) -> str:
    """``file:/x`` and ``file:///x`` URIs as plain local paths; others unchanged."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
