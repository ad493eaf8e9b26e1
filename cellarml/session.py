"""Session settings and the shared folder used for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time arithmetic, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # stream state (request ids seen, open hourly windows) lives in RocksDB on
    # local disk and is checkpointed, instead of on the executor heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cellarml", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Calendar days and months in every job are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, job state and written tables.

    Taken from ``spark.checkpoint.dir`` as the session names it (or an
    existing ``setCheckpointDir``).  On a cluster the deployment must set it,
    since a machine-local folder is not visible to every executor; only in
    local mode, where one process is driver and executors, is a fresh local
    folder used when none is named.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # one process runs the driver and every executor, so a local folder is shared
        path = tempfile.mkdtemp(prefix="cellarml-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def local_path(uri: str) -> str:
    """The path behind a ``file:`` URI, for Python file APIs; other schemes are refused."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        raise ValueError(f"{uri} is not a file path")
    return uri
