"""Session helpers: a tuned local session for development and the shared work folder.

Jobs that persist intermediate tables (incremental ledgers, upsert targets, streaming
checkpoints) write them below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage (HDFS, S3, ABFS, ...) so that any executor can read
what another one wrote and a restarted job finds its state again.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job in this package assumes: UTC wall clock, ANSI casts, AQE with skew
# handling, and the RocksDB state store for streaming aggregations.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_local_dirs: dict[str, str] = {}


def build_session(master: str = "local[*]", app: str = "tallyflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the package defaults; used by the command line and by tests."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private temporary folder, since there is no cluster to share with.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        try:
            sc = spark.sparkContext
        except Exception:  # a remote session exposes no SparkContext: the setting is required
            sc = None
        base = sc.getConf().get(CHECKPOINT_CONF, None) if sc is not None else None
        if not base:
            if sc is None or not sc.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
            key = sc.applicationId
            if key not in _local_dirs:
                _local_dirs[key] = tempfile.mkdtemp(prefix="tallyflow-")
                sc.setCheckpointDir(os.path.join(_local_dirs[key], "rdd"))
            base = _local_dirs[key]
    return "/".join([base.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return shared_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")

