"""Session settings the jobs rely on, and the shared work folder.

All jobs compute dates in UTC and keep key material out of plan text.  The
work folder is where jobs write intermediate tables to cut lineage; on a
cluster it is the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Plan text shows literal byte strings as 0x... hex; the HMAC pads are 64 bytes
# (128 hex digits) and AES keys 16 to 32 bytes.  Redact any literal that long.
REDACTION_REGEX = r"0x[0-9A-Fa-f]{32,}"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.redaction.string.regex": REDACTION_REGEX,
}


def cluster_settings(total_cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Settings for large inputs on a cluster with ``total_cores`` executor cores.

    Shuffles start wide (three partitions per core) and adaptive execution
    coalesces them toward ``target_partition_mb``; scans read splits of the same
    size; joins broadcast sides that measure under 64 MB at run time and split
    skewed partitions of sort-merge joins.  Streaming state lives in RocksDB
    with changelog checkpoints, so large per-window state stays off the heap
    and each micro-batch uploads only its changes.
    """
    mb = 1024 * 1024
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_mb * mb),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * mb),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * mb),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_mb * 2 * mb),
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "privlytics", **conf: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **SESSION_DEFAULTS, **conf}
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin UTC and plan redaction on an existing session.

    Dates of events and cohorts are UTC dates, so the session zone must be UTC
    whatever the cluster default is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.redaction.string.regex", REDACTION_REGEX)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session without it gets a private temporary folder; a cluster session
    without it is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="privlytics-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the work folder for one run of a job."""
    base = work_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
