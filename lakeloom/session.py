"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, total_cores: int,
               partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans split into ``partition_bytes`` pieces. Shuffles start with about
    ``partition_bytes`` of input per partition, three partitions per core at
    least; adaptive execution then coalesces small partitions and splits skewed
    ones, so a key holding a large share of rows is spread over several tasks.
    """
    shuffle = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(app_name: str = "lakeloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs pin the session time zone to UTC so epoch conversions and day
    arithmetic do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the cluster's shared checkpoint directory.

    Jobs that store tables, checkpoints or stream state put them here. The
    root is ``spark.checkpoint.dir`` as configured (stable across sessions,
    so a rerun replaces what an earlier run stored). When only the
    SparkContext has a checkpoint folder, its parent is used (Spark adds a
    per-application subfolder). When neither is set, a local run gets a fresh
    local folder; on a cluster, whose machines would not see it, that is an
    error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    elif sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    elif not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        root = tempfile.mkdtemp(prefix="lakeloom-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        sc.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    return shared_dir(spark, *parts, uuid.uuid4().hex[:12])


def stream_dir(spark: SparkSession, name: str, source_path: str) -> str:
    """Where the stream ``name`` keeps its table and checkpoint for a source; the same each time, so that it resumes."""
    return shared_dir(spark, "streams", name, hashlib.sha256(source_path.encode()).hexdigest()[:16])


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder and read it back.

    Used where a plan would otherwise be recomputed from an expensive input
    (several actions over the same aggregate, or a sampling pass before a
    range partitioning). Writing a Parquet table computes ``df`` once (an
    eager RDD checkpoint of an unpersisted plan computes it twice), and the
    result lives on shared storage, so a lost executor does not force
    recomputation from the raw input.
    """
    path = fresh_dir(df.sparkSession, "staged")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
