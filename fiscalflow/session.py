"""Session-level helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``). Each call gets its own
    sub-folder, so runs never collide."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return f"{base.rstrip('/')}/fiscalflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` so
    ``DataFrame.checkpoint()`` writes to the shared folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


#: Session setting: number of partitions the sheet table is dealt into when it
#: arrives as fewer splits than the cluster has cores, say as one small file.
INPUT_PARTITIONS = "spark.fiscalflow.inputPartitions"


# The long table holds about one row per year column of each sheet row, and
# the line-level reports shuffle partial aggregates of it. Measured on a
# 9.5 MB sheet table: the widest reports shuffled 90 to 100 MB in total,
# about ten times the compressed size of the sheets.
SHUFFLE_EXPANSION = 10
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Lookups and manifests below this size are broadcast; larger ones are shuffled.
BROADCAST_BYTES = 64 * 1024 * 1024


def recommended_settings(spark: SparkSession, sheets_path: str) -> dict[str, str]:
    """Session settings sized to the landed sheet table at ``sheets_path``:
    enough shuffle partitions that each holds about 128 MB of the largest
    report's shuffle (AQE coalesces the smaller shuffles), and the same
    advisory size for AQE. Reads only the storage's size summary."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(sheets_path)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path).getLength()
    partitions = max(spark.sparkContext.defaultParallelism, -(-size * SHUFFLE_EXPANSION // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    }
