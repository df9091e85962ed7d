"""Spark session settings for the marketplace jobs.

Adaptive execution re-plans joins and partition counts from measured sizes
(broadcasting a join side only when its runtime size is below the threshold,
splitting skewed join partitions even at the cost of a later shuffle,
coalescing small shuffle partitions).
Times are wall-clock values with no zone, so the session zone is pinned to
UTC for any conversion Spark makes on the way.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even when the split costs one more shuffle after
    # the join (reports that group by order id right after joining on it).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication and join state is kept for every key (late rows
    # must count), so it lives in RocksDB on local disk rather than on the JVM
    # heap, and each commit uploads only the changed files to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tallyhouse",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the settings above (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(os.environ.get("TALLYHOUSE_LOG_LEVEL", "ERROR"))
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's shared checkpoint folder; ``fallback`` is used only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def size_shuffle_partitions(spark: SparkSession, root: str,
                            bytes_per_partition: int = 1 << 30) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the stored size of the input under ``root``.

    One shuffle partition per ``bytes_per_partition`` of stored (compressed)
    input, and never fewer than the cluster's default parallelism.  Adaptive
    execution can merge small shuffle partitions but never split a large one,
    so the count is sized for the largest shuffle; stages that shuffle less
    are coalesced at run time.  Returns the count it set.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path).getLength()
    count = max(spark.sparkContext.defaultParallelism, -(-size // bytes_per_partition))
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    return count
