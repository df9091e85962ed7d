"""Store loaded tables under one root and reopen them for later sessions.

Tables are written as Parquet folders named after the table, replacing what
was there.  Reopened tables are registered as temporary views by name so a
later session can query them with SQL as well.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import TABLE_NAMES
from tallyhouse.sources.readers import Tables, tables


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        base = checkpoint.rsplit("/", 1)[0] if checkpoint else None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output root")
    return "/".join([base.rstrip("/"), "tallyhouse", *parts])


def source_tag(source) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart."""
    name = str(getattr(source, "root", None) or os.fspath(source))
    return hashlib.sha1(name.encode()).hexdigest()[:12]


def write_table(df: DataFrame, root: str, name: str) -> str:
    path = f"{root.rstrip('/')}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return path


def new_version(root: str) -> str:
    """The path of a folder for a new version of what is kept under ``root``; later ones sort later."""
    return f"{root.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the latest one.  Earlier versions stay readable."""
    root, _, name = version.rpartition("/")
    # A folder for each version, so that it can be discarded with the version.
    spark.createDataFrame([(name,)], "version string").coalesce(1).write.parquet(f"{root}/published/{name}")


def discard(spark: SparkSession, version: str) -> None:
    """Delete a published version.  Only for a job that made it itself in the same run."""
    root, _, name = version.rpartition("/")
    # The mark goes first, so nobody finds a version that is half gone.
    for folder in (f"{root}/published/{name}", version):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def latest(spark: SparkSession, root: str) -> str:
    """The path of the latest published version under ``root``; an unfinished one doesn't count."""
    versions = (spark.read.schema("version string").option("recursiveFileLookup", "true")
                .parquet(f"{root.rstrip('/')}/published"))
    return f"{root.rstrip('/')}/{versions.agg(F.max('version')).first()[0]}"


def replace_table(df: DataFrame, root: str, *partitions: str) -> DataFrame:
    """Store a table as the latest version under ``root`` and read it back.

    A stopped run leaves the earlier version in place, and a rerun never appends.
    """
    version = new_version(root)
    df.write.partitionBy(*partitions).parquet(version)
    publish(df.sparkSession, version)
    return latest_table(df.sparkSession, root)


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of a table stored with ``replace_table``."""
    # Partition values stay the text they were stored as.
    before = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        return spark.read.parquet(latest(spark, root))
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", before)


def store_tables(spark: SparkSession, source, root: str | None = None,
                 names=TABLE_NAMES) -> DataFrame:
    """Write each loaded (typed) table under ``root`` by name, reopen it, register it as a view.

    Returns one row per table: ``table_name`` and ``rows``, the row count of
    the reopened table.  Writing again to the same root replaces the tables.
    """
    t = tables(spark, source)
    root = root or work_root(spark, "stored", source_tag(source))
    for name in names:
        write_table(t.table(name), root, name)
    reopened = Tables.at(spark, root)
    counts = []
    for name in names:
        df = reopened.raw(name)
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


# Reference SQL: the row count of each table, which the reopened tables must keep.
STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in TABLE_NAMES)
