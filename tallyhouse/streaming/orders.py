"""Structured Streaming jobs over orders and lines that keep arriving.

Rows may repeat and may arrive days late, and lines may arrive before their
order.  Late rows must still count however late, so no watermark drops state:
deduplication and join state is kept per key in the state store, spread over
the shuffle partitions by key.  Each job keeps its progress in a checkpoint
folder, so a stop and restart resumes where it left off without losing or
repeating a row.

Each job runs the stream over what has arrived (``availableNow``) and returns
the stored result as a DataFrame; ``continuous=True`` returns the running
query instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.exact import line_value
from tallyhouse.functions.times import year_month
from tallyhouse.model import RAW_SCHEMAS
from tallyhouse.sources.readers import table_path, typed
from tallyhouse.session import DEFAULTS
from tallyhouse.sources.store import discard, latest, new_version, publish, source_tag, work_root

#: Keeps the state off the JVM heap, whatever session a job is given.
STATE_STORE = {key: value for key, value in DEFAULTS.items() if "stateStore" in key}


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def read_stream(spark: SparkSession, source: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder (or single Parquet file) as a stream of typed rows.

    A file stream source watches a folder for new files.  A table stored as a
    single file is addressed with a glob that matches exactly that file.
    """
    path = table_path(os.fspath(source), name)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed(name, reader.parquet(path))


def _root(spark: SparkSession, job: str, source, root: str | None) -> str:
    if root:
        return root
    # One state folder per job and input, so two inputs never share progress.
    return work_root(spark, "streams", job, source_tag(source))


def _run(spark: SparkSession, writer, continuous: bool) -> StreamingQuery | None:
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        query = writer.start()  # takes a copy of the settings
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if continuous:
        return query
    query.awaitTermination()
    return None


def _trigger(writer, continuous: bool, interval: str):
    return writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)


def stream_ingest_orders(spark: SparkSession, source, root: str | None = None, *,
                         max_files_per_trigger: int | None = None, continuous: bool = False,
                         interval: str = "1 minute"):
    """Append each new order, typed and cleaned, once to a stored table.

    Orders are deduplicated on ``order_id`` across all batches; the Parquet
    sink commits each batch's files atomically in its log, so a restarted
    batch never writes an order twice.  Returns the stored table.
    """
    root = _root(spark, "ingest_orders", source, root)
    out = f"{root}/orders"
    orders = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    writer = (orders.dropDuplicates(["order_id"]).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", f"{root}/checkpoint")
              .outputMode("append"))
    running = _run(spark, _trigger(writer, continuous, interval), continuous)
    return running if continuous else spark.read.parquet(out)


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


#: Results of the latest batches that a running stream keeps for readers that have them open.
KEPT_RESULTS = 10


def _publish_batches(root: str):
    """foreachBatch step: publish each result as a version and discard this run's old ones."""
    made: list[str] = []

    def publish_batch(batch: DataFrame, _: int) -> None:
        made.append(new_version(root))
        batch.coalesce(1).write.parquet(made[-1])
        publish(batch.sparkSession, made[-1])
        if len(made) > KEPT_RESULTS:
            discard(batch.sparkSession, made.pop(0))

    return publish_batch


def stream_order_status_counts(spark: SparkSession, source, root: str | None = None, *,
                               max_files_per_trigger: int | None = None,
                               continuous: bool = False, interval: str = "1 minute"):
    """Keep a stored count of distinct orders per status up to date.

    The count is a streaming aggregation over orders deduplicated on
    (status, order id); each batch emits the whole, small result (one row per
    status), as a new version of the stored table.  Readers find the last complete one.
    """
    root = _root(spark, "order_status_counts", source, root)
    out = f"{root}/result"
    orders = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    counts = (orders.select("order_status", "order_id")
              .dropDuplicates(["order_status", "order_id"])
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(_publish_batches(out))
              .option("checkpointLocation", f"{root}/checkpoint"))
    running = _run(spark, _trigger(writer, continuous, interval), continuous)
    return running if continuous else spark.read.parquet(latest(spark, out))


def _monthly_deltas(spark: SparkSession, source, max_files_per_trigger: int | None) -> DataFrame:
    """Per arriving batch: (year_month, value, counted order) rows to add to the result.

    Delivered orders and lines are each deduplicated, then joined stream to
    stream on ``order_id``: every (line, order) pair is emitted exactly once,
    whichever side arrives first.  A second join of the order with the first
    line seen for it emits each order once, the moment it first has a line,
    which is when it starts to count.
    """
    orders = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    lines = read_stream(spark, source, "order_lines", max_files_per_trigger)
    delivered = (orders.where(F.col("order_status") == "delivered")
                 .select("order_id", year_month("order_purchase_timestamp").alias("year_month"))
                 .dropDuplicates(["order_id"]))
    each_line = (lines.select("order_id", "order_item_id", line_value().alias("value"))
                 .dropDuplicates(["order_id", "order_item_id"]))
    first_line = lines.select("order_id").dropDuplicates(["order_id"])
    revenue = each_line.join(delivered, "order_id").select(
        "year_month", "value", F.lit(0).cast("long").alias("orders"))
    counted = first_line.join(delivered, "order_id").select(
        "year_month", F.lit(0).cast("decimal(12,2)").alias("value"),
        F.lit(1).cast("long").alias("orders"))
    return revenue.unionByName(counted)


def _merge_monthly(spark: SparkSession, root: str):
    """foreachBatch step: add a batch's deltas to the stored monthly totals.

    Totals are kept in two slots that alternate by batch id: batch n reads the
    slot batch n-1 wrote and overwrites the other one.  A batch that is run
    again after a failure therefore reads the same input and writes the same
    output.  The slots hold one row per month.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev_slot, slot = f"{root}/slot={(batch_id - 1) % 2}", f"{root}/slot={batch_id % 2}"
        deltas = (batch.groupBy("year_month")
                  .agg(F.sum("orders").alias("orders"), F.sum("value").alias("revenue")))
        if batch_id > 0 and _is_dir(spark, prev_slot):
            prev = spark.read.parquet(prev_slot).where(F.col("batch_id") == batch_id - 1)
            deltas = prev.select("year_month", "orders", "revenue").unionByName(deltas)
        totals = (deltas.groupBy("year_month")
                  .agg(F.sum("orders").cast("long").alias("orders"),
                       F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
                  .withColumn("batch_id", F.lit(batch_id).cast("long")))
        _overwrite(totals, slot)

    return merge


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored monthly totals written by ``stream_monthly_revenue``."""
    slots = [f"{root}/totals/slot={i}" for i in (0, 1) if _is_dir(spark, f"{root}/totals/slot={i}")]
    schema = "year_month string, orders bigint, revenue_brl decimal(20,2)"
    if not slots:
        return spark.createDataFrame([], schema)
    both = spark.read.parquet(*slots)
    latest = both.agg(F.max("batch_id")).first()[0]
    return (both.where((F.col("batch_id") == latest) & (F.col("orders") > 0))
            .select("year_month", "orders", F.col("revenue").alias("revenue_brl"))
            .orderBy("year_month"))


def stream_monthly_revenue(spark: SparkSession, source, root: str | None = None, *,
                           max_files_per_trigger: int | None = None,
                           continuous: bool = False, interval: str = "1 minute"):
    """Keep monthly delivered orders and revenue up to date as orders and lines arrive.

    Once every row has arrived the stored result equals the batch monthly
    revenue report over the whole tables.  Returns the latest stored totals.
    """
    root = _root(spark, "monthly_revenue", source, root)
    deltas = _monthly_deltas(spark, source, max_files_per_trigger)
    writer = (deltas.writeStream.outputMode("append")
              .foreachBatch(_merge_monthly(spark, f"{root}/totals"))
              .option("checkpointLocation", f"{root}/checkpoint"))
    running = _run(spark, _trigger(writer, continuous, interval), continuous)
    return running if continuous else monthly_totals(spark, root)


# Reference SQL over the raw tables for the final results, once everything has arrived.
def _final_sql():
    from tallyhouse.plans.oracle import ORDERS_CTE
    from tallyhouse.plans.trends import MONTHLY_REVENUE_SQL

    ingest = f"WITH {ORDERS_CTE}\nSELECT * FROM o"
    status = (f"WITH {ORDERS_CTE}\nSELECT order_status, count(DISTINCT order_id) AS total_orders "
              "FROM o GROUP BY 1")
    return ingest, status, MONTHLY_REVENUE_SQL


STREAM_INGEST_ORDERS_SQL, STREAM_ORDER_STATUS_COUNTS_SQL, STREAM_MONTHLY_REVENUE_SQL = _final_sql()
