"""Ordering helpers: top-n cuts and a distributed global row number.

``top_n`` is a sort followed by a limit, which Spark runs as a per-partition
top-n and a small merge, so it never gathers the input in one task.

``global_row_number`` numbers every row of a large input in a total order
without a single-partition window: the rows are range-partitioned and sorted,
each row gets its position inside its partition, and a per-partition offset
(one row per partition) turns that into a global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    return df.orderBy(*order).limit(n)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must be a total order of the rows.

    The sorted rows are checkpointed to the shared checkpoint folder first, so
    the partition counts and the rows they number come from one materialised
    copy even if a task is re-run.
    """
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset table is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + within + 1)
            .drop("_part", "_mono", "_off"))
