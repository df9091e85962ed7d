"""Web archives and an audit that finds where two replicas of one differ.

Pages are written as WARC records.  An archive is a sequence of records, each at
its byte offset.  For an audit every record is hashed, and the hashes are joined
into a tree over ranges of offsets: a leaf covers 64 KiB, a node 16 nodes of the
level below, always in the order of their offsets.  Replicas are compared from
the roots down, and only below nodes that differ.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import pa_schema, stored

RECORDS = "archive string, offset bigint, record binary"

#: Bytes in a leaf, children of a node, and levels above the leaves.
LEAF, CHILDREN, LEVELS = 1 << 16, 16, 4


def warc_record(page_id: int, url: str | None, html: str | None, date: str) -> bytes:
    """A page as a WARC resource record; a missing page is an empty one."""
    body = (html or "").encode()
    target = "".join(c for c in url or "about:blank" if c.isprintable() and c != " ")
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\n"
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target}')}>\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {target}\r\n"
            f"Content-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    return head.encode() + body + b"\r\n\r\n"


def archive_pages(pages: DataFrame, date: str = "2020-01-01T00:00:00Z", size: int = 1 << 28) -> DataFrame:
    """WARC records of all pages: archive, offset, record.

    Each task writes archives of its own and begins another beyond ``size``
    bytes.  Repeated rows are repeated records; columns other than page_id, url
    and html are ignored.
    """
    types = pa_schema(pages.sparkSession, RECORDS)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, offset = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                names, offsets, made = [], [], []
                for row in batch.slice(at, 1000).to_pylist():
                    if offset >= size:
                        number, offset = number + 1, 0
                    names.append(f"pages-{part:05}-{number:05}.warc")
                    offsets.append(offset)
                    made.append(warc_record(row["page_id"], row["url"], row["html"], date))
                    offset += len(made[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(offsets, pa.int64()), pa.array(made, pa.binary())],
                    schema=types)

    return pages.select("page_id", "url", "html").mapInArrow(records, RECORDS)


def _digest(parts) -> F.Column:
    return F.sha2(F.array_join(parts, " "), 256)


def hash_tree(replica: DataFrame) -> DataFrame:
    """Hashes of all records and nodes: archive, level, node, hash.

    Records are on level -1 with their offset as node, leaves on level 0.  A
    missing record has the hash "missing"; of records at the same offset all
    count, whatever their order.
    """
    level = replica.select("archive", F.lit(-1).alias("level"), F.col("offset").alias("node"),
                           F.coalesce(F.sha2("record", 256), F.lit("missing")).alias("hash"))
    level = stored(level, "record-hashes")
    levels = level
    for number in range(LEVELS + 1):
        width = LEAF if number == 0 else CHILDREN
        # A node has at most CHILDREN children, a leaf the records that begin in its 64 KiB.
        level = (level.groupBy("archive", F.floor(F.col("node") / width).alias("above"))
                 .agg(F.array_sort(F.collect_list(F.struct("node", "hash"))).alias("below"))
                 .select("archive", F.lit(number).alias("level"), F.col("above").alias("node"),
                         _digest(F.transform("below", lambda b: F.concat_ws(":", b["node"], b["hash"]))).alias("hash")))
        levels = levels.union(level)
    return stored(levels, "hash-tree")


def compare_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas differ: archive, offset, status.

    Status is "changed", or "missing" or "extra" where only the first or only
    the second replica has a record at the offset.  Equal replicas give no rows.
    Both need the columns archive, offset and record.
    """
    trees = [hash_tree(replica) for replica in (first, second)]
    differing = None
    for level in range(LEVELS, -2, -1):
        a, b = (tree.where(F.col("level") == level).select("archive", "node", F.col("hash").alias(name))
                for tree, name in zip(trees, ("first", "second")))
        if differing is not None:
            above = F.floor(F.col("node") / (CHILDREN if level >= 0 else LEAF)).alias("above")
            a, b = (side.withColumn("above", above).join(differing, ["archive", "above"], "left_semi").drop("above")
                    for side in (a, b))
        found = stored(a.join(b, ["archive", "node"], "full").where(~F.col("first").eqNullSafe(F.col("second"))),
                       "differing")
        differing = found.select("archive", F.col("node").alias("above")).distinct()
    status = F.when(F.col("second").isNull(), "missing").when(F.col("first").isNull(), "extra").otherwise("changed")
    return found.select("archive", F.col("node").alias("offset"), status.alias("status")).distinct()
