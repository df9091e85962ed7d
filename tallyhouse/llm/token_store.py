"""A store of token ids from which any single token can be read without decoding its neighbours.

Ids are cut into chunks of eight bits, lowest first.  Level 0 holds the first
chunk of every id, level 1 the second chunk of the ids that have one, and so
on.  A bitmap beside each level marks the ids that go on to the next level, and
a rank directory counts the marks before each 512 ids, so the place of an id on
the next level takes one lookup and one short count.

The store is a Parquet folder of segments.  A row holds whole documents in
ascending doc_id order and their codes:

``codes`` = number of levels (uint32), then for each level its length n
(uint32), n chunk bytes, ceil(n/8) bitmap bytes (lowest bit first) and
ceil(n/512) counts (uint32); all little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import new_folder, pa_schema, read_table
from tallyhouse.llm.tokens import default_tokenizer, encoder

BLOCK = 512

SEGMENTS = ("part int, segment int, part_start bigint, n_tokens bigint, "
            "doc_ids array<bigint>, lengths array<bigint>, codes binary")


def encode_ids(ids: np.ndarray) -> bytes:
    """The directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], np.asarray(ids, dtype="<u4")
    while len(rest):
        more = rest > 0xFF
        ends = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype="<u4")
        ranks = np.concatenate([[0], np.cumsum(ends)[:-1]]).astype("<u4")
        levels += [np.uint32(len(rest)).tobytes(), (rest & 0xFF).astype("u1").tobytes(),
                   np.packbits(more, bitorder="little").tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    return b"".join([np.uint32(len(levels) // 4).tobytes(), *levels])


def _levels(codes: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Views of each level's chunks, bitmap and rank directory; nothing is decoded."""
    at, levels = 4, []
    for _ in range(int(np.frombuffer(codes, "<u4", 1)[0])):
        n = int(np.frombuffer(codes, "<u4", 1, at)[0])
        marks, blocks = -(-n // 8), -(-n // BLOCK)
        levels.append((np.frombuffer(codes, "u1", n, at + 4),
                       np.frombuffer(codes, "u1", marks, at + 4 + n),
                       np.frombuffer(codes, "<u4", blocks, at + 4 + n + marks)))
        at += 4 + n + marks + 4 * blocks
    return levels


def decode_ids(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, "<u4")
    for chunks, marks, _ in reversed(_levels(codes)):
        here = chunks.astype("<u4")
        if len(ids):
            here[np.unpackbits(marks, count=len(chunks), bitorder="little").view(bool)] |= ids << 8
        ids = here
    return ids


def id_at(codes: bytes, position: int) -> int:
    """The id at a position of a segment, read through the rank directories."""
    value, shift = 0, 0
    for chunks, marks, ranks in _levels(codes):
        value |= int(chunks[position]) << shift
        byte, bit = divmod(position, 8)
        if not marks[byte] >> bit & 1:
            break
        first = position // BLOCK * BLOCK // 8
        before = int.from_bytes(marks[first:byte].tobytes(), "little").bit_count()
        position = int(ranks[position // BLOCK]) + before + (int(marks[byte]) & (1 << bit) - 1).bit_count()
        shift += 8
    return value


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      segment_tokens: int = 1 << 20) -> None:
    """Encode ``text`` of every document, add ``end_id`` and store the ids in doc_id order.

    A missing text counts as empty, so its document holds the end id alone.
    Documents that share a doc_id are all kept, in the order of their texts.
    Other columns are ignored.  ``segment_tokens`` is the size at which a
    segment is closed; a longer document makes a longer segment.
    """
    types, end = pa_schema(docs.sparkSession, SEGMENTS), np.uint32(end_id).tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        start = number = 0
        ids, docs_in, lengths = [], [], []

        def row() -> pa.RecordBatch:
            codes = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            values = (part, number, start, sum(lengths), docs_in, lengths, codes)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, types)], schema=types)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500).to_pydict()
                for doc_id, own in zip(some["doc_id"], encode(some["text"])):
                    ids += [own, end]
                    docs_in.append(doc_id)
                    lengths.append(len(own) // 4 + 1)
                if sum(lengths) >= segment_tokens:
                    yield row()
                    start, number = start + sum(lengths), number + 1
                    ids, docs_in, lengths = [], [], []
        if docs_in:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(path))


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``first``, the number of ids stored before each."""
    store = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each partition that was written, so both the window and the broadcast are small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return store.join(F.broadcast(parts), "part").withColumn("first", F.col("before") + F.col("part_start"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it), n_tokens, ids (little-endian uint32)."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    types = pa_schema(spark, schema)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = memoryview(decode_ids(row["codes"]).tobytes())
                lengths = np.array(row["lengths"], dtype="i8")
                starts = np.cumsum(lengths) - lengths
                own = [ids[4 * a:4 * (a + n)].tobytes() for a, n in zip(starts.tolist(), row["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(lengths),
                     pa.array(own, pa.binary())], schema=types)

    return _placed(spark, path).select("first", "doc_ids", "lengths", "codes").mapInArrow(documents, schema)


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole store; only the segment that holds it is fetched."""
    row = (_placed(spark, path)
           .where((F.col("first") <= position) & (position < F.col("first") + F.col("n_tokens")))
           .select("first", "codes").first())
    if row is None:
        raise IndexError(position)
    return id_at(bytes(row["codes"]), position - row["first"])


def stored_token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Store the ids of all documents and digest each document's ids as read back."""
    path = new_folder(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents", "doc_id", "text"), path,
                      tokenizer or default_tokenizer())
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
