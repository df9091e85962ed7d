"""Packing of documents into training sequences by the sum-of-squares rule.

A document goes to the open sequence, or a new one, after which the sum over
all gap sizes of the squared number of open sequences with that gap is
smallest.  That keeps gaps of every size at hand, so sequences end up full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_rows, pa_schema, read_table
from tallyhouse.llm.tokens import default_tokenizer, encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

#: Pieces packed together by one task: enough for a waste of about a thousandth.
PIECES_PER_TASK = 50_000


class SumOfSquaresPacker:
    """Places lengths one after another into sequences of ``capacity``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The number of the chosen sequence and the offset in it."""
        before = self.counts[length:]
        after = self.counts[:self.capacity - length + 1]
        # Growth of the sum when one sequence's gap shrinks by the length; a full one leaves the count.
        growth = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        growth[0] -= before[0] > 0
        left = int(growth.argmin())
        new = self.capacity - length
        if growth[left] <= (2 * self.counts[new] + 1 if new else 0):
            gap = left + length
            sequence = self.by_gap[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, left, sequence = self.capacity, new, self.made
            self.made += 1
        if left:
            self.by_gap[left].append(sequence)
            self.counts[left] += 1
        return sequence, self.capacity - gap


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The ids of every document with ``end_id`` after them, cut only where longer than ``capacity``.

    A missing text counts as empty and gives a piece of the end id alone.
    """
    end, width = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(rows: dict[str, list]) -> dict[str, list]:
        made = [(doc_id, at // width, at // 4, len(ids[at:at + width]) // 4, ids[at:at + width])
                for doc_id, own in zip(rows["doc_id"], encoder(tokenizer).encode(rows["text"]))
                for ids in [own + end] for at in range(0, len(ids), width)]
        return dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*made)))

    return map_rows(docs.select("doc_id", "text"), cut, PIECES)


def pack(pieces: DataFrame, tasks: int, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` from 1 to ``capacity``.

    Rows are dealt evenly to ``tasks`` tasks, each of which packs its own
    sequences, so no key can overload one.  A task takes its rows in batches,
    longest first in each, and keeps nothing but the open gaps between them.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, " \
             "sequence_id bigint, offset bigint"
    types = pa_schema(pieces.sparkSession, schema)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SumOfSquaresPacker(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            places = np.zeros((len(lengths), 2), dtype=np.int64)
            for row in np.argsort(-lengths, kind="stable").tolist():
                places[row] = packer.place(int(lengths[row]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1].copy())], schema=types)

    return pieces.repartition(tasks).mapInArrow(placed, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document as token pieces with their place in a training sequence, ids included.

    An empty table gives no rows; documents that share a doc_id are all packed.
    """
    tasks = -(-docs.count() // PIECES_PER_TASK) or 1
    return pack(token_pieces(docs, tokenizer, capacity, end_id), tasks, capacity)


def packed_document_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents and digest the ids of each piece."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return packed_documents(docs, tokenizer or default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
