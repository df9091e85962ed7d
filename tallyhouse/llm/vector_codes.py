"""Compressing vectors to one short code per part, with codebooks learned by Lloyd's rounds.

Vectors are cut into equal parts, and each part's position has a codebook.  All
parts that a codebook entry stands for reside together, dealt to owners by
position, entry and a salt, so that no owner holds more than a bounded share of
even the most frequent entry.  Every round the owners sum up their members to
renew the entries and then look for each member's nearest entry.  Only the parts
whose entry changed are sent to new owners; the others stay where they are.
That needs a partitioning which outlives a round, hence the RDDs below.  Their
elements are whole blocks of parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import pa_schema, read_table, stored
from tallyhouse.llm.vectors import numbered_vectors, whole_numbers

#: Parts of a vector, entries of a codebook, and rounds of learning.
PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: Components count as whole multiples of one part in SCALE.
SCALE = 4096

#: Parts that an owner holds at most, about.
MEMBERS = 50_000

#: Parts of one owner: their vectors' row numbers, their numbers, and their squared distances to the entry.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry, the lowest among equals, and the squared distance."""
    distances = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in codebook])
    entries = distances.argmin(axis=0)
    return entries, distances[entries, np.arange(len(parts))]


def _split(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """The rows of some arrays for each distinct key."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for own in np.split(order, cuts):
        if len(own):
            yield int(keys[own[0]]), tuple(c[own] for c in columns)


def _assigned(position: int, rows: np.ndarray, parts: np.ndarray, codebook: np.ndarray,
              salts: int) -> Iterator[tuple[int, Block]]:
    """Blocks of parts by the owner of their nearest entry."""
    entries, distances = nearest_entries(parts, codebook)
    yield from _split((position * ENTRIES + entries) * salts + rows % salts, rows, parts, distances)


def by_owner(owner: int) -> int:
    """Deals owners to partitions in turn."""
    return owner


def _first_blocks(vectors: DataFrame, codebooks: list[np.ndarray], salts: int) -> RDD:
    """All parts, assigned to the first codebooks, before they are sent to their owners."""
    length = PARTS * codebooks[0].shape[1]
    schema = "owner bigint, rows binary, parts binary, distances binary"
    types = pa_schema(vectors.sparkSession, schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column("embedding"), length, SCALE)
            rows = batch.column("row").to_numpy()
            made = [(owner, *(a.tobytes() for a in block))
                    for position, parts in enumerate(np.split(values, PARTS, axis=1))
                    for owner, block in _assigned(position, rows, parts, codebooks[position], salts)]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*made), types)], schema=types)

    def block(row) -> tuple[int, Block]:
        rows, parts, distances = (np.frombuffer(row[c], "i8") for c in ("rows", "parts", "distances"))
        return row["owner"], (rows, parts.reshape(len(rows), -1), distances)

    return vectors.select("row", "embedding").mapInArrow(cut, schema).rdd.map(block)


def _renewed(members: RDD, codebooks: list[np.ndarray], salts: int) -> list[np.ndarray]:
    """Codebooks with each entry the mean of its members, rounded down; entries without members stay."""
    def sums(blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, np.ndarray]]:
        for owner, (_, parts, _) in blocks:
            yield owner // salts, np.append(parts.sum(axis=0), len(parts))

    renewed = [c.copy() for c in codebooks]
    # One row of numbers for each entry.
    for key, total in members.mapPartitions(sums).reduceByKey(np.add).collect():
        renewed[key // ENTRIES][key % ENTRIES] = total[:-1] // total[-1]
    return renewed


def _moved(members: RDD, codebooks: list[np.ndarray], salts: int) -> tuple[RDD, RDD]:
    """Members after a new look for their nearest entries, and what to keep of the computation.

    Blocks that changed their owner are shuffled; the others keep their partition.
    """
    def reassign(blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[bool, int, Block]]:
        own: dict[int, list[Block]] = {}
        for owner, block in blocks:
            own.setdefault(owner, []).append(block)
        for owner, found in own.items():
            rows, parts = (np.concatenate([b[i] for b in found]) for i in (0, 1))
            position = owner // salts // ENTRIES
            for now, block in _assigned(position, rows, parts, codebooks[position], salts):
                yield now == owner, now, block

    def chosen(staying: bool) -> Callable:
        return lambda blocks: ((owner, block) for stays, owner, block in blocks if stays == staying)

    looked = members.mapPartitions(reassign, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    resident = looked.mapPartitions(chosen(True), preservesPartitioning=True)
    migrating = looked.mapPartitions(chosen(False)).partitionBy(members.getNumPartitions(), by_owner)
    return resident.union(migrating), looked


def learn_codes(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn the codebooks and encode all vectors: row, code, error; and the codebooks.

    ``vectors`` has row, vec_id and embedding; all have the same length.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "row").select("embedding").limit(ENTRIES).toArrow()
    values = whole_numbers(first.column("embedding"), len(first.column("embedding")[0]), SCALE)
    codebooks = np.split(values, PARTS, axis=1)
    salts = -(-vectors.count() // MEMBERS)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members, kept = _first_blocks(vectors, codebooks, salts).partitionBy(tasks, by_owner), []
    for _ in range(ROUNDS):
        codebooks = _renewed(members, codebooks, salts)
        # The members just summed up came from the last round's look, which is not needed beyond this one.
        members, looked = _moved(members, codebooks, salts)
        kept.append(looked)
        if len(kept) > 2:
            kept.pop(0).unpersist()
    schema = "row bigint, position int, entry int, distance bigint"
    types = pa_schema(spark, schema)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, rows, distances in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows = np.frombuffer(rows, "i8")
                position, entry = divmod(owner // salts, ENTRIES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array(np.full(len(rows), position, "i4")),
                     pa.array(np.full(len(rows), entry, "i4")), pa.array(np.frombuffer(distances, "i8"))], schema=types)

    blocks = members.map(lambda m: (m[0], m[1][0].tobytes(), m[1][2].tobytes()))
    parts = spark.createDataFrame(blocks, "owner bigint, rows binary, distances binary").mapInArrow(unpacked, schema)
    digits = F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))),
                         lambda part: F.lpad(F.lower(F.hex(part["entry"])), 2, "0"))
    codes = stored(parts.groupBy("row").agg(F.array_join(digits, "").alias("code"), F.sum("distance").alias("error")),
                   "codes")
    for looked in kept:
        looked.unpersist()
    return codes, codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all numbers by part, entry and place, as comma-joined decimals."""
    return hashlib.sha256(",".join(str(n) for c in codebooks for n in c.ravel().tolist()).encode()).hexdigest()


def encode_vectors(embeddings: DataFrame) -> DataFrame:
    """Compress vectors: vec_id, label, code, error, codebooks_sha256.

    The code has two hexadecimal digits for each part, the index of its codebook's
    nearest entry.  The error is the squared distance to these entries, in steps of
    1 / SCALE.  The first codebooks are the parts of the vectors with the smallest ids.

    Vectors that are null or hold a null or a non-finite number get no row.
    Vectors whose length isn't that of the smallest id's vector, or can't be cut
    into equal parts, get a row with a null code and error.  Repeated rows count as
    vectors of their own.  Columns other than vec_id, label and embedding are ignored.
    """
    vectors = numbered_vectors(embeddings.select("vec_id", "label", "embedding"))
    length = F.size("embedding")
    first = (vectors.where((length > 0) & (length % PARTS == 0)).orderBy(F.asc_nulls_last("vec_id"), "row")
             .select(length.alias("length")).first())
    if first is None:
        return vectors.select("vec_id", "label", F.lit(None).cast("string").alias("code"),
                              F.lit(None).cast("long").alias("error"), F.lit(codebooks_digest([])).alias("codebooks_sha256"))
    codes, codebooks = learn_codes(vectors.where(length == first["length"]).select("row", "vec_id", "embedding"))
    return (vectors.select("row", "vec_id", "label").join(codes, "row", "left")
            .select("vec_id", "label", "code", "error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over each label."""
    coded = stored(encode_vectors(read_table(spark, folder, "embeddings", "vec_id", "label", "embedding")), "coded")
    errors = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("own")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
