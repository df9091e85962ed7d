"""Near copies among documents: all pairs whose five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal shingles are one class from the start.  The classes are then
split recursively along chosen paths: at each step the sets of a node agree on
a random order of all shingles, and each goes on with its first one, so similar
sets stay together.  Small nodes are searched by brute force on short sketches,
large ones are split again.  Runs with new orders repeat this until a pair at
the threshold is missed with less than the allowed chance.  That gives candidate
groups, in which the full shingle sets of every pair are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import EARLY_FILTER, SMALL_BATCHES, map_rows, pa_schema, read_table, stored, words_of
from tallyhouse.llm.components import connected_groups

#: Words in a shingle, and the least similarity of a link.
SHINGLE, SIMILAR = 5, 0.8

#: Splits before a node counts as alike however large it is, and the share of links to be found.
DEPTH, RECALL = 4, 0.9995

#: Repeats needed, as both sets of a pair take the same path of DEPTH steps with a chance of SIMILAR ** DEPTH.
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILAR ** DEPTH))

#: Nodes up to this size are not split further.
SMALL_NODE = 32

#: Least share of equal sketch parts for a candidate: the threshold less four standard errors.
SKETCH_FLOOR = SIMILAR - 4 * math.sqrt(SIMILAR * (1 - SIMILAR) / (RUNS * DEPTH))

#: Sets compared in one go.
BLOCK = 1024

_RANDOM = np.random.default_rng(20)
_WEIGHTS = _RANDOM.integers(0, 2**63, SHINGLE, dtype="u8") * np.uint64(2) + np.uint64(1)
_ORDERS = _RANDOM.integers(0, 2**63, RUNS * DEPTH, dtype="u8") * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct shingles of a text; one with fewer words, but not none, is one shingle."""
    words = words_of(text)
    values = np.fromiter(map(crc32, words), dtype="u8", count=len(words)) + np.uint64(1)
    if not len(values):
        return values
    values = np.pad(values, (0, max(SHINGLE - len(values), 0)))
    count = len(values) - SHINGLE + 1
    mixed = sum(values[i:i + count] * _WEIGHTS[i] for i in range(SHINGLE))
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ mixed >> np.uint64(32))


def _first_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """For each set and each random order, 32 bits that tell the set's first shingle."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    first, buffer = np.empty((len(sets), len(_ORDERS)), dtype="u8"), np.empty_like(values)
    for i, order in enumerate(_ORDERS):
        np.multiply(values, order, out=buffer)
        first[:, i] = np.minimum.reduceat(buffer, starts)
    return ((first * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype("u4")


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, shingle_set (equal for equal sets), firsts; sets without shingles have no firsts."""
    def signatures(rows: dict[str, list]) -> dict[str, list]:
        sets = list(map(shingles, rows["text"]))
        filled = [i for i, s in enumerate(sets) if len(s)]
        firsts: list = [None] * len(sets)
        if filled:
            for i, own in zip(filled, _first_shingles([sets[i] for i in filled]).view("i4")):
                firsts[i] = own
        keys = [f"{len(s)}-{int(s.sum(dtype='u8')):x}-{int(np.bitwise_xor.reduce(s * s)) if len(s) else 0:x}"
                for s in sets]
        return {"doc_id": rows["doc_id"], "shingle_set": keys, "firsts": firsts}

    return map_rows(docs.select("doc_id", "text"), signatures,
                    "doc_id bigint, shingle_set string, firsts array<int>", rows=100)


def _sketch(firsts: Column) -> Column:
    """Four bits of each first shingle, sixteen to a number."""
    return F.transform(F.sequence(F.lit(0), F.lit((RUNS * DEPTH - 1) // 16)), lambda part: F.aggregate(
        F.slice(firsts, part * 16 + 1, 16), F.lit(0).cast("long"),
        lambda bits, first: F.shiftleft(bits, 4).bitwiseOR(first.bitwiseAND(15).cast("long"))))


def _alike(a: str, b: str) -> Column:
    """Whether enough parts of two sketches are equal."""
    unequal = F.lit(0)
    for part in range((RUNS * DEPTH + 15) // 16):
        x = F.col(a)[part].bitwiseXOR(F.col(b)[part])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(0x1111111111111111)
        unequal = unequal + F.bit_count(x)
    return unequal <= math.floor((1 - SKETCH_FLOOR) * RUNS * DEPTH)


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Links that connect all similar sets, and some others: a, b.  ``sets`` has set_id and firsts."""
    rows = sets.select("set_id", _sketch(F.col("firsts")).alias("sketch"), F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda run: F.slice("firsts", run * DEPTH + 1, DEPTH)))
        .alias("run", "path"))
    links = None
    for depth in range(1, DEPTH + 1):
        rows = rows.withColumn("node", F.xxhash64("run", F.slice("path", 1, depth)))
        nodes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("set_id").alias("leader"))
        rows = stored(rows.drop("size", "leader").join(nodes.where("size > 1"), "node"), "paths")
        leaves = rows if depth == DEPTH else rows.where(F.col("size") <= SMALL_NODE)
        # All sets are compared with the first of their node, and those unlike it with every other one.
        leaders = leaves.where("set_id = leader").select("node", F.col("sketch").alias("leading"))
        led = leaves.where("set_id > leader").join(leaders, "node").withColumn("alike", _alike("sketch", "leading"))
        apart = led.where(~F.col("alike")).select("node", F.col("set_id").alias("other"),
                                                  F.col("sketch").alias("others"))
        found = (led.where("alike").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
                 .union(leaves.join(apart, "node").where((F.col("set_id") != F.col("other")) & _alike("sketch", "others"))
                        .select("set_id", "other")))
        links = found if links is None else links.union(found)
        rows = rows.where(F.col("size") > SMALL_NODE)
    return links


def _similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of SIMILAR or more."""
    sizes = np.array([len(s) for s in [*left, *right]])
    values, places = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    shared = np.zeros((len(left), len(right)), dtype="f4")
    frequent = np.bincount(places) > 1
    keep = frequent[places]
    owners, places = owners[keep], (np.cumsum(frequent) - 1)[places[keep]]
    for at in range(0, int(frequent.sum()), 4096):
        a, b = np.searchsorted(places, (at, at + 4096))
        has = np.zeros((len(sizes), min(4096, int(frequent.sum()) - at)), dtype="f4")
        has[owners[a:b], places[a:b] - at] = 1
        shared += has[:len(left)] @ has[len(left):].T
    together = sizes[:len(left), None] + sizes[None, len(left):]
    # In whole numbers, as pairs at the very threshold count: shared / (together - shared) >= 4 / 5.
    return 9 * shared.astype("i8") >= 4 * together


def _links_in_groups(sets: DataFrame) -> DataFrame:
    """Compare all sets of each candidate group: set_id, links (copies in similar sets), least.

    ``sets`` has set_id, copies, group and shingles.  ``least`` is the smallest
    set_id connected within the compared blocks.  Small groups share a task's
    call; groups of more than BLOCK sets are cut into blocks, and each pair of
    blocks is compared on its own.
    """
    sizes = sets.groupBy("group").agg(F.count("*").alias("size"))
    calls = -(-sets.count() // BLOCK) or 1
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("first"), F.greatest(own, other).alias("second")))
    placed = (sets.join(sizes, "group").withColumn("block", own).withColumn("pair", F.explode(pairs))
              .withColumn("call", F.when(F.col("size") <= BLOCK, F.pmod(F.xxhash64("group"), F.lit(calls)))
                          .otherwise(F.xxhash64("group", "pair"))))
    schema = "set_id bigint, links bigint, least bigint"
    types = pa_schema(sets.sparkSession, schema)

    def compare(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(tables)
        groups = table.column("group").to_numpy()
        firsts, seconds = table.column("first").to_numpy(), table.column("second").to_numpy()
        own = table.column("block").to_numpy()
        ids, copies = table.column("set_id").to_numpy(), table.column("copies").to_numpy()
        data = [np.frombuffer(s.as_buffer(), dtype="u8") for s in table.column("shingles")]
        order = np.lexsort((ids, own, seconds, firsts, groups))
        key = np.stack([groups, firsts, seconds])[:, order]
        for part in np.split(order, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1):
            inner = firsts[part[0]] == seconds[part[0]]
            left = part if inner else part[own[part] == firsts[part[0]]]
            right = part if inner else part[own[part] == seconds[part[0]]]
            if not len(left) or not len(right):
                continue
            similar = _similar([data[i] for i in left], [data[i] for i in right])
            links = {}
            if inner:
                np.fill_diagonal(similar, False)
            for rows, others, matrix in ((left, right, similar), (right, left, similar.T))[:1 if inner else 2]:
                links |= dict(zip(ids[rows].tolist(), (matrix @ copies[others]).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(list(links), pa.int64()), pa.array(list(links.values()), pa.int64()),
                                              pa.array(_least(ids[left], ids[right], similar, list(links)), pa.int64())],
                                             schema=types)

    return placed.select("call", "group", "pair.first", "pair.second", "block", "set_id", "copies", "shingles") \
        .groupBy("call").applyInArrow(compare, schema)


def _least(left: np.ndarray, right: np.ndarray, similar: np.ndarray, wanted: list[int]) -> list[int]:
    """The smallest id connected to each wanted id through the similar pairs."""
    top = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        new_a = np.minimum(a, np.where(similar, b[None, :], top).min(axis=1))
        new_b = np.minimum(b, np.where(similar, new_a[:, None], top).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    least = dict(zip(right.tolist(), b.tolist()))
    for i, own in zip(left.tolist(), a.tolist()):
        least[i] = min(own, least.get(i, own))
    return [least[i] for i in wanted]


def near_copies(docs: DataFrame) -> DataFrame:
    """Link near copies: doc_id, n_links (other documents linked directly), component_id.

    component_id is the smallest doc_id reachable by links, the document's own
    included.  Texts without words link with nothing.  Repeated rows count as
    documents of their own.  Columns other than doc_id and text are ignored.
    """
    signed = stored(_signatures(docs), "signatures", SMALL_BATCHES)
    linking = signed.where(F.col("firsts").isNotNull())
    classes = stored(linking.groupBy("shingle_set").agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
                     .where("set_id IS NOT NULL"), "shingle-sets")
    sets = (linking.withColumnRenamed("doc_id", "set_id").dropDuplicates(["set_id"])
            .join(classes.select("set_id"), "set_id", "left_semi").select("set_id", "firsts"))
    groups = connected_groups(_candidate_links(sets)).withColumnRenamed("id", "set_id")
    members = stored(groups.union(groups.select("group", "group").distinct()).join(classes, "set_id")
                     .select("set_id", "group", "copies"), "candidates")
    # The comparison, true for all, tells Spark that the candidates are few enough to filter texts by.
    texts = (docs.select(F.col("doc_id").alias("set_id"), "text")
             .join(members.where(F.col("group") <= F.col("set_id")), "set_id"))

    def hashed(rows: dict[str, list]) -> dict[str, list]:
        return rows | {"shingles": [shingles(t).tobytes() for t in rows["text"]]}

    full = stored(map_rows(texts.select("set_id", "group", "copies", "text"), hashed,
                           "set_id bigint, group bigint, copies bigint, shingles binary"),
                  "candidate-sets", EARLY_FILTER | SMALL_BATCHES)
    compared = stored(_links_in_groups(full), "links")
    final = connected_groups(compared.select("set_id", "least"))
    result = (classes.join(compared.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
              .join(final.withColumnRenamed("id", "set_id"), "set_id", "left")
              .select("shingle_set", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("group", "set_id").alias("component_id")))
    alone = F.col("firsts").isNull()
    return (signed.join(result, "shingle_set", "left")
            .select("doc_id", F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents; ``kept`` marks one document of each group."""
    return (near_copies(read_table(spark, folder, "documents", "doc_id", "text"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
