"""Near copies among embeddings: all pairs with a cosine of 0.95 or more, found with cover trees.

On the unit sphere a cosine is a distance.  Every vector is first turned and cut to
a few coordinates and the length of the rest.  These short vectors are on a unit
sphere too, and never further apart than the whole ones, so what is too far apart
among them can't link.  The vectors are dealt to blocks and the short ones of each
block get a tree of nested levels: at every level the centres of a node
are further apart than the level's radius and cover the node's vectors, and the
radius halves from level to level.  Two trees are walked together: a pair of
nodes is dropped when the distance of their centres is more than the link
distance plus both covering radii, so only pairs that could link are opened and
in the end compared, whole.  Nothing that links can be dropped, so the pairs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import pa_schema, read_table, stored
from tallyhouse.llm.components import connected_groups

SIMILAR = 0.95

#: Vectors in a block; a task compares two blocks at a time.
BLOCK = 8192

#: Coordinates that are kept of a vector, besides the length of the rest.
SHORT = 16

#: Radii of the levels, each half the one above.
RADII = (1.0, 0.5, 0.25)

#: Pairs of vectors few enough to be compared without opening their nodes further.
FEW = 1 << 22


def shortened(points: np.ndarray) -> np.ndarray:
    """Unit vectors of SHORT + 1 coordinates with inner products no less than those of the whole ones."""
    length = points.shape[1]
    if length <= SHORT + 1:
        return points
    # The same rotation for all blocks; it spreads what a few coordinates may hold over all.
    turned = points @ np.linalg.qr(np.random.default_rng(3).normal(size=(length, length)))[0]
    return np.hstack([turned[:, :SHORT], np.linalg.norm(turned[:, SHORT:], axis=1, keepdims=True)])


def _apart(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _centres(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of its centre; centres are further apart than ``radius``."""
    owner, rest = np.full(len(points), -1), np.arange(len(points))
    near = 1 - radius ** 2 / 2
    while len(rest):
        head = rest[:256]
        cosine, free, chosen = points[head] @ points[head].T, np.ones(len(head), bool), []
        for i in range(len(head)):
            if free[i]:
                chosen.append(i)
                free &= cosine[i] < near
        centres = head[chosen]
        cosine = points[rest] @ points[centres].T
        best = cosine.argmax(axis=1)
        owner[centres] = centres
        inside = (cosine[np.arange(len(rest)), best] >= near) & (owner[rest] < 0)
        owner[rest[inside]] = centres[best[inside]]
        rest = rest[owner[rest] < 0]
    return owner


def cover_tree(points: np.ndarray) -> np.ndarray:
    """For each level a row with the index of each point's centre; nodes are nested."""
    levels, nodes = [], [np.arange(len(points))]
    for radius in RADII:
        level, below = np.arange(len(points)), []
        for node in nodes:
            if len(node) > 1:
                own = node[_centres(points[node], radius)]
                level[node] = own
                order = np.argsort(own, kind="stable")
                cuts = np.flatnonzero(np.diff(own[order])) + 1
                below += [part for part in np.split(node[order], cuts) if len(part) > 1]
        levels.append(level)
        nodes = below
    return np.stack(levels)


class _Nodes:
    """The nodes of one level among some points: centres, covering radii and members."""

    def __init__(self, points: np.ndarray, tree: np.ndarray, members: np.ndarray, level: int):
        own = tree[level][members]
        order = np.argsort(own, kind="stable")
        members, own = members[order], own[order]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, int)
        self.centres = own[starts]
        distance = _apart(np.einsum("ij,ij->i", points[members], points[own]))
        self.radii = np.maximum.reduceat(distance, starts) if len(own) else distance
        self.members, self.sizes = members, np.diff(np.r_[starts, len(members)])

    def members_of(self, nodes: np.ndarray) -> np.ndarray:
        """The members of the nodes that a mask holds for."""
        return self.members[np.repeat(nodes, self.sizes)]


def linked_pairs(a: np.ndarray, tree_a: np.ndarray, b: np.ndarray, tree_b: np.ndarray) \
        -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Walk the trees of the short vectors together: yields members of a, members of b and which of them link."""
    reach = _apart(np.float64(SIMILAR)) + 1e-6
    short_a, short_b = shortened(a), shortened(b)

    def walk(in_a: np.ndarray, in_b: np.ndarray, level: int):
        if level == len(RADII) or level and len(in_a) * len(in_b) <= FEW:
            for at in range(0, len(in_a), 1024):
                rows = in_a[at:at + 1024]
                possible = short_a[rows] @ short_b[in_b].T >= SIMILAR - 1e-6
                rows, columns = rows[possible.any(axis=1)], in_b[possible.any(axis=0)]
                linked = a[rows] @ b[columns].T >= SIMILAR
                if linked.any():
                    yield rows, columns, linked
            return
        left, right = _Nodes(short_a, tree_a, in_a, level), _Nodes(short_b, tree_b, in_b, level)
        for at in range(0, len(left.centres), 1024):
            distance = _apart(short_a[left.centres[at:at + 1024]] @ short_b[right.centres].T)
            open_ = distance <= reach + left.radii[at:at + 1024, None] + right.radii[None, :]
            # One step for each node of a, with all nodes of b that are near enough.
            for i in np.flatnonzero(open_.any(axis=1)).tolist():
                own = np.arange(len(left.centres)) == at + i
                yield from walk(left.members_of(own), right.members_of(open_[i]), level + 1)

    if len(a) and len(b):
        yield from walk(np.arange(len(a)), np.arange(len(b)), 0)


def _lowest(parents: dict[int, int], i: int) -> int:
    while parents.setdefault(i, i) != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def _join(parents: dict[int, int], rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> None:
    """Record which ids are connected, one connected part of the matrix at a time."""
    left = linked.any(axis=1)
    while left.any():
        near, grown = np.zeros(len(rows), bool), np.arange(len(rows)) == left.argmax()
        while (grown != near).any():
            near = grown
            found = linked[near].any(axis=0)
            grown = linked[:, found].any(axis=1)
        roots = {_lowest(parents, i) for i in [*rows[near].tolist(), *columns[found].tolist()]}
        parents.update(dict.fromkeys(roots, min(roots)))
        left &= ~near


def _usable(vector: str):
    """Vectors without nulls and non-finite numbers that have a direction."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Link near vectors: vec_id, n_links (other vectors linked directly), component_id.

    component_id is the smallest vec_id reachable by links, the vector's own
    included.  Vectors that are null, empty or zero, or hold a null or a
    non-finite number, link with nothing, and vectors of different lengths don't
    link.  Repeated rows count as vectors of their own.  Columns other than
    vec_id and embedding are ignored.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = vectors.where(_usable("vector"))
    # Equal vectors are compared once.
    classes = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .where("id IS NOT NULL"), "vectors")
    blocks = -(-classes.count() // BLOCK) or 1
    dealt = classes.withColumns({"length": F.size("vector"),
                                 "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")})
    schema = "length int, block int, id bigint, copies bigint, unit binary, centres array<int>, place int"
    types = pa_schema(embeddings.sparkSession, schema)

    def with_tree(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(tables).combine_chunks()
        points = np.array(table.column("vector").to_pylist(), dtype="f8")
        points /= np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        tree = cover_tree(shortened(points))
        made = [table.column(c).combine_chunks() for c in ("length", "block", "id", "copies")]
        yield pa.RecordBatch.from_arrays(
            [*made, pa.array([p.tobytes() for p in points], pa.binary()),
             pa.array(list(tree.T.astype("i4")), pa.list_(pa.int32())),
             pa.array(np.arange(len(points), dtype="i4"))],
            schema=types)

    trees = stored(dealt.groupBy("length", "block").applyInArrow(with_tree, schema), "cover-trees")
    links = "id bigint, links bigint, least bigint"
    link_types = pa_schema(embeddings.sparkSession, links)

    def compare(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(tables).combine_chunks()
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        length, sides = table.column("length")[0].as_py(), []
        for block in (first, second):
            own = table.filter(pa.compute.equal(table.column("block"), block)).sort_by("place")
            size = own.num_rows
            sides.append((np.frombuffer(b"".join(own.column("unit").to_pylist()), "f8").reshape(size, length),
                          np.array(own.column("centres").to_pylist(), dtype=int).reshape(size, len(RADII)).T,
                          own.column("id").to_numpy(), own.column("copies").to_numpy()))
        (a, tree_a, ids_a, copies_a), (b, tree_b, ids_b, copies_b) = sides
        counts_a, counts_b, parents = np.zeros(len(a), "i8"), np.zeros(len(b), "i8"), {}
        for rows, columns, linked in linked_pairs(a, tree_a, b, tree_b):
            if first == second:
                linked = linked & (rows[:, None] != columns[None, :])
            counts_a[rows] += linked @ copies_b[columns]
            if first != second:
                counts_b[columns] += copies_a[rows] @ linked
            _join(parents, ids_a[rows], ids_b[columns], linked)
        counts = {i: n for ids, own in ((ids_a, counts_a), (ids_b, counts_b))
                  for i, n in zip(ids.tolist(), own.tolist()) if n}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64()),
             pa.array([_lowest(parents, i) for i in counts], pa.int64())], schema=link_types)

    pairs = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(
        F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    compared = stored(trees.withColumn("pair", F.explode(pairs)).select("*", "pair.first", "pair.second").drop("pair")
                      .groupBy("length", "first", "second").applyInArrow(compare, links), "vector-links")
    groups = connected_groups(compared.select("id", "least"))
    result = (classes.join(compared.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("group", "id").alias("component_id")))
    unlinked = vectors.where(~_usable("vector")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.join(result, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).union(unlinked)


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings; ``kept`` marks one vector of each group."""
    return (near_vectors(read_table(spark, folder, "embeddings", "vec_id", "embedding"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
