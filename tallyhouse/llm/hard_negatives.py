"""Mining hard negatives: for an anchor and a row like it, the rows of other labels that score almost as high.

Scores are inner products.  Every vector is summarised by the mean and the
deviation of its segments.  Two vectors' score over a segment is the product of
their means, give or take the product of their deviations, which bounds the score
of the whole.  Rows that can't be among the wanted ones of any anchor are dropped
by a few long segments, then by more and shorter ones; the rest is scored exactly.

Anchors are cut into blocks and all rows into slices; every block meets every
slice in a task of bounded size, which returns the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import pa_schema, stored
from tallyhouse.llm.vectors import numbered_vectors, whole_numbers

#: Anchors in a block and rows in a slice; rows of a slice that are scored in one go.
BLOCK, SLICE, CHUNK = 2048, 8192, 1024

#: Segments of a vector, level by level.
SEGMENTS = (4, 16)

_NONE = np.iinfo("i8").min


def segment_summary(values: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, both times the root of the segment's length."""
    cuts = np.linspace(0, values.shape[1], min(segments, values.shape[1]) + 1).astype(int)
    sizes = np.diff(cuts)
    sums = np.add.reduceat(values, cuts[:-1], axis=1)
    squares = np.add.reduceat(values.astype("f8") ** 2, cuts[:-1], axis=1)
    means = sums / np.sqrt(sizes)
    return means, np.sqrt(np.maximum(squares - means ** 2, 0))


def _summaries(values: np.ndarray) -> np.ndarray:
    """The summaries of all levels, one row per vector."""
    return np.hstack([part for level in SEGMENTS for part in segment_summary(values, level)])


def _levels(summaries: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    sizes = [min(level, length) for level in SEGMENTS for _ in range(2)]
    parts = np.split(summaries, np.cumsum(sizes)[:-1], axis=1)
    return list(zip(parts[::2], parts[1::2]))


def possible_rows(anchors: list, rows: list, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Rows whose score with some anchor may lie from the anchor's ``least`` to its ``most``."""
    open_ = np.arange(len(rows[0][0]))
    for (means, deviations), (own_means, own_deviations) in zip(anchors, rows):
        middle, spread = means @ own_means[open_].T, deviations @ own_deviations[open_].T
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding
        possible = (middle + spread >= least[:, None]) & (middle - spread <= most[:, None])
        open_ = open_[possible.any(axis=0)]
    return open_


class _Side:
    """Anchors or rows of a task in the order of their ids."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        self.table, self.ids, self.rows = table, table.column("vec_id"), table.column("row").to_numpy()
        self.labels = table.column("label").to_numpy()
        self.values = np.frombuffer(b"".join(table.column("values").to_pylist()), "i4").reshape(len(self.rows), -1)
        summaries = np.frombuffer(b"".join(table.column("summary").to_pylist()), "f8").reshape(len(self.rows), -1)
        self.levels = _levels(summaries, self.values.shape[1])


def best_rows(anchors: _Side, rows: _Side, same_label: bool, least: np.ndarray, most: np.ndarray,
              count: int, chunk: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The first ``count`` rows of each anchor within each of its ranges: anchor, row, score, range.

    ``least`` and ``most`` have a row for each anchor and a column for each range.
    Higher scores come first, ties in the order of the rows.  ``chunk`` rows are scored in one go.
    """
    size = len(rows.rows)
    best = np.full((least.shape[1], len(anchors.rows), count), _NONE)
    exact = anchors.values.astype("f8")
    for at in range(0, size, chunk):
        part = slice(at, at + chunk)
        # Rows below the last of the best so far are of no use.
        last = np.where(best[:, :, 0] == _NONE, -np.inf, best[:, :, 0] // size).T
        found = at + possible_rows(anchors.levels, [(m[part], d[part]) for m, d in rows.levels],
                                   np.maximum(least, last).min(axis=1), most.max(axis=1))
        if not len(found):
            continue
        scores = (exact @ rows.values[found].astype("f8").T).astype("i8")
        allowed = (anchors.labels[:, None] == rows.labels[None, found]) == same_label
        allowed &= anchors.rows[:, None] != rows.rows[None, found]
        keys = scores * size + (size - 1 - found)
        for i in range(len(best)):
            inside = allowed & (scores >= least[:, i, None]) & (scores <= most[:, i, None])
            merged = np.hstack([best[i], np.where(inside, keys, _NONE)])
            best[i] = np.partition(merged, -count, axis=1)[:, -count:]
            best[i].sort(axis=1)
    for i, keys in enumerate(best):
        anchor, place = np.nonzero(keys != _NONE)
        keys = keys[anchor, place]
        yield anchor, size - 1 - keys % size, keys // size, i


def _summarised(vectors: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors with their summaries, stored for both searches."""
    schema = "row bigint, vec_id bigint, label bigint, anchor boolean, length int, values binary, summary binary"
    types = pa_schema(vectors.sparkSession, schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(pc.list_value_length(batch.column("embedding")))
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                values = whole_numbers(own.column("embedding"), length, scale)
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in ("row", "vec_id", "label", "anchor")),
                     pa.array(np.full(len(values), length, "i4")),
                     pa.array([v.tobytes() for v in values.astype("i4")], pa.binary()),
                     pa.array([s.tobytes() for s in _summaries(values)], pa.binary())], schema=types)

    return stored(vectors.select("row", "vec_id", "label", "anchor", "embedding").mapInArrow(summarise, schema),
                  "summaries")


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The first rows of each anchor by slice: anchor (its row), range, vec_id, score, row.

    ``anchors`` has the ranges of scores of each anchor in ``least`` and ``most``.
    """
    blocks, slices = (-(-frame.count() // size) or 1 for frame, size in ((anchors, BLOCK), (rows, SLICE)))

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # New column names keep the two sides, which come from one table, apart.
        frame = frame.select(*[F.col(c).alias(c) for c in frame.columns])
        return frame.withColumns({own: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    schema = "anchor bigint, range int, vec_id bigint, score bigint, row bigint"
    types = pa_schema(rows.sparkSession, schema)

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        if not own.num_rows or not others.num_rows:
            return types.empty_table()
        a, b = _Side(own), _Side(others)
        least, most = (np.array(a.table.column(c).to_pylist(), dtype="f8") for c in ("least", "most"))
        return pa.concat_tables(
            [pa.table([a.rows[anchor], np.full(len(anchor), i, "i4"), b.ids.take(pa.array(row)), score, b.rows[row]],
                      schema=types)
             for anchor, row, score, i in best_rows(a, b, same_label, least, most, count, CHUNK)])

    keys = ("length", "block", "slice")
    return (dealt(anchors, "block", blocks, "slice", slices).groupBy(*keys)
            .cogroup(dealt(rows, "slice", slices, "block", blocks).groupBy(*keys))
            .applyInArrow(search, schema))


def mine_negatives(embeddings: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` holds for.

    Components count as ``floor(scale * x)``.  An anchor's positives are its best
    other rows of the same label; a positive's negatives are the best rows of other
    labels that score from ``least_percent`` to ``most_percent`` of the positive's
    score.  Higher scores come first, ties by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null label, and vectors that are null, empty or
    hold a null or a non-finite number take no part.  Vectors of different lengths
    aren't compared.  Repeated rows count as rows of their own.  Columns other than
    vec_id, label and embedding are only seen by ``anchors``.
    """
    chosen = embeddings.select("vec_id", F.col("label").cast("long").alias("label"),
                               F.coalesce(anchors, F.lit(False)).alias("anchor"), "embedding")
    rows = _summarised(numbered_vectors(chosen.where("label IS NOT NULL AND size(embedding) > 0")), scale)
    anchor_rows = rows.where("anchor")

    def ranked(found: DataFrame, count: int, *keys: str) -> DataFrame:
        order = Window.partitionBy("anchor", *keys).orderBy(F.desc("score"), "vec_id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    every_score = {"least": F.array(F.lit(float("-inf"))), "most": F.array(F.lit(float("inf")))}
    found = stored(ranked(_search(rows, anchor_rows.withColumns(every_score), True, positives), positives),
                   "positives")

    def limits(percent: int, rounded: Callable[[Column], Column], missing: str) -> Column:
        # Scores are whole numbers, so a limit between two of them may be rounded inwards.
        return F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda rank: F.coalesce(
            rounded(F.col("scores")[rank] * percent / 100).cast("double"), F.lit(float(missing))))

    ranges = (found.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
              .select(F.col("anchor").alias("row"), limits(least_percent, F.ceil, "inf").alias("least"),
                      limits(most_percent, F.floor, "-inf").alias("most")))
    mined = ranked(_search(rows, anchor_rows.join(ranges, "row"), False, negatives), negatives, "range")
    pairs = found.join(anchor_rows.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor") \
        .select("anchor", (F.col("rank") - 1).alias("range"), "anchor_id", F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score"))
    return (mined.select("anchor", "range", "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(pairs, ["anchor", "range"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
