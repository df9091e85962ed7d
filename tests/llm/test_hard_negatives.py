"""Hard negatives against all scores in whole numbers, over made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import hard_negatives
from tallyhouse.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, row string, score int, anchor string"


def _frame(spark, rows):
    """Extra columns have names that the operator uses itself."""
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA)


def _expected(rows, scale=256):
    kept = [(i, label, [math.floor(scale * float(np.float32(x))) for x in v]) for i, label, v in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, label, v) in enumerate(kept):
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, n) for n, (i, _, w) in enumerate(kept)
                        if n != at and len(w) == len(v))
        for p, positive, _ in [s for s in scores if kept[s[2]][1] == label][:5]:
            inside = [(n, i) for n, i, at_n in scores
                      if kept[at_n][1] != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(found)


def _rows(rng, count):
    centres = [[rng.gauss(0, 0.2) for _ in range(24)] for _ in range(6)]
    rows = [(i, rng.randint(0, 3), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(count)]
    # Equal vectors make ties, and one of them holds a third of all rows.
    rows += [(count + i, i % 4, centres[0]) for i in range(count // 2)]
    return rows + [(5000, 1, None), (5010, None, centres[0]), (5020, 1, []), (5030, 1, [None] + [1.0] * 23),
                   (5040, 1, [math.nan] * 24), (5050, 1, centres[1][:8]), (5051, 1, centres[1][:8]),
                   (5052, 2, [x * 0.7 for x in centres[1][:8]]), (5060, 2, [0.0] * 24), (30, 2, centres[2])]


@pytest.mark.parametrize("sizes", [(2048, 8192, 1024), (7, 50, 16)])
def test_negatives_equal_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK", "SLICE", "CHUNK"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = _rows(random.Random(3), 240)
    got = sorted(map(tuple, mine_negatives(_frame(spark, rows), F.col("vec_id") % 10 == 0).collect()))
    assert got == _expected(rows) and len(got) > 500


def test_few_or_no_rows(spark):
    every = F.lit(True)
    assert mine_negatives(_frame(spark, []), every).count() == 0
    assert mine_negatives(_frame(spark, [(1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0])]), every).count() == 0
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.0]), (3, 2, [0.5, 0.0]), (4, 2, [0.95, 0.0])]
    got = mine_negatives(_frame(spark, rows), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536, 32768)]


def test_bounds_never_drop_a_row_in_range():
    rng = np.random.default_rng(5)
    anchors, rows = (np.round(rng.normal(size=(n, 40)) * 50 + rng.normal(size=(n, 1)) * 60).astype("i8")
                     for n in (30, 800))
    sides = [[hard_negatives.segment_summary(v, n) for n in hard_negatives.SEGMENTS] for v in (anchors, rows)]
    scores = anchors @ rows.T
    least = np.sort(scores, axis=1)[:, -20].astype("f8")
    kept = hard_negatives.possible_rows(*sides, least, least + 500)
    inside = ((scores >= least[:, None]) & (scores <= least[:, None] + 500)).any(axis=0)
    assert set(np.flatnonzero(inside)) <= set(kept.tolist()) and len(kept) < len(rows)
