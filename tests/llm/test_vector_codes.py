"""Vector codes against plain rounds over all parts, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from tallyhouse.llm import vector_codes

SCHEMA = "vec_id bigint, label int, embedding array<float>, row string, code int, error string"


def _expected(rows):
    kept = sorted((i, n, [math.floor(4096 * float(np.float32(x))) for x in v]) for n, (i, _, v) in enumerate(rows)
                  if v and len(v) % 8 == 0 and all(x is not None and math.isfinite(x) for x in v))
    kept = [k for k in kept if len(k[2]) == len(kept[0][2])]
    width = len(kept[0][2]) // 8
    cut = [[tuple(v[p * width:(p + 1) * width]) for _, _, v in kept] for p in range(8)]
    books = [parts[:16] for parts in cut]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, parts in enumerate(cut):
            owners = [nearest(part, books[p])[1] for part in parts]
            books[p] = [tuple(sum(c) // len(own) for c in zip(*own)) if own else entry
                        for e, entry in enumerate(books[p])
                        for own in [[part for part, o in zip(parts, owners) if o == e]]]
    found = [[nearest(cut[p][k], books[p]) for p in range(8)] for k in range(len(kept))]
    digest = hashlib.sha256(",".join(str(n) for b in books for entry in b for n in entry).encode()).hexdigest()
    return sorted((k[0], "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for k, f in zip(kept, found)), digest


def _rows(rng, count):
    centres = [[rng.gauss(0, 0.3) for _ in range(24)] for _ in range(30)]
    rows = [(i, rng.choice([0, 1, None]), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(count)]
    rng.shuffle(rows)
    # One vector holds a third of all rows, and one of the first entries occurs twice.
    return rows + [(count + i, 2, centres[0]) for i in range(count // 2)] + [(3, 1, centres[1]), (4, 1, centres[1])]


@pytest.mark.parametrize("members", [50_000, 20])
def test_codes_equal_plain_rounds(spark, monkeypatch, members):
    monkeypatch.setattr(vector_codes, "MEMBERS", members)
    rows = _rows(random.Random(2), 300)
    odd = [(900, 1, None), (901, 1, [None] * 24), (902, 1, [math.inf] * 24)]
    misfits = [(903, 1, []), (904, 1, [0.5] * 16), (905, None, [0.5] * 3)]
    frame = spark.createDataFrame([(*r, "x", 1, None) for r in rows + odd + misfits], SCHEMA)
    got = vector_codes.encode_vectors(frame).collect()
    expected, digest = _expected(rows)
    assert sorted((r.vec_id, r.code, r.error) for r in got if r.code) == expected
    assert {r.codebooks_sha256 for r in got} == {digest}
    assert sorted(r.vec_id for r in got if r.code is None) == [903, 904, 905]


def test_few_or_no_vectors(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, None, [0.5] * 8), (9, 1, [0.25] * 8)]
    got = vector_codes.encode_vectors(spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == [(7, "00" * 8, 0), (9, "01" * 8, 0)]


def test_only_changed_parts_migrate(spark):
    rows = np.arange(40)
    parts = np.array([[i % 2 * 100] for i in rows])
    members = spark.sparkContext.parallelize([(0, (rows, parts, rows))]).partitionBy(4, vector_codes.by_owner)
    moved, _ = vector_codes._moved(members, [np.array([[0], [100]])], salts=1)
    assert moved.getNumPartitions() == 4 and "PartitionerAwareUnion" in moved.toDebugString().decode()
    assert sorted((owner, len(block[0])) for owner, block in moved.collect()) == [(0, 20), (1, 20)]
