"""Near copies and connected groups against brute force over small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.common import SMALL_BATCHES, stored
from tallyhouse.llm.components import connected_groups
from tests.llm.rows import ODD_TEXTS, documents


def _groups(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_connected_groups(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 40)] + [(rng.randint(50, 300), rng.randint(50, 300)) for _ in range(150)]
    links += [(400, 401), (401, 400), (7, 7)] + [(500, i) for i in range(501, 540)]
    ids = {i for link in links for i in link}
    frame = spark.createDataFrame([*links, (None, 3)], "x bigint, y bigint")
    got = {r.id: r.group for r in connected_groups(frame).collect()}
    assert {i: got.get(i, i) for i in ids} == _groups(ids, links)
    assert connected_groups(frame.limit(0)).count() == 0


def _expected(texts):
    def shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = list(map(shingles, texts))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i]
             and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    group = _groups(range(len(sets)), links)
    return {i: (sum(i in link for link in links), group[i]) for i in range(len(sets))}


def _texts(rng, originals, copies, edits):
    texts = []
    for _ in range(originals):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, copies)):
            own = list(words)
            for _ in range(rng.randint(0, edits)):
                own[rng.randrange(len(own))] = f"w{rng.randint(0, 5000)}"
            texts.append(" ".join(own))
    return texts


def test_links_equal_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    texts = _texts(rng, 40, 8, 3) + _texts(rng, 1, 150, 2) + ODD_TEXTS + ["a b", "A  b!"]
    rng.shuffle(texts)
    for block in (1024, 16):  # the second cuts the large group into blocks
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        got = {r.doc_id: (r.n_links, r.component_id)
               for r in jaccard_join.near_copies(documents(spark, texts)).collect()}
        assert got == _expected(texts)


def test_pairs_at_the_threshold_are_similar():
    for k in range(1, 400):
        sets = [np.arange(5 * k, dtype="u8"), np.arange(4 * k, dtype="u8"), np.arange(4 * k - 1, dtype="u8")]
        assert jaccard_join._similar(sets[:1], sets[1:]).tolist() == [[True, False]]


def test_few_rows_are_sent_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    sent = stored(spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n bigint"), "sizes", SMALL_BATCHES)
    assert sorted(r.n for r in sent.collect()) == [500, 1000, 1000]


def test_no_documents(spark):
    assert jaccard_join.near_copies(documents(spark, [])).count() == 0
    assert jaccard_join.near_copies(documents(spark, [None, ""])).count() == 2
