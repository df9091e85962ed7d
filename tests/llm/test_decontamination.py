"""Benchmark passages in documents, against a search through all words of all texts."""

import hashlib
import os
import random
import re

from tallyhouse.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items, width=10):
    windows = {}
    for item, text in items:
        words = _words(text)
        for at in range(max(len(words) - width + 1, 1) if words else 0):
            windows.setdefault(tuple(words[at:at + width]), set()).add(item)
    result = {}
    for i, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at:at + size])):
                    found |= own
                    hit.update(range(at, at + size))
        result[i] = (len(words), len(hit), sorted(map(str, found)))
    return result


def _items(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "item_id bigint, text string, word string")


def _got(found):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(3)
    few = ["The", "of", "É", "é", "a", "b-c", "K", "k"]  # few words, so that windows repeat and overlap
    texts = [" ".join(rng.choice(few) for _ in range(rng.randint(0, 120))) for _ in range(60)]
    items = [(i, " ".join(t.split()[5:5 + rng.randint(1, 25)])) for i, t in enumerate(texts[:20])]
    items += [(100, None), (101, ""), (102, "b"), (103, "same text"), (104, items[0][1]), (None, "quick brown fox")]
    texts += ODD_TEXTS + [items[0][1], "  " + (items[1][1] or "") + "!"]
    items = [(i, t) for i, t in items if i is not None]
    assert _got(decontamination.contamination(documents(spark, texts), _items(spark, items))) == _expected(texts, items)


def test_no_documents_or_no_items(spark):
    nothing = decontamination.contamination(documents(spark, []), _items(spark, [(1, "a b")]))
    assert nothing.count() == 0
    clean = decontamination.contamination(documents(spark, ["a b", None]), _items(spark, []))
    assert _got(clean) == {0: (2, 0, []), 1: (0, 0, [])}


def test_items_without_an_id_count_as_hits(spark):
    found = decontamination.contamination(documents(spark, ["one two three", "four"]), _items(spark, [(None, "two three")]))
    assert _got(found) == {0: (3, 2, []), 1: (1, 0, [])}


def test_proximity_matches_need_all_words_near(spark):
    docs = documents(spark, ["one two three", "three x two one", "one two " + "x " * 9 + "three"])
    windows = decontamination._with_rarest_words(
        decontamination.item_windows(_items(spark, [(7, "one two three")])), docs)
    index = decontamination.positional_index(docs, windows.selectExpr("rarest AS word"), 9)
    found = {(r.doc_id, r.is_phrase) for r in decontamination.find_windows(index, windows).collect()}
    assert {(0, True), (1, False)} <= found and (2, True) not in found


def test_query_digest(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = _expected([texts[i] for i in sorted(texts)], items)
    rows = decontamination.document_contamination(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        words, hit, found = expected[sorted(texts).index(r.doc_id)]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (words, hit, len(found), digest, hit > 0)
