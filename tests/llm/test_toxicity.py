"""The toxicity classifier's held-out accuracy, and pairs of terms that only count together."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents


def _texts(rng, count):
    """Made-up texts that are toxic only where a harsh word meets the mention of a group."""
    made = []
    for _ in range(count):
        harsh, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"word{rng.randint(0, 300)}" for _ in range(rng.randint(5, 60))]
        words += [f"harsh{rng.randint(0, 3)}"] * harsh + [f"group{rng.randint(0, 3)}"] * group
        rng.shuffle(words)
        made.append((" ".join(words), int(harsh and group)))
    return made


def test_pairs_count_beyond_their_words():
    rng = random.Random(6)
    rows = [(toxicity.hashed_terms(text), toxic) for text, toxic in _texts(rng, 6000)]
    texts, toxic = [t for t, _ in rows], np.array([y for _, y in rows], dtype=float)
    machine = toxicity.fit_machine(texts[:5000], toxic[:5000], np.ones(5000), passes=20)
    right = ((machine.score(texts[5000:]) >= 0.5) == toxic[5000:]).mean()
    assert right >= 0.98
    pair = toxicity.hashed_terms("harsh1 group1")
    flat, starts = machine.known([pair])
    assert toxicity._pairs(machine.factors, flat, starts)[0][0] > 1


def test_pair_weights_equal_all_inner_products():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(30, 4))
    texts = [rng.choice(30, size=n, replace=False) for n in (0, 1, 2, 12, 30)]
    flat, starts = np.concatenate(texts).astype(int), np.cumsum([0, *map(len, texts)])
    expected = [sum(factors[i] @ factors[j] for i in t for j in t if i < j) for t in texts]
    assert np.allclose(toxicity._pairs(factors, flat, starts)[0], expected)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    # Many toxic words of the rarer languages occur in few of the labelled texts here.
    assert sum(toxic) / len(toxic) >= 0.8 and sum(clean) / len(clean) <= 0.005
    assert scored.count() == scored.where("score between 0 and 1").count() == 10_000


def test_odd_documents_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS * 3)
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(30)] + [(99, None, None), (3, 1, 1), (3, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    rows = docs.select(toxicity.toxicity_score(toxicity.learn_machine(docs, labels)).alias("own")).collect()
    assert len(rows) == 3 * len(ODD_TEXTS) and all(0 <= r.own <= 1 for r in rows)
    assert toxicity.learn_machine(docs, labels.where(F.col("toxic") == 0)) is None
    assert toxicity.learn_machine(docs.limit(0), labels) is None
    assert [r.own for r in docs.limit(2).select(toxicity.toxicity_score(None).alias("own")).collect()] == [0.0, 0.0]
