"""The quality classifier's held-out accuracy and the licence scan against a plain search."""

import os
import re

import pytest

from tallyhouse.llm import licenses, quality
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = quality.document_quality(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    assert right >= 0.95
    assert scored.count() == scored.where("score between 0 and 1").count() == 1000


def test_scores_of_odd_documents(spark):
    docs = documents(spark, ODD_TEXTS * 3)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(30)] + [(99, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    scorer = quality.learn_scorer(docs, labels)
    rows = docs.select(quality.quality_score(scorer).alias("own")).collect()
    assert len(rows) == 3 * len(ODD_TEXTS) and all(0 <= r.own <= 1 for r in rows)
    assert quality.learn_scorer(docs, labels.limit(0)) is None
    assert quality.learn_scorer(docs.limit(0), labels) is None
    assert [r.own for r in docs.limit(2).select(quality.quality_score(None).alias("own")).collect()] == [0.5, 0.5]


# Notices put into made-up texts.
LICENSED = [
    "Under the MIT License. Or the mit-license!", "cc by cc by", "Apache licence", "the Apache\n(License)",
    "xx Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this thing except in "
    "compliance with the License.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met", "GNU General Public License GNU general public", "gnu general\x7fpublic license",
]


@pytest.mark.parametrize("texts", [LICENSED + ODD_TEXTS, []])
def test_phrases_are_found_where_they_stand(spark, texts):
    got = {r.doc_id: r for r in licenses.scan_licences(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((label, at) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        assert got[i].n_words == len(words)
        assert sorted((p.label, p.start) for p in got[i].places if p.is_phrase) == places


def test_notices_allow_small_changes_only(spark):
    labels = {r.doc_id: {p.label for p in r.places if not p.is_phrase}
              for r in licenses.scan_licences(documents(spark, LICENSED)).collect()}
    assert labels[4] == {"apache"} and labels[5] == set() and labels[6] == {"bsd"}


def test_licence_query_columns(spark, data_dir):
    df = licenses.document_licences(spark, os.path.join(data_dir, "sf0.001"))
    assert df.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = df.collect()
    assert len(rows) == 200 and any(r.n_base for r in rows)
    assert all((r.first_word is None) == (r.n_base == 0) == (r.base_labels == "") for r in rows)
