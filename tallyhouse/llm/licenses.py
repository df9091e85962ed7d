"""Finding licence notices in texts through an index of their rarest words.

Every phrase and notice is indexed by its words with their positions.  The
document frequency of these words over the whole corpus tells which of them are
rare.  In a text, the places of a template's rarest words, each less its
position in the template, agree where the template stands.  A phrase must then
stand word for word; a notice may have changes, but most of its words must be in
place and its key phrase must be there.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_rows, read_table, words_of

#: Phrases that name a licence, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common licence notices: label, words, and the key phrase that must be among them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction",
     "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license", "licensed under the apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
             "lesser general public license as published by the free software foundation",
     "gnu lesser general public license"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "affero general public license as published by the free software foundation",
     "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "for any purpose with or without fee"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]

#: A notice counts as found when this share of its words stands in place.
IN_PLACE = 0.8

#: How many of a notice's rarest words are looked up, and how many must agree on its place.
LOOKED_UP, AGREEING = 5, 2


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    key: tuple[bytes, ...]  # equal to the words for a phrase

    @property
    def is_phrase(self) -> bool:
        return self.key == self.words


TEMPLATES = [Template(label, tuple(phrase.encode().split()), tuple(phrase.encode().split()))
             for phrase, label in PHRASES.items()] + [
    Template(label, tuple(notice.encode().split()), tuple(key.encode().split())) for label, notice, key in NOTICES]

VOCABULARY = frozenset(word for t in TEMPLATES for word in t.words)


def word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """The inverse document frequency of every licence word over all texts."""
    def counts(rows: dict[str, list]) -> dict[str, list]:
        seen = Counter(w for text in rows["text"] for w in VOCABULARY.intersection(words_of(text)))
        return {"word": list(seen), "n": list(seen.values())}

    rows = map_rows(docs.select("text"), counts, "word binary, n bigint").groupBy("word").agg(F.sum("n")).collect()
    found, total = {bytes(w): n for w, n in rows}, max(docs.count(), 1)
    return {w: math.log((total + 1) / (found.get(w, 0) + 1)) for w in VOCABULARY}


def _places(words: list[bytes], word: bytes) -> list[int]:
    places, at = [], -1
    try:
        while True:
            at = words.index(word, at + 1)
            places.append(at)
    except ValueError:
        return places


class LicenceIndex:
    """Template positions by word, rarest words first."""

    def __init__(self, rarity: dict[bytes, float]):
        self.rarest = []
        for t in TEMPLATES:
            order = sorted(range(len(t.words)), key=lambda i: (-rarity[t.words[i]], t.words[i], i))
            self.rarest.append((t, order[:1] if t.is_phrase else order[:LOOKED_UP]))

    def find(self, words: list[bytes]) -> list[tuple[Template, int, float]]:
        """Every template found: where it starts, and the share of its words in place."""
        present, cache, found = VOCABULARY.intersection(words), {}, []

        def places(word: bytes) -> list[int]:
            if word not in cache:
                cache[word] = _places(words, word) if word in present else []
            return cache[word]

        for t, rarest in self.rarest:
            starts = Counter(p - i for i in rarest for p in places(t.words[i]))
            for start, agreeing in sorted(starts.items()):
                if t.is_phrase:
                    if start >= 0 and tuple(words[start:start + len(t.words)]) == t.words:
                        found.append((t, start, 1.0))
                elif agreeing >= AGREEING:
                    near = words[max(start, 0):start + len(t.words)]
                    own = t.words[max(-start, 0):]
                    share = sum(map(bytes.__eq__, near, own)) / len(t.words)
                    if share >= IN_PLACE and any(
                            tuple(near[i:i + len(t.key)]) == t.key for i in range(len(near))):
                        found.append((t, start, share))
        return found


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns doc_id, n_words, places (array of label, is_phrase, start, share).
    A missing or empty text has no words and no places.  Repeated rows are each
    scanned; columns other than doc_id and text are ignored.
    """
    index = LicenceIndex(word_rarity(docs))

    def scan(rows: dict[str, list]) -> dict[str, list]:
        texts = list(map(words_of, rows["text"]))
        return {"doc_id": rows["doc_id"], "n_words": list(map(len, texts)), "places": [
            [{"label": t.label, "is_phrase": t.is_phrase, "start": start, "share": share}
             for t, start, share in index.find(words)] for words in texts]}

    return map_rows(docs.select("doc_id", "text"), scan,
                    "doc_id bigint, n_words bigint, "
                    "places array<struct<label:string,is_phrase:boolean,start:bigint,share:double>>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents; the score is the largest share of a template's words in place."""
    phrases = F.filter("places", lambda p: p["is_phrase"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return scan_licences(read_table(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
