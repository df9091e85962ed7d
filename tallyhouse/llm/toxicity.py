"""A toxicity classifier: a factorization machine over the hashed terms of a text.

Terms are the text's different words and the beginnings of longer ones, which
inflected and invented forms share.  Every term has a weight, and a short vector
whose inner product with another term's vector is the weight of the pair.  So the
score can tell an insult next to the mention of a group from either alone, which
weights that are merely added up can't.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_rows, read_table, words_of

#: Labelled texts of each kind, toxic and not, that the machine is fitted on at most, and their largest length.
FITTED_ROWS, FITTED_LENGTH = 10_000, 20_000

#: Bytes of the beginning of a longer word that are a term of their own.
BEGINNING = 5

#: Fitted texts that a term must occur in to count.
LEAST_TEXTS = 2

#: Standard deviations from an even spread at which a term learns at full pace.
CERTAIN = 5

#: Length of the terms' vectors.
RANK = 4


def hashed_terms(text: str | None) -> np.ndarray:
    """The different terms of a text as ascending 32-bit hashes; a missing text has none."""
    words = set(words_of(text))
    terms = set(map(crc32, words)) | {crc32(w[:BEGINNING], 1) for w in words if len(w) > BEGINNING}
    found = np.fromiter(terms, dtype="u4", count=len(terms))
    found.sort()
    return found


@dataclass
class FactorizationMachine:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The chance from 0 to 1 that each text, given by its terms, is toxic; unknown terms don't count."""
        flat, starts = self.known(texts)
        return _chance(_sums(self.weights, flat, starts) + self.bias + _pairs(self.factors, flat, starts)[0])

    def known(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the texts' known terms, one text after the other, and where each text starts."""
        flat = np.concatenate([*texts, np.zeros(0, "u4")])
        owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        place = np.searchsorted(self.terms, flat)
        known = self.terms[np.minimum(place, len(self.terms) - 1)] == flat if len(self.terms) else np.zeros(0, bool)
        return place[known], np.searchsorted(owner[known], np.arange(len(texts) + 1))


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _sums(values: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the terms' values for each text."""
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values[flat], axis=0)])
    return running[starts[1:]] - running[starts[:-1]]


def _pairs(factors: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the weights of all pairs of its terms, and the sum of its terms' vectors."""
    together = _sums(factors, flat, starts)
    return ((together ** 2).sum(axis=1) - _sums((factors ** 2).sum(axis=1), flat, starts)) / 2, together


def _telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms that one kind of text has more often than chance would give it, and the pace they learn at.

    The many ordinary words hardly learn, so a long text doesn't add up their noise.
    """
    terms, place, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    found = np.bincount(place, np.repeat(toxic, list(map(len, texts))), len(terms))
    share = toxic.mean()
    deviations = np.abs(found - counts * share) / np.sqrt(counts * share * (1 - share) + 1)
    kept = (counts >= LEAST_TEXTS) & (deviations >= 1)
    return terms[kept], np.minimum(deviations[kept] / CERTAIN, 1) ** 4


def fit_machine(texts: list[np.ndarray], toxic: np.ndarray, shares: np.ndarray, passes: int = 8,
                rate: float = 0.1, shrink: float = 1e-4, batch: int = 256) -> FactorizationMachine:
    """Minimise the logistic loss by gradient steps with a rate for each number (AdaGrad).

    ``shares`` weighs the texts, so that both kinds count by how frequent they really are.
    """
    terms, pace = _telling_terms(texts, toxic)
    random = np.random.default_rng(0)
    machine = FactorizationMachine(terms, 0.0, np.zeros(len(terms)),
                                   random.normal(0, 0.02, (len(terms), RANK)) * pace[:, None])
    flat, starts = machine.known(texts)
    chance = np.average(toxic, weights=shares)
    bias, squares = np.array([np.log(chance / (1 - chance))]), [np.full(n, 1e-6) for n in (1, len(terms), (len(terms), RANK))]
    for _ in range(passes):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            sizes = starts[own + 1] - starts[own]
            ends = np.cumsum([0, *sizes])
            places = flat[np.arange(ends[-1]) + np.repeat(starts[own] - ends[:-1], sizes)]
            pairs, together = _pairs(machine.factors, places, ends)
            slope = shares[own] * (_chance(bias + _sums(machine.weights, places, ends) + pairs) - toxic[own]) / len(own)
            used, inverse = np.unique(places, return_inverse=True)
            by_term = np.repeat(slope, sizes)
            total = np.bincount(inverse, by_term, len(used))
            vectors = np.stack([np.bincount(inverse, by_term * np.repeat(together[:, k], sizes), len(used))
                                for k in range(RANK)], axis=1) - machine.factors[used] * total[:, None]
            for values, square, rows, step, paces, least in (
                    (bias, squares[0], slice(None), slope.sum(), 1.0, 0.0),
                    (machine.weights, squares[1], used, total, pace[used], shrink),
                    (machine.factors, squares[2], used, vectors, pace[used, None], shrink)):
                square[rows] += step ** 2
                size = rate * paces / np.sqrt(square[rows])
                moved = values[rows] - size * step
                values[rows] = np.sign(moved) * np.maximum(np.abs(moved) - size * least, 0)
    machine.bias = float(bias[0])
    return machine


def held_out() -> Column:
    """A fifth of the documents, kept from learning to measure it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_machine(docs: DataFrame, labels: DataFrame) -> FactorizationMachine | None:
    """Fit a machine on labelled documents that are not held out; None unless both kinds are known.

    A document with several labels counts as toxic if one of them says so.
    """
    known = (labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(FITTED_ROWS) for kind in (0, 1)]
    # Two bounded lists of ids: the texts are picked where they lie, without a shuffle.
    texts = (docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= FITTED_LENGTH)
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))

    def terms(rows: dict[str, list]) -> dict[str, list]:
        return rows | {"terms": [hashed_terms(t).tobytes() for t in rows["text"]]}

    rows = (map_rows(texts, terms, "doc_id bigint, toxic int, terms binary")
            .groupBy("doc_id").agg(F.min(F.struct("toxic", "terms")).alias("own")).select("doc_id", "own.*").collect())
    rows.sort(key=lambda r: r["doc_id"])
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    if len(set(toxic.tolist())) < 2:
        return None
    share = np.array([totals[kind] / (toxic == kind).sum() for kind in (0, 1)])
    shares = share[toxic.astype(int)]
    return fit_machine([np.frombuffer(r["terms"], "u4") for r in rows], toxic, shares / shares.mean())


def toxicity_score(machine: FactorizationMachine | None, text: str = "text") -> Column:
    """A column from 0 to 1, higher for likelier toxic texts; a missing text is scored as an empty one.

    Without a machine every text scores 0.
    """
    if machine is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        # Few texts at a time, as the terms of long ones take memory.
        parts = [machine.score(list(map(hashed_terms, texts.iloc[at:at + 500]))) for at in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([*parts, np.zeros(0)]))

    return score(F.col(text))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labels of those not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    machine = learn_machine(docs, read_table(spark, folder, "labels", "doc_id", "toxic"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
