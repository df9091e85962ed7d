"""A text quality classifier learned from good texts and unlabelled ones.

Trusted good texts (positives) are set against ordinary texts of unknown
quality, of which an estimated share, the class prior, is good as well.  A
linear scorer over plain text statistics minimises the non-negative unbiased
risk: the loss of positives taken as good, weighted by the prior, plus the loss
of unlabelled texts taken as bad less the part of it that is due to good texts;
where sampling makes that difference negative, it is pushed back up.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_rows, read_table

#: Rows of each kind, positive and unlabelled, that the scorer is fitted on at most.
FITTED_ROWS = 20_000

_KEEP = {
    "letters": bytes(b for b in range(256) if chr(b).isalpha() or b >= 0x80),
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "sentence": b".,;:!?'\"-()",
    "symbols": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:!?'\"-()"),
}
_DROP = {name: bytes(set(range(256)) - set(kept)) for name, kept in _KEEP.items()}


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe how a text is written, whatever its language; a missing text is empty."""
    text = text or ""
    data, words, lines = text.encode(), text.split(), text.split("\n")
    size, count = max(len(data), 1), max(len(words), 1)
    shares = [len(data.translate(None, drop)) / size for drop in _DROP.values()]
    repeats = sum(map(str.__eq__, words, words[1:])) / count
    top = Counter(words).most_common(1)[0][1] / count if words else 0.0
    lengths = np.fromiter(map(len, words), dtype=float, count=len(words)) if words else np.zeros(1)
    return [*shares, repeats, top, len(set(words)) / count ** 0.8, len(set(lines)) / len(lines),
            np.log1p(len(words)), np.log1p(len(words) / len(lines)), lengths.mean(), lengths.std()]


def _expand(values: np.ndarray) -> np.ndarray:
    """Standard scores within bounds, their sizes either side of the mean, and a constant."""
    values = np.clip(values, -4, 4)
    return np.hstack([values, np.abs(values), np.sqrt(np.abs(values)), np.ones((len(values), 1))])


@dataclass
class QualityScorer:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The chance from 0 to 1 that each text is good."""
        inputs = _expand((statistics - self.centre) / self.spread)
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))


def fit_scorer(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
               steps: int = 1500, rate: float = 0.05, shrink: float = 1e-4) -> QualityScorer:
    """Minimise the non-negative unbiased risk of a logistic scorer by gradient steps (Adam)."""
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-9
    good, mixed = (_expand((x - centre) / spread) for x in (positive, unlabelled))
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        a, b = np.clip(good @ weights, -30, 30), np.clip(mixed @ weights, -30, 30)
        chance_a, chance_b = 1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-b))
        as_bad = np.log1p(np.exp(b)).mean() - prior * np.log1p(np.exp(a)).mean()
        slope_bad = mixed.T @ chance_b / len(mixed) - prior * (good.T @ chance_a) / len(good)
        slope_good = prior * (good.T @ (chance_a - 1)) / len(good)
        slope = slope_good + slope_bad if as_bad >= 0 else -slope_bad
        slope = slope + shrink * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return QualityScorer(centre, spread, weights)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A third of the documents, kept from learning to measure it."""
    text = F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % 3 == 1, F.lit(False))


def _fitting_rows(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of at most FITTED_ROWS positives and as many texts taken without regard to labels."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    ids = [frame.where(~held_out()).select("doc_id", F.lit(kind).alias("kind"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_ROWS)
           for kind, frame in ((1, good), (0, docs))]
    # Two bounded lists of ids: the texts are picked where they lie, without a shuffle.
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1])), "doc_id")

    def statistics(rows: dict[str, list]) -> dict[str, list]:
        return {"kind": rows["kind"], "statistics": list(map(text_statistics, rows["text"]))}

    rows = map_rows(chosen.select("kind", "text"), statistics, "kind int, statistics array<double>").collect()
    width = len(text_statistics(""))
    return tuple(np.array(sorted(r.statistics for r in rows if r.kind == kind)).reshape(-1, width)
                 for kind in (1, 0))


def learn_scorer(docs: DataFrame, labels: DataFrame) -> QualityScorer | None:
    """Fit a scorer on the documents that are not held out; None where no good text is known.

    The class prior is the share of good texts among the labelled ones.
    """
    known = (labels.where(~held_out() & F.col("quality").isin(0, 1))
             .agg(F.avg(F.col("quality").cast("double"))).first()[0])
    if not known:
        return None
    positive, unlabelled = _fitting_rows(docs, labels)
    if not len(positive) or not len(unlabelled):
        return None
    return fit_scorer(positive, unlabelled, min(known, 0.99))


def quality_score(scorer: QualityScorer | None, text: str = "text") -> Column:
    """A column from 0 to 1, higher for better texts; a missing text is scored as an empty one.

    Without a scorer every text scores 0.5, so none is rejected.
    """
    if scorer is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.score(np.array([text_statistics(t) for t in texts])) if len(texts) else [],
                         dtype="float64")

    return score(F.col(text))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, learning from the labels of those not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    scorer = learn_scorer(docs, read_table(spark, folder, "labels", "doc_id", "quality"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
