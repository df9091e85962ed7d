"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary entries that end at each
character of a word.  For each end the best score and the number of pieces on
the best path are carried forward, so no path has to be walked back.  Scores
are added left to right, the longest of equally good last pieces wins, and
characters outside the vocabulary cost ten below the lowest score, are joined
with their neighbours and count one piece, or one for each byte where the
vocabulary has byte pieces.  These are the rules of the common unigram
tokenizers, so the counts equal the lengths of their outputs.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.common import map_rows, read_table
from tallyhouse.llm.tokens import default_tokenizer

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

#: Distinct words a worker remembers; the table starts afresh beyond it.
REMEMBERED = 1_000_000


class UnigramCounter(dict):
    """Counts pieces of texts; as a dictionary it holds the counts of the words seen so far."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(scores.values()) - 10.0
        self.by_byte = all(f"<0x{b:02X}>" in scores for b in range(256))

    def __missing__(self, word: str) -> int:
        text = SPACE + word
        size = len(text)
        best, pieces, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        found = self.matches.iter(text)
        match = next(found, None)
        for end in range(1, size + 1):
            score, start = -math.inf, end - 1
            known = False  # whether a piece of one character ends here
            while match is not None and match[0] == end - 1:
                length, own = match[1]
                known |= length == 1
                if (total := own + best[end - length]) > score:
                    score, start = total, end - length
                match = next(found, None)
            if not known and (total := self.unknown + best[end - 1]) > score:
                joined = unknown[end - 1] and not self.by_byte
                best[end], unknown[end] = total, True
                pieces[end] = pieces[end - 1] + (
                    len(text[end - 1].encode()) if self.by_byte else 0 if joined else 1)
            else:
                best[end], pieces[end] = score, pieces[start] + 1
        self[word] = pieces[size]
        return pieces[size]

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; a missing or empty text has none."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        # A leading space opens the first word itself.
        return sum(map(self.__getitem__, words[1:] if not words[0] else words))


def rank_scores(path: str) -> dict[str, float]:
    """Unigram scores of a SentencePiece vocabulary file.

    A file of merges has ranks for scores.  They are taken as frequency ranks,
    so by Zipf's law the piece of rank r scores -ln(r + 1), less ln of the
    harmonic number that makes the probabilities sum to one.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    words = sorted((i for i in ids if not model.is_byte(i)), key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(words))))
    scores = {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(words)}
    lowest = min(scores.values())
    return {**scores, **{model.id_to_piece(i): lowest for i in ids if model.is_byte(i)}}


@functools.lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    """The worker process's counter for a vocabulary file, kept between tasks."""
    return UnigramCounter(rank_scores(path))


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The number of unigram tokens of every document: doc_id, n_tokens.

    A missing or empty text has none.  Repeated rows are each counted; other
    columns are ignored.
    """
    def counts(rows: dict[str, list]) -> dict[str, list]:
        own = counter(vocabulary)
        if len(own) > REMEMBERED:
            own.clear()
        return {"doc_id": rows["doc_id"], "n_tokens": list(map(own.count, rows["text"]))}

    return map_rows(docs.select("doc_id", "text"), counts, "doc_id bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary."""
    return token_counts(read_table(spark, folder, "documents", "doc_id", "text"),
                        vocabulary or default_tokenizer("piece_bpe_32k.model"))
