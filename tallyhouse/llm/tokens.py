"""Token ids of whole texts, made quickly by remembering the ids of words seen before.

It serves tokenizers for which white space only separates words (checked when
one is loaded).  Then the ids of a text are the ids of its white-space-free
pieces in order, and each distinct piece has to be encoded once only.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array

#: Distinct pieces a worker remembers; the table starts afresh beyond it.
REMEMBERED = 1_000_000

#: Marks that, however many follow a word, never join its letters.
MARKS = ".,;:!?*#$%&|"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\n\r\t" else b for b in range(256))
_SAME_CASE = bytes(32 if b in b"\n\r\t" else b for b in range(256))

# Byte-level vocabularies write a byte as the Latin-1 character of its value if that is
# visible, and the other bytes in order as the characters from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _VISIBLE))}


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _packed(ids) -> bytes:
    return array("I", ids).tobytes()


def _plain(word: str) -> bool:
    """Whether normalising and lower-casing leave a word of letters as it is."""
    return word.isalpha() and (
        word.isascii() or word.lower() == word and unicodedata.is_normalized("NFC", word))


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, special tokens not added.

    As a dictionary it holds the ids of the pieces seen so far.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.whole("ab cd") != self.whole("ab") + self.whole(" \n cd"):
            raise ValueError(f"{path}: white space must only separate words")
        lowers = self.whole("AB") == self.whole("ab")
        self.fold = _LOWER if lowers else _SAME_CASE
        # Letters and the marks after them may skip normalising and splitting if that changes nothing.
        self.direct = lowers and all(
            self.whole(w + end) == self._letters(w) + self.whole(end)
            for w in ("a", "the", "zebras", "ça", "año", "größe", "слово") for end in ("", ".", ",%%", "!*"))

    def whole(self, text: str) -> bytes:
        """The ids of a text, encoded in one piece."""
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        by_byte = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return _packed([t.id for t in self.tokenizer.model.tokenize(by_byte)])

    def __missing__(self, piece: bytes) -> bytes:
        word = piece.decode()
        letters = word.rstrip(MARKS)
        if not letters or not self.direct or not _plain(letters):
            ids = self.whole(word)
        elif letters == word:
            ids = self._letters(word)
        else:
            ids = self[letters.encode()] + self[word[len(letters):].encode()]
        self[piece] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        if len(self) > REMEMBERED:
            self.clear()
        find = self.__getitem__
        # Special tokens are matched in the text as written, so such texts are encoded whole.
        return [self.whole(t) if t and "<|" in t
                else b"".join(map(find, (t or "").encode().translate(self.fold).split(b" ")))
                for t in texts]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)
