"""Token ids, counts, the store of ids and packing, against the tokenizers library."""

import os
import random
import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import packing, token_counts, token_store
from tallyhouse.llm.common import new_folder
from tallyhouse.llm.tokens import default_tokenizer, encoder
from tests.llm.rows import ODD_TEXTS, documents

LETTERS = st.text(st.sampled_from("abtheing AB.,'s!?*\n 12éßñ▁<|>"), max_size=60)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def _whole(library, text, end):
    return array("I", library.encode(text or "", add_special_tokens=False).ids + [end]).tobytes()


@settings(max_examples=300, deadline=None)
@given(st.one_of(LETTERS, st.text(max_size=30)))
def test_pieces_encode_as_the_whole_text(text):
    own = encoder(default_tokenizer())
    assert own.encode([text]) == [own.whole(text)]


@settings(max_examples=300, deadline=None)
@given(LETTERS, st.booleans())
def test_counts_equal_the_unigram_model(text, by_byte):
    rng = random.Random(5)
    pieces = ["▁", "▁a", "a", "b", "ab", "th", "the", "▁the", "ing", "in", "g", "t", "e", ".", "é", "tt"]
    scores = {p: -float(rng.randint(1, 4)) for p in pieces}
    if by_byte:
        scores |= {f"<0x{b:02X}>": -9.0 for b in range(256)}
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, by_byte))
    model.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = token_counts.UnigramCounter({"<unk>": 0.0, **scores})
    assert counter.count(text) == len(model.encode(text, add_special_tokens=False).ids)


def test_counts_of_odd_documents(spark):
    vocabulary = default_tokenizer("piece_bpe_32k.model")
    scores = token_counts.rank_scores(vocabulary)
    model = Tokenizer(models.Unigram([("<unk>", min(scores.values())), *scores.items()], 0, True))
    model.pre_tokenizer = pre_tokenizers.Metaspace()
    got = {r.doc_id: r.n_tokens for r in
           token_counts.token_counts(documents(spark, ODD_TEXTS), vocabulary).collect()}
    assert got == {i: len(model.encode(t or "", add_special_tokens=False).ids)
                   for i, t in enumerate(ODD_TEXTS)}
    assert token_counts.token_counts(documents(spark, []), vocabulary).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500))
def test_codes_round_trip_and_give_any_id(ids):
    codes = token_store.encode_ids(np.array(ids, dtype="u4"))
    assert token_store.decode_ids(codes).tolist() == ids
    for at in range(0, len(ids), 1 + len(ids) // 40):
        assert token_store.id_at(codes, at) == ids[at]


def test_store_returns_every_document_in_order(spark, library):
    docs = documents(spark, ODD_TEXTS).repartition(3)
    path = new_folder(spark, "store")
    token_store.write_token_store(docs, path, default_tokenizer(), segment_tokens=50)
    rows = sorted(token_store.read_token_store(spark, path).collect(), key=lambda r: r.doc_id)
    expected = [_whole(library, t, 1) for t in ODD_TEXTS]
    assert [bytes(r.ids) for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) // 4 for i in range(len(rows))]
    everything = array("I", b"".join(expected))
    for at in (0, 1, 7, len(everything) // 2, len(everything) - 1):
        assert token_store.token_at(spark, path, at) == everything[at]
    with pytest.raises(IndexError):
        token_store.token_at(spark, path, len(everything))


def test_store_of_no_documents(spark):
    path = new_folder(spark, "store")
    token_store.write_token_store(documents(spark, []), path, default_tokenizer())
    assert token_store.read_token_store(spark, path).count() == 0


def test_packed_pieces_restore_the_documents(spark, library):
    rows = packing.packed_documents(documents(spark, ODD_TEXTS), default_tokenizer(), capacity=64).collect()
    texts, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4 <= 64
        texts[r.doc_id] = texts.get(r.doc_id, b"") + bytes(r.ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts == {i: _whole(library, t, 0) for i, t in enumerate(ODD_TEXTS)}
    for own in places.values():
        assert [a for a, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert packing.packed_documents(documents(spark, []), default_tokenizer()).count() == 0


def test_sum_of_squares_choice_is_the_smallest():
    rng = random.Random(1)
    packer, gaps = packing.SumOfSquaresPacker(12), []

    def squares(of):
        return sum(of.count(g) ** 2 for g in range(1, 13))

    for _ in range(400):
        length = rng.randint(1, 12)
        choices = [squares([*gaps, 12 - length])] + [
            squares([*gaps[:i], g - length, *gaps[i + 1:]]) for i, g in enumerate(gaps) if g >= length]
        sequence, offset = packer.place(length)
        if sequence == len(gaps):
            gaps.append(12)
        assert gaps[sequence] == 12 - offset
        gaps[sequence] -= length
        assert squares(gaps) == min(choices)


def test_sequences_are_nearly_full():
    rng = random.Random(2)
    lengths = sorted((min(2048, int(rng.lognormvariate(6.4, 1)) + 1) for _ in range(10_000)), reverse=True)
    packer = packing.SumOfSquaresPacker(2048)
    for length in lengths:
        packer.place(length)
    assert packer.made <= 1.01 * -(-sum(lengths) // 2048)


def test_digest_queries(spark, data_dir, library):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    start = 0
    for r in sorted(token_store.stored_token_digests(spark, folder).collect()):
        ids = _whole(library, texts[r.doc_id], 1)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    for r in packing.packed_document_digests(spark, folder).where("piece = 0").collect():
        assert r.ids_crc32 == zlib.crc32(_whole(library, texts[r.doc_id], 0)[:4 * 2048])
