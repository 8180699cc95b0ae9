"""Encoding against the tokenizers library, and decoding as a round trip."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import bpe


@pytest.fixture(scope="module")
def source():
    return bpe.read_vocabulary()


def random_texts(count):
    pick = random.Random(5)
    signs = [*"aab  \n'st1,", *map(chr, (0xE9, 0x416, 0x558, 0x4E2D, 0x2019, 0x3000, 0x85, 0x1C, 0x1F600, 0x323B0))]
    return ["".join(pick.choices(signs, k=pick.randrange(300))) for _ in range(count)]


def test_ids_equal_those_of_the_library(source):
    library = Tokenizer.from_str(source)
    texts = ["", " ", "a" * 30_001, "ab" * 20_000, "it's <|endoftext|> over<|endoftext|>", *random_texts(300)]
    encoder = bpe.Encoder(bpe.Vocabulary(source))
    for text, ids in zip(texts, encoder.encode(texts, len(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_texts_in_pieces(source, monkeypatch):
    texts = random_texts(40)
    whole = bpe.Encoder(bpe.Vocabulary(source)).encode(texts, len(texts))
    monkeypatch.setattr(bpe, "PIECE_CHARS", 16)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 5)
    assert bpe.Encoder(bpe.Vocabulary(source)).encode(texts, len(texts)) == whole


def test_columns_round_trip(spark, source):
    rows = [(1, "so it's 10 o'clock\n\n  now", "x"), (2, None, "x"), (3, "", "x"), (1, "\u4e2d <|endoftext|>", None)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, "doc_id bigint, text string, tokens string")
        found = bpe.decode(bpe.encode(docs, source), source).collect()
        assert sorted((r.doc_id, r.decoded) for r in found) == sorted((i, t or "") for i, t, _ in given)


def test_cut_characters_and_other_files(spark, source):
    encoder = bpe.Encoder(bpe.Vocabulary(source))
    ids, = encoder.encode(["\U0001F9FF"], 1)
    cut = spark.createDataFrame([(ids[:-4],), (None,)], "tokens binary")
    assert [r.decoded for r in bpe.decode(cut, source).collect()] == ["\ufffd", None]
    with pytest.raises(ValueError):
        bpe.Vocabulary(source.replace('"add_prefix_space":false', '"add_prefix_space":true')
                       .replace('"add_prefix_space": false', '"add_prefix_space": true'))
