"""Token ids and decoded texts against the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from cdxforge.llm import piece_codec

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    return piece_codec.load(MODEL)


def _random_texts(seed, parts, count, longest):
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(longest))) for _ in range(count)]


def _assert_same(texts, model, library):
    ids = piece_codec.encode_texts(pa.array(texts, pa.string()), model)
    assert ids.to_pylist() == [[*library.encode(t or ""), library.eos_id()] for t in texts]
    decoded = piece_codec.decode_ids(ids, pa.array(model.surface, pa.binary())).to_pylist()
    assert decoded == [library.decode(i) for i in ids.to_pylist()]


def test_odd_texts(model, library):
    odd = ["", None, " ", "  two  spaces ", "\ttab\n\n", "▁x", "▁ x", " é🙂", "<s>hi</s>", "<0x41>", "\x00", "ﬁ①", "中文中文"]
    _assert_same([*odd, "a" * 1000, " " * 1000, "the " * 500, "the" * 500, *odd], model, library)
    _assert_same([None, ""], model, library)


def test_random_texts_of_few_letters_many_of_whose_pairs_compete(model, library):
    _assert_same(_random_texts(1, "aethnsior", 400, 300), model, library)
    _assert_same(_random_texts(2, [*"abeth▁ -10=_\n\té中①🙂", "  ", "in", "the", "ing"], 600, 200), model, library)


def test_long_words_are_merged_as_short_ones_are(model, library, monkeypatch):
    texts = _random_texts(3, [*"aethn ", "the", "in"], 200, 60)
    monkeypatch.setattr(piece_codec, "LONG_WORD", 3)
    _assert_same(texts, model, library)


def test_bytes_that_are_no_characters(model, library):
    for ids in ([3 + 0xE2, 3 + 0x96, 13], [28705, 3 + 0xFF, 3 + 0xC3, 3 + 0xA9, 2], []):
        found = piece_codec.decode_ids(pa.array([ids], pa.list_(pa.int32())), pa.array(model.surface, pa.binary()))
        assert found.to_pylist() == [library.decode(ids)]


def test_rows_with_extra_columns_repeats_and_nulls(spark, model, library):
    rows = [(1, "one two", "x"), (1, "one two", "y"), (None, None, None), (2, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    decoded = piece_codec.decode(piece_codec.encode(docs, model), model)
    expected = [(i, [*library.encode(t or ""), 2], t or "") for i, t, _ in rows]
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(expected, key=str)
    assert piece_codec.encode(docs.limit(0), model).count() == 0
