"""Piece encoding against the SentencePiece library, and exact round trips under dropout."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import pieces
from ledgerloom.llm.pieces import MODEL_FILE, Encoder, decode, decode_pieces, encode, load_model

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
MODEL, LIBRARY = load_model(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH)
PLAIN, VARIED = Encoder(MODEL, 0, 0.0), Encoder(MODEL, 1, 0.3)
TEXTS = ["", None, " ", "Hello  world\n x", "a\tb ", "日本é\x00 ok", "abab aaaaaaaaaaaaaaaa", "the " * 3000, "internationalisation" * 40,
         "<s> </s> <0x41> <unk>", "  lead", "🙂" * 50, "x" * 5000]


def test_without_dropout_pieces_are_the_librarys():
    got = PLAIN.encode(pa.array(TEXTS, pa.string())).to_pylist()
    assert got == [LIBRARY.encode(t or "") for t in TEXTS]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("abehnorst  ▁\n.é"), st.characters(exclude_categories=["Cs"])), max_size=60), max_size=6))
def test_round_trip(texts):
    column = pa.array(texts, pa.string())
    for encoder in (PLAIN, VARIED):
        assert decode_pieces(encoder.encode(column), MODEL).to_pylist() == texts
    marked = [t for t in texts if "▁" not in t]
    assert PLAIN.encode(pa.array(marked, pa.string())).to_pylist() == [LIBRARY.encode(t) for t in marked]


def test_words_merge_alike_by_heap_and_together():
    for text in ("the internationalisation of", "aaaaaaaabbbb", "wonderful"):
        symbols = MODEL.symbols[[ord(c) for c in " " + text.replace(" ", "")]][:30]
        word = np.uint64(77)
        padded = np.full((1, 32), -1, np.int32)
        padded[0, : len(symbols)] = symbols
        together = VARIED._merge_words(np.array([word]), padded)[0]
        assert together[together >= 0].tolist() == VARIED.merge_word(word, symbols)


def test_only_merges_that_the_vocabulary_has_are_hashed(monkeypatch):
    mix, hashed = pieces.mix, []
    monkeypatch.setattr(pieces, "mix", lambda h: hashed.append(np.size(h)) or mix(h))
    rows = np.full((1000, 32), -1, np.int32)
    rows[:, :4] = MODEL.symbols[[ord(c) for c in " the"]]
    merged = VARIED._merge_words(np.arange(1000, dtype=np.uint64), rows)
    assert ((merged >= 0).sum(axis=1) <= 4).all()
    assert sum(hashed) < 20 * len(rows)  # a word of four symbols has ten places for merges, each hashed twice at most


def test_seeds_vary_and_repeat(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, pieces string")
    runs = [[r[0] for r in df.select(encode(df.text, MODEL, seed, 0.2)).collect()] for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    back = df.select(decode(encode(df.text, MODEL), MODEL)).collect()
    assert [r[0] for r in back] == [t or "" for t in TEXTS]


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_empty_columns(texts):
    assert PLAIN.encode(pa.array(texts, pa.string())).to_pylist() == [[] for _ in texts]


def test_every_occurrence_of_a_word_is_varied():
    word = " internationalisation"
    forms = lambda rows: {tuple(r) for r in rows.to_pylist()}
    starts = {tuple(r[:3]) for r in VARIED.encode(pa.array([f"{word} {i}" for i in range(200)])).to_pylist()}
    assert len(starts) > 8
    assert len(forms(VARIED.encode(pa.array([word] * 200), pa.array(range(200), pa.int64())))) > 8


def test_shared_merges_give_what_each_occurrence_gives():
    text = "the internationalisation of wonderful words and the other words " * 40
    symbols = MODEL.symbols[[ord(c) for c in " " + text.strip()]]
    starts = np.array([i for i, c in enumerate(" " + text.strip()) if c == " "])
    sizes = np.diff(np.r_[starts, len(symbols)])
    keys = np.arange(len(starts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, sample, which = np.unique([text.split()[i] for i in range(len(starts))], return_index=True, return_inverse=True)
    out, at, counts = VARIED._merge_varied(keys, starts, sizes, symbols, sample, which)
    for i in range(len(starts)):
        assert out[at[i] : at[i] + counts[i]].tolist() == VARIED.merge_word(keys[i], symbols[starts[i] : starts[i] + sizes[i]])
