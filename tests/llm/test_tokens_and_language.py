"""BPE and packing against the tokenizers library; languages on held-out texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmkit.llm import bpe, language, packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def odd_texts():
    """Made-up texts with odd white space, special tokens, rare characters and shared passages."""
    rng = random.Random(2)
    parts = ["the cat", " it's", "\n\n", "  ", "\t", "é", "漢字", "😀", "<|endoftext|>", "á", "\x85", "\x1c", "　", "᠎", "12,345", "don't", "ſ", "İ", "ΑΣ", "\r\n", "ɐ", "﻿", "—", "\x00"]
    shared = " ".join(rng.choice(["some", "longer", "passage", "of", "words,", "repeated"]) for _ in range(400))
    texts = [None, "", " ", "x" * 5000, " " * 3000, shared, shared[7:], "é" * 3000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    return texts + [texts[20 + i] + shared + texts[30 + i] for i in range(8)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(odd_texts()))
    return dict(rows), spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_encoding_equals_the_library(docs):
    texts, frame = docs
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = bpe.decode_ids(bpe.encode_texts(frame, file), file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, texts[row["doc_id"]]
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_shared_chunks_are_encoded_once():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        coder = bpe.Coder(file.read())
    passage = " ".join(f"word{i}" for i in range(2000)).encode()
    from lmkit.llm.text_arrays import Texts

    def encode(text):
        coder.encode(Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
        return len(coder.chunks)

    first = encode(b"one start " + passage)
    assert first > 20 and encode(b"quite another start " + passage) <= first + 2


def test_pieces_and_packing(spark, docs):
    texts, frame = docs
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    packed = packing.pack_pieces(packing.token_pieces(frame, file, size=64), size=64, slack=0, per_task=100).collect()
    sequences, found = {}, {}
    for row in packed:
        found.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert set(found) == set(texts)
    for doc_id, rows in found.items():
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        expected = [(i, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for i, at in enumerate(range(0, len(ids), 64))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    in_one_go = packing.best_fit(np.sort([r["length"] for r in packed])[::-1], 64)[2]
    assert len(sequences) <= len(in_one_go) + 1
    assert packing.pack_pieces(packing.token_pieces(frame.limit(0), file)).collect() == []


def test_pieces_too_long_to_share_a_sequence(spark):
    pieces = spark.range(500).selectExpr("id doc_id", "0 piece", "0L start", "60L length", "0L ids_crc32")
    rows = packing.pack_pieces(pieces, size=100, per_task=50).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows) == 500


def test_packed_sequences_hold_all_tokens(spark, docs):
    _, frame = docs
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    total = packing.token_pieces(frame, file, size=128).agg(F.sum("length")).first()[0]
    ids = [np.frombuffer(r["ids"], "<u4") for r in packing.packed_sequences(frame, file, size=128).collect()]
    assert sum(map(len, ids)) == total and max(map(len, ids)) <= 128
    assert sum(int((x == 1).sum()) for x in ids) >= frame.count()


def test_languages_of_held_out_texts(spark):
    # Invented words from the letters and endings typical of each language.
    rng = random.Random(4)
    ends = {"en": ["ing", "the", "tion", "ow"], "de": ["ung", "sch", "ein", "cht"], "fr": ["eau", "tre", "oux", "ique"], "es": ["ción", "ado", "los", "ar"], "fi": ["nen", "ssa", "kki"]}
    rows = [
        (i, " ".join(rng.choice("bdfglmnprst") + rng.choice(ends[lang]) for _ in range(40)), lang)
        for i, lang in enumerate(rng.choices(list(ends), k=400))
    ]
    frame = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !!", "de"), (902, "tion", None)], "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id % 3 != 1"))
    got = language.identify_language(frame, model).collect()
    tested = [r for r in got if r["doc_id"] % 3 == 1 and r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {900, 901}
    unlearned = language.train(frame.where("lang is null"))
    assert {r["lang_pred"] for r in language.identify_language(frame, unlearned).collect()} == {"und"}
    only = language.train(frame.where("lang = 'fr'"))
    assert {r["lang_pred"] for r in language.identify_language(frame.where("doc_id < 9"), only).collect()} == {"fr"}


def test_signs_for_numbers_are_no_letters():
    assert [language.has_letter(text) for text in ["½ ² ①", "_ 12", "x²", "é", "語"]] == [False, False, True, True, True]
