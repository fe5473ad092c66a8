"""Token alignment against both libraries on whole texts."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lmkit.llm import bpe, token_alignment
from tests.llm.test_tokens_and_language import odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_groups(texts):
    """Groups of (A ids, B ids) per text, from encoding it in one go."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        a_bytes = bpe.token_bytes(json.load(file))

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        groups, own = [], []
        if text:
            pair = [[(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, b_bytes(i)) for i in b.encode(text)]]
            ends = [np.cumsum([len(data) for _, data in side]).tolist() for side in pair]
            if all(b"".join(data for _, data in side) == (" " + text).encode() for side in pair):
                cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
                own = [[[i for (i, _), end in zip(pair[s], ends[s]) if low < end <= high] for s in (0, 1)] for low, high in zip(cuts, cuts[1:])]
        yield groups + own


def test_alignment_equals_that_of_whole_texts(spark):
    # Made-up texts; some hold white space and signs that one of the tokenizers changes.
    texts = odd_texts() + ["a \n b", "a\n\nb ", "▁x y", "x▁ y", "ends in space ", " starts so", "<s> </s> <0x0A>", "tab\tand\r\nreturn x\r y", "a  b", "_ _", "naïve café ½ x"]
    rows = list(enumerate(texts)) + [(900, texts[-1]), (None, "the cat")]
    frame = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, n_a string").repartition(11)
    expected = list(plain_groups([text for _, text in rows]))
    links = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    got = {row["doc_id"]: row for row in token_alignment.align_tokens(frame, *FILES).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), groups in zip(rows, expected):
        row, counts = got[doc_id], [links[a[-1], b[-1]] for a, b in groups]
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), text
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert row["n_groups"] == row["n_links"] == len(groups)
        assert row["count_sum"] == sum(counts)
        assert row["n_best"] == sum(n == highest[b[-1]] for n, (_, b) in zip(counts, groups))
    assert sum(not groups for groups in expected) < len(rows) / 2
    assert token_alignment.align_tokens(frame.limit(0), *FILES).collect() == []


def test_chunks_are_forgotten_without_losing_counts(spark, monkeypatch):
    texts = ["one two three", "two three four", "x y z"] * 3
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    usual = {row["doc_id"]: row for row in token_alignment.align_tokens(frame, *FILES).collect()}
    with open(FILES[0], encoding="utf-8") as text, open(FILES[1], "rb") as data:
        own = token_alignment.Aligner(text.read(), data.read())
    from lmkit.llm.text_arrays import texts_of
    import pyarrow as pa

    monkeypatch.setattr(token_alignment, "KNOWN_CHUNKS", 1)
    for i, text in enumerate(texts):
        codes, _ = own.chunks(texts_of(pa.array([text])))
        assert ";".join(own.groups[code] for code in codes) == usual[i]["groups"]
        assert len(own.codes) <= 3


def test_perfect_hash_is_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 1 << 60, 20_000)
    numbers = token_alignment.PairHash(np.unique(keys))
    assert sorted(numbers.find(np.unique(keys))) == list(range(len(np.unique(keys))))
    with pytest.raises(KeyError):
        numbers.find(np.array([-5]))
