"""Removal of repeated passages and strings against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lmkit.llm import repeated_bytes, repeated_words, repeats

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_documents(seed=1, n=90):
    """Invented texts with shared passages, copies, edited copies and periodic text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(30)]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(6)]
    texts = [None, "", "short", "ab " * 90, "ab " * 70, "x" * 300, "x" * 260 + "y"]
    while len(texts) < n:
        parts = [rng.choice([rng.choice(passages), " ".join(rng.choices(words, k=rng.randint(0, 40)))]) for _ in range(rng.randint(1, 5))]
        text = rng.choice([" ", "\n"]).join(parts)
        if rng.random() < 0.3:
            text = rng.choice(texts[7:] or ["z"])
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "é", " new "]) + text[at:]
        texts.append(text)
    ids = rng.sample(range(1000), n)
    return list(zip(ids, texts))


def plain_removal(sequences: dict, length: int) -> dict:
    """Per document, flags of the units covered by a window of a smaller document."""
    first = {}
    for doc_id in sorted(sequences):
        units = sequences[doc_id]
        for i in range(len(units) - length + 1):
            first.setdefault(tuple(units[i : i + length]), doc_id)
    out = {}
    for doc_id, units in sequences.items():
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            if first[tuple(units[i : i + length])] < doc_id:
                gone[i : i + length] = [True] * length
        out[doc_id] = gone
    return out


@pytest.mark.parametrize("length,seed", [(12, 1), (20, 2), (50, 3)])
def test_repeated_passages(spark, length, seed):
    rows = made_up_documents(seed)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    sequences = {i: WORD.findall((text or "").encode()) for i, text in rows}
    expected = plain_removal(sequences, length)
    got = {r["doc_id"]: r for r in repeated_words.remove_repeated_passages(frame, length).collect()}
    assert len(got) == len(rows) and any(map(any, expected.values()))
    for doc_id, words in sequences.items():
        kept = b" ".join(w for w, gone in zip(words, expected[doc_id]) if not gone).decode()
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"]) == (len(words), sum(expected[doc_id]))
        assert got[doc_id]["kept_text"] == kept


@pytest.mark.parametrize("length,seed", [(20, 4), (50, 5)])
def test_repeated_strings(spark, length, seed):
    rows = made_up_documents(seed)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    sequences = {i: (text or "").encode() for i, text in rows}
    expected = plain_removal(sequences, length)
    got = {r["doc_id"]: r for r in repeated_bytes.remove_repeated_strings(frame, length).collect()}
    assert len(got) == len(rows) and any(map(any, expected.values()))
    for doc_id, data in sequences.items():
        gone, row = expected[doc_id], got[doc_id]
        assert (row["n_bytes"], row["n_removed"]) == (len(data), sum(gone))
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert len(row["removed"]) == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_crowded_grams_give_the_same_runs(spark):
    rows = made_up_documents(6)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    passages = repeats.Passages(20, 8, repeated_words.word_units, repeated_words.deep_nodes)

    def covered(crowd):
        return {
            r["doc_id"]: {at + i for at, windows in r["runs"] for i in range(windows)}
            for r in repeats.repeated_runs(frame, passages, crowd).collect()
        }

    assert covered(0) == covered(100_000) != {}


def test_phrases_that_recur_in_other_text_are_not_compared(spark, monkeypatch):
    """Made-up texts that share a phrase shorter than a passage, and two that share a passage."""
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("abcdefgh", k=90)) + " a phrase of many texts " + "".join(rng.choices("abcdefgh", k=90))) for i in range(60)]
    passage = "".join(rng.choices("ijkl", k=55))
    rows += [(100 + i, f"{i} one {passage} {i} end") for i in range(2)]
    compared = []

    def keep(found, path):
        stored = overwrite(found, path)
        compared.extend(r["doc_id"] for r in stored.where("not whole").collect())
        return stored

    overwrite = repeats.overwrite
    monkeypatch.setattr(repeats, "overwrite", keep)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    removed = {r["doc_id"]: r["n_removed"] for r in repeated_bytes.remove_repeated_strings(frame).collect()}
    assert {i for i, n in removed.items() if n} == {101} and removed[101] >= 55
    assert set(compared) <= {100, 101}


def test_colliding_hashes_are_told_apart(monkeypatch):
    data = np.frombuffer(b"abcdabceabcd", np.uint8)
    starts, classes = np.array([0, 4, 8]), np.zeros(3, np.int64)
    assert len(set(repeated_bytes.equal_suffixes(data, starts, classes, 4))) == 2
    monkeypatch.setattr(repeated_bytes.SpanHashes, "equal", lambda self, a, b, lengths: np.ones(len(a), bool))
    numbers = repeated_bytes.equal_suffixes(data, starts, classes, 4)
    assert numbers[0] == numbers[2] != numbers[1]


def test_odd_rows(spark):
    text = " ".join(map(str, range(80)))
    frame = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text), (6, None)], "doc_id long, text string")
    words = repeated_words.remove_repeated_passages(frame).collect()
    strings = repeated_bytes.remove_repeated_strings(frame).collect()
    for rows in (words, strings):
        assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in rows) == [(0, False), (3, False), (3, False), (5, True), (6, False)]
    assert repeated_words.remove_repeated_passages(frame.limit(0)).collect() == []
    assert repeated_bytes.remove_repeated_strings(frame.limit(0)).collect() == []
