"""Spelling variants against plain Python over all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from lmkit.llm import spelling

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def plain_words(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in LETTERS.findall(text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(rows):
    n = plain_words(rows)
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
    found = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        found[word] = form[word], root, n[word], len(near[word]), n.get(form[word])
    return found


@pytest.mark.parametrize("cell_words", [4000, 25])
def test_groups_equal_all_pairs(spark, monkeypatch, cell_words):
    # Made-up words, some far more frequent, with every kind of edit, and very long ones.
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(7)
    usual = ["".join(rng.choices("aeinrstléßÀ÷", k=rng.randint(6, 12))) for _ in range(60)] + ["é" * 40, "x" * 70]
    words = []
    for word in usual:
        for _ in range(rng.choice([3, 12, 40])):
            other = list(word)
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(other))
                other[at : at + 1] = rng.choice([[], [rng.choice("aeé")], [other[at], rng.choice("aeé")]])
            words += ["".join(other)] * rng.choice([1, 2, 3])
        words += [word.upper() if rng.random() < 0.1 else word] * rng.choice([2, 30, 300, 4000])
    rng.shuffle(words)
    rows = [(i, rng.choice([" ", "-", "\n"]).join(words[i * 50 : i * 50 + 50])) for i in range(len(words) // 50)]
    rows += [(5000, None), (5001, ""), (5002, "short 12"), rows[0]]
    frame = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, n int").repartition(5)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_spellings(frame).collect()}
    expected = plain_groups(rows)
    assert got == expected
    assert sum(form is not None and form != root for form, root, *_ in expected.values()) > 0
    assert spelling.group_spellings(frame.limit(0)).collect() == []
