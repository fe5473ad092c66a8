"""Licence phrases and notices against plain Python."""

from __future__ import annotations

import random
import re

from lmkit.llm import licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain_places(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_search(spark):
    # Made-up texts of few words, so that phrases meet, overlap and stand side by side.
    rng = random.Random(1)
    bits = ["MIT", "license", "License", "apache", "general", "public", "é", "x1", "Å", "the"]
    texts = [None, "", "mit", "-- !", "mit license" * 3, "MIT\n\x00license", "general general public license public license"]
    texts += ["".join(rng.choice(bits) + rng.choice([" ", ", ", "\n", "-", "_", ""]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[9:12], "doc_id long, text string, labels string, gram int").repartition(4)
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        row, (n_words, found) = got[doc_id], plain_places(text)
        assert (row["n_words"], row["n_base"]) == (n_words, len(found)), text
        assert (row["first_word"], row["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(found and row["base_labels"].split(",")) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert licenses.scan_licenses(frame.limit(0)).collect() == []


def test_changed_notices_are_found_and_fragments_are_not(spark):
    text = next(t.text for t in licenses.NOTICES if t.label == "mit" and t.slack)
    words = text.split()
    rows = [
        (1, "Some words before. " + text.upper().replace(" ", "\n")),
        (2, " ".join(words[:20] + ["quite", "new", "words"] + words[20:35] + words[37:])),
        (3, " ".join(words[:12])),
        (4, " ".join(sorted(words))),
        (5, "Licensed under CC BY-NC 4.0."),
    ]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: row["labels"] for i, row in got.items()} == {1: "mit", 2: "mit", 3: "", 4: "", 5: "cc-by"}
    assert got[1]["score"] == 1 and 0.8 <= got[2]["score"] < 1 and got[3]["score"] < 0.4
    assert {row["n_base"] for row in got.values()} == {0}


def test_hot_and_long_texts(spark):
    rows = [(1, "mit license " * 50_000), (2, "word " * 300_000 + "apache license")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["last_word"]) == (50_000, 99_998)
    assert (got[2]["n_base"], got[2]["first_word"]) == (1, 300_000)
