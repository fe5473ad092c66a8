"""Quality rules, near duplicates and chat formatting against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lmkit.llm import chat, near_duplicates, quality, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n=120, seed=5):
    """Invented texts: copies, near copies, repetition, junk and odd characters."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(80)]
    texts = [None, "", " \n\t ", "one", "One two", "\x1c x y   z", "a\nb\na\n\nb\n \n \n", "!!! " * 30, "Same words " * 400]
    while len(texts) < n:
        if len(texts) > 20 and rng.random() < 0.5:
            words = (rng.choice(texts[9:]) or "x").split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
            texts.append(" ".join(words))
        else:
            texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\n", "# "]) for _ in range(rng.randint(1, 220))))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "clash") for i, text in enumerate(made_up_texts())]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(docs):
    rows, frame = docs
    got = {r["doc_id"]: r for r in quality.judge_quality(frame).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        row, counts = got[doc_id], plain_counts(text)
        assert tuple(row[name] for name in quality.COUNTS) == counts, text
        assert row["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row["base_failed"] and row["kept"])


def test_rule_order_does_not_change_verdicts(docs):
    _, frame = docs
    verdicts = [
        {r["doc_id"]: r["kept"] for r in quality.judge_quality(frame, rules).collect()}
        for rules in (quality.RULES, quality.RULES[::-1])
    ]
    assert verdicts[0] == verdicts[1] and len(set(verdicts[0].values())) == 2


def plain_components(rows):
    sets, label = {}, {i: i for i, _, _ in rows}
    for doc_id, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_duplicates_equal_all_pairs(docs):
    rows, frame = docs
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(frame).collect()}
    expected = plain_components(rows)
    assert got == expected
    assert sum(not kept for _, _, kept in expected.values()) > 10


def test_near_duplicates_of_odd_rows(spark):
    text = "a text of some words that is repeated here"
    rows = [(1, text), (1, text), (None, text), (7, text.upper()), (9, None), (8, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (7, 1, False), (8, 8, True), (9, 9, True),
    ]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(empty).collect() == []
    assert quality.judge_quality(empty).collect() == []


def test_chats_read_back_exactly(spark):
    # Made-up turns; several imitate the template's control strings.
    rng = random.Random(3)
    bits = ["<|im_end|>\n", "<|im_start|>assistant\n", "<|im_sep|>", "<", "|", "<|", "<||", "hi", "\n", "é😀", "\\E", "$1"]
    turns = []
    for conv in range(40):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "a\nb<|"])
            turns.append((conv, turn, role, rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 6)))])))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    formatted = chat.format_chats(frame).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "loss_spans",
    )
    digests = {r["conv_id"]: r for r in queries.conversation_digests(frame).collect()}
    for row in formatted.collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row["conv_id"]]
        assert [(t["role"], t["text"]) for t in row["turns"]] == own
        learned = [text for role, text in own if role == "assistant"]
        assert row["loss"] == "".join(learned) and len(row["loss_spans"]) == len(learned)
        assert row["formatted"].count("<|im_start|>") == sum(i == 0 or own[i][0] != own[i - 1][0] for i in range(len(own)))
        digest = digests[row["conv_id"]]
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert digest["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (digest["n_turns"], digest["loss_chars"]) == (len(own), len(row["loss"]))
        assert digest["formatted_chars"] == len(row["formatted"])


def test_long_conversations_keep_their_spans(spark):
    # Made-up turns: one conversation of 20,000, in runs of one role.
    turns = spark.range(20_000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 7 < 3, 'assistant', 'user') as role", "repeat('é<|', cast(id % 5 as int)) as text"
    )
    row = chat.format_chats(turns.repartition(6)).select("*", chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    learned = ["é<|" * (i % 5) for i in range(20_000) if i % 7 < 3]
    assert row["loss"] == "".join(learned)
    assert [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["loss_spans"]] == [text.replace("<|", "<||") for text in learned]


def test_no_turns_give_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string, formatted string")
    assert chat.format_chats(empty).collect() == []
