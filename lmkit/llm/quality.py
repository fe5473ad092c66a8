"""Rule-based quality filtering with a short-circuit cascade.

Every rule looks at the whole text and has a fixed verdict; a text is kept if
no rule rejects it. What the cascade decides is the order: all rules are timed
on a sample of the texts, then run by rejections per second, and a text that
one rule rejected is not shown to the next. The order changes only the cost.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lmkit.llm.text_arrays import WHITE, SpanHashes, Texts, blocks, covered, mix, repeated
from lmkit.runtime import ship_package

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) >= 0xC0)
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
CONTINUES = (np.arange(256) & 0xC0) == 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def per_text(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Word, character, symbol, line and repetition counts of whole texts."""
    n = len(texts)
    starts, ends, owner = texts.words()
    hashes = SpanHashes.of_bytes(texts.data)
    in_word = ~WHITE[texts.data]

    first, last, line_owner = texts.pieces(texts.data != 10)
    words_before = np.concatenate([[0], np.cumsum(in_word)])
    filled = words_before[last] > words_before[first]
    lines = per_text(hashes.spans(first[filled], last[filled]), line_owner[filled])
    line_owner = line_owner[filled]
    distinct = np.unique(lines, return_index=True)[1]

    windows = SpanHashes(hashes.spans(starts, ends)).windows(5)
    whole = owner[: len(windows)] == owner[4:] if len(windows) else np.zeros(0, bool)
    again = np.zeros(len(windows), bool)
    again[whole] = repeated(per_text(windows[whole], owner[: len(windows)][whole]))
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": texts.count(in_word & ~CONTINUES[texts.data]),
        "n_symbols": texts.count(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[distinct], minlength=n),
        "n_repeat_words": np.bincount(owner[covered(again, 5, len(owner))], minlength=n),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects(texts, counts)`` flags the texts to drop."""

    name: str
    rejects: Callable[[Texts, dict[str, np.ndarray]], np.ndarray]


def _shouting(texts, counts):
    letters = texts.count(LETTERS[texts.data])
    return (letters > 0) & (2 * texts.count(CAPITALS[texts.data]) > letters)


def _compressible(texts, counts):
    """Long texts that shrink to under a twelfth repeat themselves."""
    sizes = np.diff(texts.offsets)
    packed = [len(zlib.compress(texts.text(i), 1)) if sizes[i] >= 1000 else sizes[i] for i in range(len(texts))]
    return 12 * np.array(packed, np.int64) < sizes


RULES = (
    Rule("symbols", lambda texts, counts: 10 * counts["n_symbols"] > 3 * counts["n_words"]),
    Rule("repeated_lines", lambda texts, counts: 2 * counts["n_dup_lines"] > texts.count(texts.data == 10) + 1),
    Rule("long_words", lambda texts, counts: counts["word_chars"] > 40 * counts["n_words"]),
    Rule("marks", lambda texts, counts: 2 * texts.count(MARKS[texts.data]) > counts["n_words"]),
    Rule("shouting", _shouting),
    Rule("few_letters", lambda texts, counts: 2 * texts.count(LETTERS[texts.data]) < counts["word_chars"]),
    Rule("compressible", _compressible),
)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or over a fifth of the words in repeated passages."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def _take(texts: Texts, rows: np.ndarray) -> Texts:
    sizes = np.diff(texts.offsets)
    return Texts(texts.data[np.repeat(rows, sizes)], np.concatenate([[0], np.cumsum(sizes[rows])]))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 500) -> tuple[Rule, ...]:
    """Time every rule on at most ``sample_rows`` texts and put those first
    that reject most per second. Only the order depends on the sample."""
    rows = docs.select(F.col("text").cast("string").alias("text")).head(sample_rows)
    sample = pa.RecordBatch.from_arrays([pa.array([row["text"] for row in rows], pa.string())], names=["text"])
    spent, rejected = [1e-9] * len(rules), [0] * len(rules)
    for _, texts in blocks([sample], "text"):
        counts = text_counts(texts)
        for i, rule in enumerate(rules):
            began = time.perf_counter()
            rejected[i] += int(rule.rejects(texts, counts).sum())
            spent[i] += time.perf_counter() - began
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -rejected[i] / spent[i]))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 500) -> DataFrame:
    """Add the counts of :data:`COUNTS`, ``base_failed`` and ``kept``.

    ``docs`` needs a ``text`` column; all others pass through (columns named
    as the added ones are replaced). A null or empty text has no words and
    fails. Repeated rows are judged each. The rules see only texts that passed
    the base checks and every earlier rule.
    """
    ship_package(docs.sparkSession)
    ordered = order_rules(docs, rules, sample_rows)
    docs = docs.drop(*COUNTS, "base_failed", "kept").withColumn("text", F.col("text").cast("string"))
    added = [(name, pa.int64()) for name in COUNTS] + [("base_failed", pa.bool_()), ("kept", pa.bool_())]

    def judge(batches):
        for rows, texts in blocks(batches, "text"):
            counts = text_counts(texts)
            failed = base_failed(counts)
            left = ~failed
            for rule in ordered:
                if not left.any():
                    break
                some = {name: values[left] for name, values in counts.items()}
                left[np.flatnonzero(left)[rule.rejects(_take(texts, left), some)]] = False
            columns = [pa.array(counts[name], pa.int64()) for name in COUNTS] + [pa.array(failed), pa.array(left)]
            yield pa.RecordBatch.from_arrays(
                rows.columns + columns, schema=pa.schema(list(rows.schema) + [pa.field(*field) for field in added])
            )

    schema = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean"
    return docs.mapInArrow(judge, StructType(docs.schema.fields + StructType.fromDDL(schema).fields))
