"""Remove passages of words that an earlier document has too, by suffix trees.

Suffixes are split by their first words (the anchor's gram, longer for crowded
grams) into groups that fit a task's memory. For each group a tree of the
suffixes is built; the leaves under one internal node at least as deep as a
passage is long are its occurrences.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lmkit.llm.repeats import Passages, repeated_runs, repeated_units, with_runs
from lmkit.llm.text_arrays import SpanHashes, Texts, blocks


def word_units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, owner = texts.words()
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    return SpanHashes.of_bytes(texts.data).spans(starts, ends), offsets


def deep_nodes(values: np.ndarray, starts: np.ndarray, classes: np.ndarray, length: int) -> np.ndarray:
    """Number each suffix by the tree node that holds it at depth ``length``.

    The tree is kept as its leaves in order and the depth at which neighbours
    part. Stretches of 1, 2, 4, ... words are ranked first, which gives both.
    """
    ranks, depth = [np.unique(values, return_inverse=True)[1]], 1
    while 2 * depth <= length:
        both = ranks[-1][:-depth] * (len(values) + 1) + ranks[-1][depth:]
        ranks.append(np.unique(both, return_inverse=True)[1])
        depth *= 2
    order = np.lexsort((ranks[-1][starts + length - depth], ranks[-1][starts], classes))
    left, right = starts[order[:-1]], starts[order[1:]]
    parting = np.zeros(len(left), np.int64)
    for rank in ranks[::-1]:
        more = parting + depth <= length
        near = np.where(more, parting, 0)
        parting += depth * (more & (rank[left + near] == rank[right + near]))
        depth //= 2
    node = np.zeros(len(order), np.int64)
    node[order[1:]] = np.cumsum((parting < length) | (classes[order[1:]] != classes[order[:-1]]))
    return node


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to ``docs`` (doc_id, text).

    A word goes if it is covered by ``length`` words in a row that also stand,
    starting anywhere, in a document with a smaller doc_id. ``kept_text`` joins
    the other words by single spaces. Null texts have no words. Rows with a null
    doc_id lose nothing and take nothing from others. Rows that repeat a doc_id
    count as one document and must repeat its text. Other columns pass through.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}
    )
    runs = repeated_runs(docs.select("doc_id", "text"), Passages(length, 8, word_units, deep_nodes))
    joined = with_runs(docs, runs)

    def remove(batches):
        for rows, texts in blocks(batches, "text"):
            _, _, owner = texts.words()
            counts = np.bincount(owner, minlength=len(texts))
            offsets = np.concatenate([[0], np.cumsum(counts)])
            gone = repeated_units(rows.column(rows.num_columns - 1), offsets, length)
            removed = np.bincount(owner[gone], minlength=len(texts))
            kept = []
            for i in range(len(texts)):
                words = texts.text(i).split()
                kept.append(b" ".join(compress(words, ~gone[offsets[i] : offsets[i + 1]]) if removed[i] else words))
            added = [pa.array(counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(
                rows.columns[:-1] + added, names=rows.schema.names[:-1] + ["n_words", "n_removed", "kept_text"]
            )

    added = StructType.fromDDL("n_words long, n_removed long, kept_text string").fields
    return joined.mapInArrow(remove, StructType(joined.schema.fields[:-1] + added))
