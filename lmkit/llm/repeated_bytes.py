"""Remove strings of bytes that an earlier document has too, by sorted suffixes.

Suffixes are sorted by their first bytes, read as numbers of eight bytes each.
Neighbours in that order are compared byte by byte. Suffixes that have a hash of
their own are left out before, for they are equal to none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lmkit.llm.repeats import Passages, repeated_runs, repeated_units, with_runs
from lmkit.llm.text_arrays import SpanHashes, Texts, blocks, mix, repeated


def byte_units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets


def sort_keys(values: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """The first ``length`` bytes of suffixes as 64-bit numbers that sort like them."""
    padded = np.concatenate([values, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(values), ">u8", padded, strides=(1,))
    keys = [eight[starts + step].astype(np.uint64) for step in range(0, length, 8)]
    keys[-1] >>= np.uint64(8 * (-length % 8))
    return keys


def equal_suffixes(values: np.ndarray, starts: np.ndarray, classes: np.ndarray, length: int) -> np.ndarray:
    """Number the suffixes so that those of one class have the same number if
    their first ``length`` bytes are equal."""
    hashes = SpanHashes.of_bytes(values)
    numbers = np.arange(len(starts))
    # A suffix whose hash no other has is equal to none and needs no sorting.
    rest = np.flatnonzero(repeated(mix(hashes.spans(starts, starts + length) + classes.astype(np.uint64))))
    starts, classes = starts[rest], classes[rest]
    keys = sort_keys(values, starts, length)
    order = np.lexsort([*keys[::-1], classes])
    left, right = order[:-1], order[1:]
    same = (classes[left] == classes[right]) & hashes.equal(starts[left], starts[right], length)
    for key in keys:  # two different strings may have one hash
        same &= key[left] == key[right]
    # Equal suffixes take the number of the first of them.
    head = np.flatnonzero(np.concatenate([[True], ~same])[: len(order)])
    numbers[rest[order]] = np.repeat(rest[order[head]], np.diff(head, append=len(order)))
    return numbers


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed`` and ``kept`` to ``docs`` (doc_id, text).

    A byte of the UTF-8 text goes if it is covered by ``length`` bytes that also
    stand, starting anywhere, in a document with a smaller doc_id. ``removed``
    lists the maximal removed runs (``start``, ``length``), ``kept`` is the rest
    as binary, for a cut may split a character. Null texts are empty. Rows with
    a null doc_id lose nothing and take nothing from others. Rows that repeat a
    doc_id count as one document and must repeat its text. Other columns pass.
    """
    docs = docs.drop("n_bytes", "n_removed", "removed", "kept").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}
    )
    runs = repeated_runs(docs.select("doc_id", "text"), Passages(length, 16, byte_units, equal_suffixes))
    joined = with_runs(docs, runs)

    def remove(batches):
        for rows, texts in blocks(batches, "text"):
            gone = repeated_units(rows.column(rows.num_columns - 1), texts.offsets, length)
            first, last, owner = texts.pieces(gone)
            removed = texts.count(gone)
            left = np.concatenate([[0], np.cumsum(np.diff(texts.offsets) - removed)]).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(first - texts.offsets[owner]), pa.array(last - first)], ["start", "length"])
            places = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
            added = [
                pa.array(np.diff(texts.offsets)),
                pa.array(removed),
                pa.ListArray.from_arrays(pa.array(places), spans),
                pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(left), pa.py_buffer(texts.data[~gone].tobytes())]),
            ]
            yield pa.RecordBatch.from_arrays(
                rows.columns[:-1] + added, names=rows.schema.names[:-1] + ["n_bytes", "n_removed", "removed", "kept"]
            )

    added = StructType.fromDDL("n_bytes long, n_removed long, removed array<struct<start: long, length: long>>, kept binary").fields
    return joined.mapInArrow(remove, StructType(joined.schema.fields[:-1] + added))
