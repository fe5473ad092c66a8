"""Find the passages of documents that also stand in a document with a smaller id.

A passage is a window of ``length`` units (words or bytes). Comparing all
windows would multiply the text, so each window is represented by its anchor:
the gram in it with the smallest hash. Equal windows have equal anchors, and
neighbouring windows mostly share one, so few anchors stand for all windows.

1. Anchors are grouped by gram. If the text around an anchor is the same in a
   smaller document, all its windows are repeats. If it differs from the other
   texts around that gram, its windows are contested, provided that another
   text goes on alike on one side of the gram: in a large collection short
   grams recur by chance, and most of these have nothing else in common.
2. Only contested stretches of text are compared window by window, by the
   ``same_windows`` function of the caller. Grams with very many stretches are
   split further, by the content of the windows themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmkit.llm.text_arrays import SpanHashes, Texts, blocks, mix, repeated
from lmkit.runtime import ship_package
from lmkit.sources.warehouse import fresh_folder, overwrite

_PLACE = np.uint64((1 << 31) - 1)


@dataclass(frozen=True)
class Passages:
    """``units(texts)`` gives the values to compare (words as 64-bit hashes, or
    bytes) and where each text starts among them. ``same_windows(values,
    starts, classes, length)`` numbers the windows of ``values`` so that two of
    one class have the same number only if they are equal."""

    length: int
    gram: int
    units: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    same_windows: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]

    @property
    def reach(self) -> int:
        """Units by which a window goes beyond its anchor on one side at least."""
        return (self.length - self.gram) // 2


def hashes_of(values: np.ndarray) -> SpanHashes:
    return SpanHashes.of_bytes(values) if values.dtype == np.uint8 else SpanHashes(values)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def sides(hashes: SpanHashes, at: np.ndarray, begin: np.ndarray, end: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the gram at ``at`` with the text right and with the text left
    of it, within ``begin`` and ``end``. A window reaches that far beyond its
    anchor on one side at least, so equal windows have one of the two in common."""
    reach = passages.reach
    return hashes.spans(at, np.minimum(at + passages.gram + reach, end)), hashes.spans(np.maximum(at - reach, begin), at + passages.gram)


def anchors(values: np.ndarray, offsets: np.ndarray, passages: Passages) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: first window, number of
    windows, place of the anchor in the first, period, mark, hash of
    the run's text. The mark holds 32 bits of the gram's hash and 16 each of its
    hash with the text right and with the text left of it (:func:`sides`). Where text repeats itself, the equal runs in a row count as one
    run; its period is the number of windows after which it repeats."""
    length, gram, n = passages.length, passages.gram, len(values)
    if n < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    hashes = hashes_of(values)
    grams = hashes.windows(gram)
    # The place in the low bits makes the leftmost of equal grams the anchor.
    keys = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    at = (_sliding_least(keys, length - gram + 1) & _PLACE).astype(np.int64)
    inside = np.arange(len(at)) + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(at)]
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return (first,) * 4 + (np.zeros(0, np.uint64),) * 2
    count = np.add.reduceat(inside.astype(np.int64), first)
    around = hashes.spans(first, first + count - 1 + length)
    again = np.zeros(len(first), bool)
    again[1:] = (around[1:] == around[:-1]) & (count[1:] == count[:-1]) & (first[1:] == first[:-1] + count[:-1])
    heads = np.flatnonzero(~again)
    total = np.add.reduceat(count, heads)
    first, period = first[heads], count[heads]
    right, left = sides(hashes, at[first], first, first + total - 1 + length, passages)
    mark = grams[at[first]] >> np.uint64(32) << np.uint64(32) | right >> np.uint64(48) << np.uint64(16) | left >> np.uint64(48)
    return first, total, at[first] - first, period, mark, around[heads]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_anchors(passages: Passages):
    def find(batches):
        for rows, texts in blocks(batches, "text"):
            values, offsets = passages.units(texts)
            first, count, place, period, mark, around = anchors(values, offsets, passages)
            owner = np.searchsorted(offsets, first, "right") - 1
            doc_ids = rows.column(0).take(pa.array(owner))
            # Two numbers a value: this is the largest shuffle of the job.
            run, shape = (first - offsets[owner]) << 32 | count, place << 32 | period
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(run), pa.array(shape), _signed(mark), _signed(around)],
                names=["doc_id", "run", "shape", "mark", "around"],
            )

    return find


STRETCH = "doc_id long, start long, windows int, place int, period int, key long, content binary"


def _cut_stretches(passages: Passages, crowd: int):
    """The text of contested runs; for crowded grams, one window at a time."""

    def cut(batches):
        for rows, texts in blocks(batches, "text"):
            values, offsets = passages.units(texts)
            hashes, out = None, []
            for i, (doc_id, runs) in enumerate(zip(rows.column(0).to_pylist(), rows.column(2).to_pylist())):
                for run in runs:
                    start, windows, key = offsets[i] + run["start"], run["windows"], run["gram"]
                    if run["n"] <= crowd:
                        content = values[start : start + windows - 1 + passages.length].tobytes()
                        out.append((doc_id, run["start"], windows, run["place"], run["period"], key, content))
                        continue
                    hashes = hashes or hashes_of(values)
                    for j in range(windows):
                        own = hashes.spans(np.array([start + j]), np.array([start + j + passages.length]))
                        content = values[start + j : start + j + passages.length].tobytes()
                        place = run["place"] - j % run["period"]
                        out.append((doc_id, run["start"] + j, 1, place, 1, int(own.view(np.int64)[0]), content))
            if out:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)], names=[field.split()[0] for field in STRETCH.split(", ")]
                )

    return cut


def _compare(passages: Passages, dtype: str, rows_at_once: int = 20_000):
    """Windows that a smaller document has too. Rows come sorted by key and
    doc_id; of equal windows met earlier, one from the smallest document stays."""

    def judge(table: pa.Table, carried: int) -> tuple[pa.RecordBatch, np.ndarray]:
        count = table["windows"].to_numpy().astype(np.int64)
        values = np.frombuffer(b"".join(table["content"].to_pylist()), dtype)
        sizes = count - 1 + passages.length
        begin = np.cumsum(sizes) - sizes
        key = np.unique(table["key"].to_numpy(), return_inverse=True)[1]
        # A window reaches far beyond the gram on its right or on its left. Where no
        # other stretch goes on alike on that side, it has no equal.
        beside = sides(hashes_of(values), begin + table["place"].to_numpy(), begin, begin + sizes, passages)
        right, left = (repeated(mix(side + key.astype(np.uint64))) for side in beside)
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        # Equal windows have their anchor at the same place.
        place = table["place"].to_numpy()[row] - step % table["period"].to_numpy()[row]
        likely = np.where(place <= passages.reach, right[row], left[row])
        alone = np.bincount(row[~likely], minlength=len(count)) > 0
        row, step, place = row[likely], step[likely], place[likely]
        same = passages.same_windows(values, begin[row] + step, key[row] * passages.length + place, passages.length)
        doc_ids = table["doc_id"].to_numpy()[row]
        order = np.lexsort((doc_ids, same))
        head = np.ones(len(order), bool)
        head[1:] = same[order[1:]] != same[order[:-1]]
        repeat = np.zeros(len(order), bool)
        repeat[order] = doc_ids[order] > doc_ids[order[head]][np.cumsum(head) - 1]
        told = repeat & (row >= carried)
        found = [doc_ids[told], (table["start"].to_numpy()[row] + step)[told], np.ones(told.sum(), np.int32)]
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["doc_id", "start", "windows"])
        return batch, alone | (np.bincount(row[~repeat], minlength=len(count)) > 0)

    def compare(batches):
        held, carried = [], 0
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < rows_at_once + 2 * carried:
                continue
            table = pa.Table.from_batches(held)
            found, needed = judge(table, carried)
            yield found
            # Later rows may belong to the last key; a stretch that is all repeats adds nothing for them.
            last = table["key"].to_numpy() == table["key"][-1].as_py()
            rest = table.filter(pa.array(needed & last))
            held, carried = rest.to_batches(), rest.num_rows
        if held:
            yield judge(pa.Table.from_batches(held), carried)[0]

    return compare


def _halves(column: str, high: str, low: str) -> list[Column]:
    return [F.shiftright(column, 32).alias(high), F.col(column).bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias(low)]


def repeated_runs(docs: DataFrame, passages: Passages, crowd: int = 100_000) -> DataFrame:
    """Runs of repeated windows per document: ``doc_id``, ``runs`` (array of
    ``start``, ``windows``; units counted from the start of the text).

    ``docs``: doc_id (long), text. Documents without repeats, with a null id or
    with fewer than ``length`` units give no row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("doc_id is not null")
    dtype = passages.units(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))[0].dtype.str
    found = docs.mapInArrow(_find_anchors(passages), "doc_id long, run long, shape long, mark long, around long")
    by_gram, by_text = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    right, left = (Window.partitionBy("gram", "whole", side) for side in (F.shiftright("mark", 16), F.shiftleft("mark", 48)))
    judged = (
        found.repartition(F.shiftright("mark", 32))
        .withColumn("gram", F.shiftright("mark", 32))
        .sortWithinPartitions("gram", "around")
        .withColumn("lowest", F.min("doc_id").over(by_gram))
        .withColumn("n", F.count("*").over(by_gram))
        .where((F.col("n") > 1))
        .withColumn("whole", F.col("doc_id") > F.min("doc_id").over(by_text))
        .withColumn("others", (F.min("around").over(by_gram) != F.max("around").over(by_gram)) & (F.max("doc_id").over(by_gram) != F.col("lowest")))
        .where("whole or others")
        .withColumn("alike", F.greatest(F.count("*").over(right), F.count("*").over(left)) > 1)
        .where("whole or alike")
        .select("doc_id", *_halves("run", "start", "windows"), *_halves("shape", "place", "period"), "gram", "n", "whole")
    )
    judged = overwrite(judged, fresh_folder(spark, "anchors"))
    contested = (
        judged.where("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "place", "period", "gram", "n")).alias("contested"))
    )
    stretches = docs.join(contested, "doc_id").select("doc_id", "text", "contested").mapInArrow(_cut_stretches(passages, crowd), STRETCH)
    repeats = (
        stretches.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_compare(passages, dtype), "doc_id long, start long, windows int")
    )
    whole = judged.where("whole").select("doc_id", "start", "windows")
    return whole.union(repeats).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` and, as last column, the ``runs`` of each (an empty array if none)."""
    others = [name for name in docs.columns if name != "runs"]
    return docs.select(others).join(runs, "doc_id", "left").select(*others, F.coalesce("runs", F.array()).alias("runs"))


def repeated_units(runs: pa.Array, offsets: np.ndarray, length: int) -> np.ndarray:
    """Flags of the units that the runs of each text cover."""
    owner = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
    flat = runs.flatten()
    start = np.minimum(flat.field("start").to_numpy() + offsets[owner], offsets[owner + 1])
    end = np.minimum(start + flat.field("windows").to_numpy() - 1 + length, offsets[owner + 1])
    steps = np.bincount(start, minlength=offsets[-1] + 1) - np.bincount(end, minlength=offsets[-1] + 1)
    return np.cumsum(steps[:-1]) > 0
