"""Near-duplicate detection: MinHash with tensored banding, confirmed exactly.

A document gets a few small hash collections (two MinHash values each). Each
pair of collections forms one table key, so 10 collections give 45 tables from
20 MinHash functions. Documents under one key are candidates; links are
confirmed on the full shingle sets. Equal sets are linked first, and only one
document of each takes part in what follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmkit.llm.components import component_labels
from lmkit.llm.text_arrays import SpanHashes, blocks, mix, seeds
from lmkit.runtime import ship_package
from lmkit.sources.warehouse import cut_lineage

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(texts, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles (A-Z
    in lower case). Fewer words form one shingle; no words, an empty set."""
    starts, ends, owner = texts.words()
    words = SpanHashes(SpanHashes.of_bytes(LOWER[texts.data]).spans(starts, ends))
    counts = np.bincount(owner, minlength=len(texts))
    last = np.cumsum(counts)
    first = last - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = dict(zip(short.tolist(), words.spans(first[short], last[short])[:, None]))
    windows = words.windows(size)
    return [
        whole[i] if i in whole else np.unique(windows[first[i] : max(first[i], last[i] - size + 1)])
        for i in range(len(texts))
    ]


def _signatures(collections: int, size: int):
    factors = seeds(2 * collections, 7) | np.uint64(1)

    def sign(batches):
        for rows, texts in blocks(batches, "text"):
            sets = shingle_sets(texts, size)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)])
            starts = (np.cumsum(sizes) - sizes)[full]
            least = np.zeros((len(sets), 2 * collections), np.uint64)
            total = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                for i, factor in enumerate(factors):
                    least[full, i] = np.minimum.reduceat(values * factor, starts)
                for i, factor in enumerate(factors[:2]):
                    total[full, i] = np.add.reduceat(mix(values + factor), starts)
            pairs = mix(least[:, ::2] + mix(least[:, 1::2] + np.arange(collections, dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(sizes),
                    pa.array(total[:, 0].view(np.int64)),
                    pa.array(total[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * collections),
                        pa.array(pairs.ravel().view(np.int64)),
                    ),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "collections"],
            )

    return sign


def _sets(size: int, mark_longs: int):
    def read(batches):
        for rows, texts in blocks(batches, "text"):
            sets = shingle_sets(texts, size)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            marks = np.zeros((len(sets), 64 * mark_longs), np.uint8)
            places = values.view(np.uint64) % np.uint64(marks.shape[1])
            marks[np.repeat(np.arange(len(sets)), np.diff(offsets)), places.astype(np.int64)] = 1
            packed = pa.array(np.packbits(marks, axis=1).view(np.int64).ravel())
            marks = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * mark_longs), packed)
            yield pa.RecordBatch.from_arrays([rows.column(0), shingles, marks], names=["doc_id", "shingles", "marks"])

    return read


def _confirm(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs whose full sets are similar enough."""
    a, b = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        candidates.join(b, "b").join(a, "a")
        .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle_words: int = 5, collections: int = 10, mark_longs: int = 8
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if ``100 * intersection >= percent * union`` of their
    shingle sets; ``component_id`` is the smallest doc_id reachable over links
    and ``kept`` marks it. With 10 collections a pair right at 85 percent is
    missed by all tables with a probability of 0.00007, more similar ones far
    less often. Texts without words (null, empty, blank) are linked with
    nothing. Rows that repeat a doc_id count as one document with the links of
    each. A null doc_id stays alone: null component, kept. ``mark_longs`` is the
    size of the bit maps that show where the shingles of a set fall; larger ones
    rule out more pairs before their sets are compared, with the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut_lineage(
        docs.mapInArrow(
            _signatures(collections, shingle_words),
            "doc_id long, n_shingles long, set_a long, set_b long, collections array<long>",
        )
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    known = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = known.groupBy(same_set).agg(F.min("doc_id").alias("first"), F.min_by("collections", "doc_id").alias("collections"))
    equal = known.join(firsts.select(*same_set, "first"), same_set).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    # Only documents that share two collections with others can share a table key.
    single = firsts.select("first", "n_shingles", F.posexplode("collections").alias("i", "value"))
    shared = single.groupBy("i", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    tensored = (
        single.join(shared, ["i", "value"], "left_semi")
        .groupBy("first", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("own"))
        .where(F.size("own") > 1)
    )
    keys = F.flatten(
        F.transform(
            "own",
            lambda x: F.transform(
                F.filter("own", lambda y: y["i"] > x["i"]), lambda y: F.xxhash64(x["i"], y["i"], x["value"], y["value"])
            ),
        )
    )
    members = tensored.select(F.explode(keys).alias("key"), F.col("first").alias("doc"), F.col("n_shingles").alias("n"))
    crowded = members.groupBy("key").agg(F.count("*").alias("n_docs")).where("n_docs > 1").select("key")
    members = cut_lineage(members.join(crowded, "key"))

    near = docs.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = cut_lineage(near.mapInArrow(_sets(shingle_words, mark_longs), "doc_id long, shingles array<long>, marks array<long>"))
    own = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc")).where("n = 1")
        .groupBy("doc").agg(F.count("*").alias("own"))
    )
    # A document shares at most what it does not have for itself alone.
    members = cut_lineage(members.join(own, "doc", "left").select("key", "doc", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")))

    def possible(a: str, b: str) -> Column:
        return F.expr(f"100 * least({a}.common, {b}.common) >= {percent} * ({a}.n + {b}.n - least({a}.common, {b}.common))")

    # The document with the least of its own is nearest to what those under one key share.
    order = F.struct((F.col("n") - F.col("common")).alias("own"), "doc")
    hubs = members.groupBy("key").agg(F.min_by(F.struct("doc", "n", "common"), order).alias("hub"))
    a, b = hubs.select("key", "hub.*").alias("x"), members.alias("y")
    stars = a.join(b, "key").where(possible("x", "y") & F.expr("x.doc != y.doc"))
    pair = [F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")]
    links = cut_lineage(_confirm(stars.select(*pair).distinct(), sets, percent))

    # Whoever is not yet with the others under its key is compared with each that it can be like.
    labels = component_labels(links)
    placed = members.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("group", F.coalesce("component", "doc"))
    split = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    # Who has too much of its own is like no other.
    apart = placed.join(split, "key").where(100 * F.col("common") >= percent * F.col("n"))
    names = [f"mark_{i}" for i in range(mark_longs)]
    marks = sets.select(F.col("doc_id").alias("doc"), *[F.col("marks")[i].alias(name) for i, name in enumerate(names)])
    apart = cut_lineage(apart.join(marks, "doc").select("key", "doc", "n", "common", "group", *names))
    # Each mark that y lacks stands for at least one shingle of x that y lacks.
    lacking = " + ".join(f"bit_count(x.{name} & ~y.{name})" for name in names)
    alike = F.expr(f"{100 + percent} * ({lacking}) <= 100 * x.n - {percent} * y.n")
    a, b = apart.alias("x"), apart.alias("y")
    rest = a.join(b, F.expr("x.key = y.key and x.group < y.group") & possible("x", "y") & alike).select(*pair).distinct()
    links = links.union(_confirm(rest, sets, percent)).union(equal)
    labels = component_labels(links).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "linked_to")
    return (
        signed.select("doc_id", "n_shingles")
        .join(labels, "doc_id", "left")
        .withColumn("component_id", F.coalesce("linked_to", "doc_id"))
        .withColumn("kept", F.col("linked_to").isNull())
        .drop("linked_to")
    )
