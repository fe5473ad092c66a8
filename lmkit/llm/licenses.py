"""Find licence phrases and notices in documents by diagonal voting.

Every two neighbouring words of a document are joined with the places where
they stand in known templates. Each hit votes for a diagonal: the place in the
document where the template would start. A phrase stands where all its word
pairs vote for one diagonal. A notice may have words more or less than its
template, which moves the rest to neighbouring diagonals; these are merged.
Hits are joined by hash and by text, so what a diagonal covers is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmkit.llm.near_duplicates import LOWER
from lmkit.llm.text_arrays import SpanHashes, Texts, blocks, texts_of
from lmkit.runtime import ship_package

#: Bytes of words after lower-casing: digits, a to z, and all characters beyond ASCII.
IN_WORD = np.arange(256) >= 0x80
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True
GRAM = 2
ROWS_AT_ONCE = 200_000


@dataclass(frozen=True)
class Template:
    """``base`` templates are counted place by place. At least ``share`` of a
    template's word pairs must be found, and diagonals up to ``slack`` words
    apart count together if each has ``votes`` votes (or all)."""

    label: str
    text: str
    base: bool = False
    share: float = 1.0
    slack: int = 0
    votes: int = 1 << 30


def notice(label: str, text: str) -> Template:
    return Template(label, text, share=0.8, slack=8, votes=4)


PHRASES = (
    Template("mit", "mit license", base=True),
    Template("apache", "apache license", base=True),
    Template("gpl", "general public license", base=True),
)
NOTICES = (
    Template("bsd", "bsd license"),
    Template("cc-by", "licensed under cc by"),
    Template("cc-by", "creative commons attribution"),
    Template("mpl", "mozilla public license"),
    notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    notice(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` (UTF-8), which may overlap, as an Arrow string array."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def word_pairs(texts: Texts) -> tuple[np.ndarray, Iterator[tuple]]:
    """Words per text, and in parts: text number, place, hash and text of every
    :data:`GRAM` neighbouring words, joined by single spaces."""
    data = LOWER[texts.data]
    inside = IN_WORD[data]
    starts, ends, owner = texts.pieces(inside)
    counts = np.bincount(owner, minlength=len(texts))
    # Keep the words and one space after each, so that a gram is one span.
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    before = np.concatenate([[0], np.cumsum(keep)])
    data = np.where(inside, data, ord(" ")).astype(np.uint8)[keep]
    starts, ends = before[starts], before[ends]
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.flatnonzero(owner[: len(owner) - GRAM + 1] == owner[GRAM - 1 :])
    hashes = SpanHashes.of_bytes(data)

    def parts():
        for i in range(0, len(first), ROWS_AT_ONCE):
            some = first[i : i + ROWS_AT_ONCE]
            low, high = starts[some], ends[some + GRAM - 1]
            yield owner[some], place[some], hashes.spans(low, high).view(np.int64), _slices(data, low, high)

    return counts, parts()


def template_places(templates: tuple[Template, ...]) -> tuple[pa.Table, list[int]]:
    """Where each pair of words stands in each template, the votes a diagonal of
    it needs, and the number of pairs per template."""
    counts, parts = word_pairs(texts_of(pa.array([template.text for template in templates])))
    if min(counts, default=GRAM) < GRAM:
        raise ValueError(f"a template needs {GRAM} words")
    pairs = counts - GRAM + 1
    votes = np.minimum([template.votes for template in templates], pairs)
    schema = pa.schema([("template", pa.int32()), ("votes", pa.int32()), ("place", pa.int64()), ("hash", pa.int64()), ("gram", pa.string())])
    places = [
        pa.Table.from_arrays([pa.array(column) for column in (owner.astype(np.int32), votes[owner].astype(np.int32), *rest)], schema=schema)
        for owner, *rest in parts
    ]
    # The row that every document sends with its number of words.
    return pa.concat_tables([*places, pa.table([[-1], [0], [0], [0], [""]], schema=schema)]), pairs.tolist()


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Licence phrases and notices per document of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (the smallest and largest of these
    places, null without any), ``base_labels`` and ``labels`` (distinct,
    sorted, joined by commas; empty if none) and ``score``, the largest share
    of a template that was found. A null text is empty. Rows with one doc_id
    count as one document and should repeat its text, as do all rows without
    a doc_id. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def pairs(batches):
        names = ["doc_id", "position", "hash", "gram"]
        for rows, texts in blocks(batches, "text"):
            doc_ids = rows.column(0)
            counts, parts = word_pairs(texts)
            none = np.zeros(len(texts), np.int64)
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(counts), pa.array(none), pa.array([""] * len(texts))], names=names)
            for owner, *rest in parts:
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(owner)), *map(pa.array, rest)], names=names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    places, grams = template_places(templates)
    about = spark.createDataFrame(
        pa.table(
            {
                "template": pa.array([-1, *range(len(templates))], pa.int32()),
                "label": pa.array([None, *(template.label for template in templates)], pa.string()),
                "base": [False, *(template.base for template in templates)],
                "least": [0.0, *(template.share for template in templates)],
                "slack": [0, *(template.slack for template in templates)],
                "grams": [1, *grams],
            }
        )
    )
    diagonals = (
        docs.mapInArrow(pairs, "doc_id long, position long, hash long, gram string")
        # Made of the templates alone; Spark broadcasts this table while it is small.
        .join(spark.createDataFrame(places), ["hash", "gram"])
        .groupBy("doc_id", "template", (F.col("position") - F.col("place")).alias("diagonal"), "votes")
        .agg(F.collect_set("place").alias("places"))
        .where(F.size("places") >= F.col("votes"))
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("slack"), F.lit(True))
    spans = (
        diagonals.join(about, "template")
        .withColumn("apart", apart.cast("long"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy("doc_id", "template", "label", "base", "least", "grams", "span")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .withColumn("share", F.col("found") / F.col("grams"))
    )
    told = (F.col("template") >= 0) & (F.col("share") >= F.col("least"))
    base = told & F.col("base")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(F.col("template") == -1, F.col("start"))).alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(told, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("template") >= 0, F.col("share"))), F.lit(0.0)).alias("score"),
    )
