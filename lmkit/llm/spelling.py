"""Group spelling variants: words that differ by one letter from a far more frequent one.

One edit changes a word's letter counts by at most two in total. So near words
are searched in K-d trees over letter counts, one tree per word length: words
of the same length within distance two, and words one letter longer within
one. The upper part of each tree deals the words into cells, which tasks
search on their own; what the counts let through is verified letter by letter.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmkit.llm.near_duplicates import LOWER
from lmkit.llm.text_arrays import Texts, blocks
from lmkit.runtime import ship_package
from lmkit.sources.warehouse import fresh_folder, overwrite

LEAST_LETTERS, LEAST_COUNT, TIMES_MORE, DELETE_ONE_IN = 7, 2, 10, 31
#: Letters are counted in so many classes; merging letters only brings words closer.
CLASSES = 32
#: Words of a cell, and of a leaf of the tree in it.
CELL_WORDS, LEAF_WORDS = 4000, 24
#: Words that the upper trees are grown from. They only decide where cells end.
SAMPLE_WORDS = 200_000

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


def _checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span after text with the checksum ``before``."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes, state = starts[order], sizes[order], ~before[order]
    for i in np.flatnonzero(sizes > 64):
        state[i] = ~np.uint32(zlib.crc32(data[starts[i] : starts[i] + sizes[i]], int(~state[i])))
    longest = np.searchsorted(-sizes, -64)
    for step in range(min(64, int(sizes.max(initial=0)))):
        some = slice(longest, np.searchsorted(-sizes, -step))
        state[some] = _CRC[(state[some] ^ data[starts[some] + step]) & 0xFF] ^ state[some] >> np.uint32(8)
    result = np.empty(len(order), np.uint32)
    result[order] = ~state
    return result


def _spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def misspelt_words(texts: Texts, doc_ids: list) -> pa.Array:
    """All words of at least :data:`LEAST_LETTERS` letters, A to Z in lower case.
    One word in :data:`DELETE_ONE_IN`, chosen by checksum, has lost a letter."""
    data = LOWER[texts.data]
    # The letters from U+00C0 to U+00FF are the byte C3 and one more.
    lead = data == 0xC3
    inside = (data >= ord("a")) & (data <= ord("z")) | lead
    inside[1:] |= lead[:-1]
    starts, ends, owner = texts.pieces(inside)
    leads = np.concatenate([[0], np.cumsum(lead)])
    letters = ends - starts - (leads[ends] - leads[starts])
    some = letters >= LEAST_LETTERS
    starts, sizes, owner, letters = starts[some], (ends - starts)[some], owner[some], letters[some]
    before = np.array([zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode()) for doc_id in doc_ids], np.uint32)
    checksums = _checksums(data, starts, sizes, before[owner])
    changed = checksums % DELETE_ONE_IN == 0
    shorter = []
    for i in np.flatnonzero(changed & (letters > LEAST_LETTERS)):
        word, at = data[starts[i] : starts[i] + sizes[i]].tobytes().decode(), int(checksums[i] % letters[i])
        shorter.append(word[:at] + word[at + 1 :])
    return pa.concat_arrays([_spans(data, starts[~changed], sizes[~changed]), pa.array(shorter, pa.string())])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` in all texts of ``docs`` (doc_id, text)."""

    def count(batches):
        for rows, texts in blocks(batches, "text"):
            counts = pc.value_counts(misspelt_words(texts, rows.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays(counts.flatten(), names=["word", "n"])

    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """Per word (Latin-1 bytes), how many letters of each class it has."""
    sizes = np.array([len(word) for word in words], np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8) % CLASSES
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * CLASSES + letters, minlength=len(words) * CLASSES)
    return np.minimum(counts, 99).astype(np.int8).reshape(len(words), CLASSES)


@dataclass
class Node:
    """A box of the space, split at ``letter`` into ``parts``, or else a leaf:
    ``members`` are its points, ``number`` is its place among the leaves."""

    low: np.ndarray
    high: np.ndarray
    letter: int = 0
    parts: tuple[Node, ...] = ()
    members: np.ndarray | None = None
    number: int = 0


def grow(points: np.ndarray, most: int) -> tuple[Node, list[Node]]:
    """A K-d tree with leaves of at most ``most`` points, if these differ.
    Each node is split where a count divides its points most evenly."""
    leaves = []

    def node(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        if len(members) > most:
            own = points[members]
            shares = np.stack([(own <= cut).mean(0) for cut in range(4)])
            cut, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if 0 < shares[cut, letter] < 1:
                below, left_high, right_low = own[:, letter] <= cut, high.copy(), low.copy()
                left_high[letter], right_low[letter] = cut, cut + 1
                parts = node(members[below], low, left_high), node(members[~below], right_low, high)
                return Node(low, high, int(letter), parts)
        leaves.append(Node(low, high, members=members, number=len(leaves)))
        return leaves[-1]

    return node(np.arange(len(points)), np.zeros(CLASSES, np.int8), np.full(CLASSES, 99, np.int8)), leaves


def _outside(values: np.ndarray, node: Node, letter: int) -> np.ndarray:
    return np.maximum(node.low[letter] - values, 0) + np.maximum(values - node.high[letter], 0)


def reach(tree: Node, points: np.ndarray, radius: int):
    """Leaves with the numbers of the points within ``radius`` of their box."""
    by_letter = np.ascontiguousarray(points.T)
    open_ = [(tree, np.arange(len(points)), np.zeros(len(points), np.int8))]
    while open_:
        node, some, apart = open_.pop()
        if not node.parts:
            yield node, some
            continue
        values = by_letter[node.letter][some]
        # The parts differ from the node in one letter only.
        others = apart - _outside(values, node, node.letter)
        for part in node.parts:
            now = others + _outside(values, part, node.letter)
            near = now <= radius
            if near.any():
                open_.append((part, some[near], now[near]))


def signatures(counts: np.ndarray) -> np.ndarray:
    """Counts up to two in 64 bits. Two signatures differ in at most as many bits as the counts differ."""
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1).view(np.uint64)[:, 0]


def _matrix(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row i of ``b`` is row i of ``a`` with one letter replaced, or, if longer, inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    alike_from_left = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    alike_from_right = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return alike_from_left + alike_from_right >= a.shape[1]


def near_pairs(words: list[bytes], queries: list[bytes], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the queries and of the words that are one edit away from them."""
    found = [(np.zeros(0, np.int64),) * 2]
    if words and queries:
        points, asked = letter_counts(words), letter_counts(queries)
        letters, asked_letters = _matrix(words), _matrix(queries)
        signs, asked_signs = signatures(points), signatures(asked)
        for leaf, some in reach(grow(points, LEAF_WORDS)[0], asked, radius):
            for at in range(0, len(some), 20_000):
                part = some[at : at + 20_000]
                i, j = np.nonzero(np.bitwise_count(asked_signs[part][:, None] ^ signs[leaf.members]) <= radius)
                i, j = part[i], leaf.members[j]
                near = one_edit_apart(asked_letters[i], letters[j])
                found.append((i[near], j[near]))
    return tuple(map(np.concatenate, zip(*found)))


HOME, SAME, SHORTER = 0, 1, 2
PARTIAL = "word string, n long, near long, best struct<less: long, word: string>"


def _search(group: pa.Table) -> pa.Table:
    """Per word of a cell or query, its near words here: their number and the most frequent one."""
    kind, n = group["kind"].to_numpy(), group["n"].to_numpy()
    words = [word.encode("latin-1") for word in group["word"].to_pylist()]
    of = {k: np.flatnonzero(kind == k) for k in (HOME, SAME, SHORTER)}
    home = [words[i] for i in of[HOME]]
    same = near_pairs(home, [words[i] for i in of[SAME]], 2)
    longer = near_pairs(home, [words[i] for i in of[SHORTER]], 1)
    # A word one letter longer is near its query, and the query near it.
    me = np.concatenate([of[SAME][same[0]], of[SHORTER][longer[0]], of[HOME][longer[1]]])
    other = np.concatenate([of[HOME][same[1]], of[HOME][longer[1]], of[SHORTER][longer[0]]])
    # Latin-1 bytes are in the order of code points.
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=lambda i: (-n[i], words[i]))] = np.arange(len(words))
    order = np.lexsort((rank[other], me))
    me, other = me[order], other[order]
    first = np.flatnonzero(np.concatenate([[True], me[1:] != me[:-1]])) if len(me) else me
    near, best = np.diff(np.append(first, len(me))), other[first]
    names = group["word"].combine_chunks()
    best_words = pa.StructArray.from_arrays([pa.array(-n[best]), names.take(pa.array(best))], names=["less", "word"])
    home_rows = len(of[HOME])
    return pa.table(
        {
            "word": pa.concat_arrays([names.take(pa.array(of[HOME])), names.take(pa.array(me[first]))]),
            "n": pa.concat_arrays([pa.array(n[of[HOME]]), pa.nulls(len(first), pa.int64())]),
            "near": np.concatenate([np.zeros(home_rows, np.int64), near]),
            "best": pa.concat_arrays([pa.nulls(home_rows, best_words.type), best_words]),
        }
    )


def _upper_trees(words: DataFrame) -> dict[int, tuple[int, Node]]:
    """Per word length, the number of its first cell and a tree whose leaves are the cells."""
    sizes = {row["letters"]: row["count"] for row in words.groupBy("letters").count().collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    sample: dict[int, list[bytes]] = {length: [] for length in sizes}
    for length, word in words.sample(share, seed=1).select("letters", "word").toArrow().to_pandas().itertuples(index=False):
        sample[length].append(word.encode("latin-1"))
    trees, cells = {}, 0
    for length in sorted(sizes):
        most = max(1, math.ceil(len(sample[length]) * CELL_WORDS / sizes[length]))
        tree, leaves = grow(letter_counts(sample[length]), most)
        for leaf in leaves:
            leaf.members = None
        trees[length] = cells, tree
        cells += len(leaves)
    return trees


def _deal(trees):
    """Send each word to its own cell and, as a query, to all that may hold near words."""

    def deal(batches):
        for batch in batches:
            letters, words = batch["letters"].to_numpy(), [word.encode("latin-1") for word in batch["word"].to_pylist()]
            for length in np.unique(letters):
                rows = np.flatnonzero(letters == length)
                points = letter_counts([words[i] for i in rows])
                for kind, where, radius in ((HOME, length, 0), (SAME, length, 2), (SHORTER, length + 1, 1)):
                    if where not in trees.value:
                        continue
                    first, tree = trees.value[where]
                    for leaf, some in reach(tree, points, radius):
                        own = pa.array(rows[some])
                        constant = [pa.array(np.full(len(some), value)) for value in (first + leaf.number, kind)]
                        yield pa.RecordBatch.from_arrays(
                            [*constant, batch["word"].take(own), batch["n"].take(own)], names=["cell", "kind", "word", "n"]
                        )

    return deal


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Follow ``forms`` (word, form) to the last. Every form is :data:`TIMES_MORE`
    times as frequent as its word, which bounds the way; each round doubles the steps."""
    rounds = math.ceil(math.log2(max(1.0, math.log(max(most, 1), TIMES_MORE)) + 1))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(rounds):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = overwrite(roots, fresh_folder(forms.sparkSession, "word-roots"))
    return roots


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every frequent enough word of ``docs`` (doc_id, text) with its usual spelling.

    Words are runs of Latin letters (to U+00FF), A to Z in lower case, of at
    least seven letters that occur twice or more; see :func:`misspelt_words`
    for the letters that some lose. Returns ``word``, its number ``n``, the
    number ``n_near`` of words one edit away, ``form`` and ``form_n`` (the most
    frequent of these, if ten times as frequent; first in code-point order on
    ties) and ``root``, where following forms ends. A null text has no words, a
    null doc_id counts as an empty one. Repeated rows count each; other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = count_words(docs).where(F.col("n") >= LEAST_COUNT).withColumn("letters", F.length("word").cast("long"))
    words = overwrite(words, fresh_folder(spark, "words"))
    trees = spark.sparkContext.broadcast(_upper_trees(words))
    joined = (
        words.mapInArrow(_deal(trees), "cell long, kind long, word string, n long")
        .groupBy("cell")
        .applyInArrow(_search, PARTIAL)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )
    far_more = -F.col("best.less") >= TIMES_MORE * F.col("n")
    joined = joined.select(
        "word", "n", "n_near", F.when(far_more, F.col("best.word")).alias("form"), F.when(far_more, -F.col("best.less")).alias("form_n")
    )
    joined = overwrite(joined, fresh_folder(spark, "word-forms"))
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(joined.where("form is not null"), most)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
