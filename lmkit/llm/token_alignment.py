"""Align the tokens of two tokenizers and count which ids end together.

Texts are cut before white space that follows a word. Neither tokenizer joins
a word with the white space after it, so a chunk's tokens don't depend on its
neighbours, and a Python worker encodes and aligns equal chunks once.

Two tokens that end together are a pair: the bytes of one are the end of the
other's. So the distinct pairs are bounded by the total length of all tokens,
whatever the corpus: a minimal perfect hash numbers them, and every task
counts into a dense vector. The vectors are summed in a tree; a second pass
aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmkit.llm.bpe import Coder, token_bytes
from lmkit.llm.text_arrays import Texts, blocks, mix, seeds
from lmkit.runtime import ship_package
from lmkit.sources.warehouse import fresh_folder, overwrite

#: Chunks that a Python worker remembers.
KNOWN_CHUNKS = 400_000
#: Vectors that one task adds up.
FAN_IN = 8
#: A chunk can end after such a character, if a space or line feed follows.
WORD_END = re.compile(r"[!-~\w]\Z")
JOINS_WORDS = re.compile("[^▁\\s][▁ \n]")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
ID_BITS = 32


class PairHash:
    """A minimal perfect hash of distinct 64-bit keys.

    On each level, keys that are alone in their slot get a number; the others
    go to the next level. The keys are kept by number, to verify look-ups.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, numbered, left = [], 0, keys
        while len(left):
            numbers = np.full(2 * len(left), -1, np.int32)
            slots = self._slots(left, len(self.levels), len(numbers))
            alone = np.bincount(slots, minlength=len(numbers)) == 1
            numbers[alone] = np.arange(numbered, numbered + alone.sum())
            self.levels.append(numbers)
            numbered += int(alone.sum())
            left = left[~alone[slots]]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, n: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) ^ seeds(1, level)) % np.uint64(n)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            found[open_] = numbers[self._slots(keys[open_], level, len(numbers))]
            open_ = open_[found[open_] < 0]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = self._numbers(keys)
        if len(keys) and ((found < 0).any() or (self.keys[found] != keys).any()):
            raise KeyError("a pair that the first pass did not meet")
        return found


class Aligner:
    """Tokens of both tokenizers per chunk, in columns; ``pairs[first[c]:first[c + 1]]`` are those of chunk c."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = Coder(byte_tokenizer)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        of_id = token_bytes(json.loads(byte_tokenizer))
        a_bytes = [of_id.get(i, b"") for i in range(max(of_id) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(map(JOINS_WORDS.search, pieces)):
            raise ValueError("the pieces must not join a word with the white space after it")
        self.b_bytes = [
            bytes.fromhex(BYTE_PIECE.fullmatch(piece)[1]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table))) for table in (a_bytes, self.b_bytes))
        # An id as text, inside a group and at the end of its side.
        self.texts = [f"{i}{mark}" for i in range(len(a_bytes)) for mark in ",|"] + [f"{i}{mark}" for i in range(len(pieces)) for mark in ",;"]
        self.text_sizes = np.array(list(map(len, self.texts)))
        self.before = len(self.b.encode("x"))
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.groups: list[str] = []
        self.n_a, self.n_b, self.n_groups = array("q"), array("q"), array("q")
        #: Whether the bytes of B are those of the chunk; whether a new chunk may start after it.
        self.whole, self.closed = array("b"), array("b")
        self.pairs, self.first = array("q"), array("q", [0])

    def _learn(self, keys: list[str]) -> None:
        # Many short lists are made, none of them in a cycle.
        gc.disable()
        try:
            self._align(keys)
        finally:
            gc.enable()

    def _align(self, keys: list[str]) -> None:
        # In a key without white space, the space before the word is left out.
        chunks = [key if " " in key or "\n" in key else " " + key for key in keys]
        a, of_a = _flat([self.a.as_plain_text(chunk) for chunk in chunks])
        b, of_b = _flat(self._pieces(keys))
        whole = self._whole(chunks, b, of_b)
        a, of_a, b, of_b = a[whole[of_a]], of_a[whole[of_a]], b[whole[of_b]], of_b[whole[of_b]]

        # Both sides have the same bytes now: one ends a group where the other ends too.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        in_b = np.searchsorted(b_ends, a_ends)
        a_last, b_last = b_ends[in_b] == a_ends, np.zeros(len(b), bool)
        b_last[in_b[a_last]] = True
        a_before = np.concatenate([[0], np.flatnonzero(a_last) + 1])
        b_before = np.concatenate([[0], np.flatnonzero(b_last) + 1])
        in_order = np.empty(len(a) + len(b), np.int64)
        in_order[np.arange(len(a)) + b_before[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        in_order[np.arange(len(b)) + a_before[np.cumsum(b_last) - b_last + 1]] = 2 * (len(self.a_sizes) + b) + b_last

        n = len(keys)
        n_a, n_b, n_groups = np.bincount(of_a, minlength=n), np.bincount(of_b, minlength=n), np.bincount(of_a[a_last], minlength=n)
        written = "".join(map(self.texts.__getitem__, in_order.tolist()))
        cuts = np.concatenate([[0], np.cumsum(self.text_sizes[in_order])])[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        self.codes.update(zip(keys, range(len(self.groups), len(self.groups) + n)))
        self.groups += [written[start : max(start, end - 1)] for start, end in zip(cuts, cuts[1:])]
        for column, values in ((self.n_a, n_a), (self.n_b, n_b), (self.n_groups, n_groups), (self.pairs, a[a_last] << ID_BITS | b[b_last])):
            column.frombytes(values.astype(np.int64).tobytes())
        self.first.frombytes((self.first[-1] + np.cumsum(n_groups)).astype(np.int64).tobytes())
        self.whole.frombytes(whole.astype(np.int8).tobytes())
        self.closed.extend([WORD_END.search(chunk) is not None for chunk in chunks])

    def _pieces(self, keys: list[str]) -> list[list[int]]:
        """Ids of B. It puts a space before a text by itself; where a chunk has
        white space of its own, a letter goes before it and is taken off again."""
        own = [" " in key or "\n" in key or not key for key in keys]
        chunks = ["x" + (key or " ") if odd else key for key, odd in zip(keys, own)]
        return [ids[self.before :] if odd else ids for ids, odd in zip(self.b.encode(chunks, num_threads=1), own)]

    def _whole(self, chunks: list[str], b: np.ndarray, of_b: np.ndarray) -> np.ndarray:
        """Whether the pieces of each chunk have its bytes; those of the byte-level tokenizer always do."""
        data = [chunk.encode() for chunk in chunks]
        sizes = np.bincount(of_b, self.b_sizes[b], minlength=len(chunks))
        pieces = b"".join(map(self.b_bytes.__getitem__, b.tolist()))
        if (sizes == list(map(len, data))).all() and pieces == b"".join(data):
            return np.ones(len(chunks), bool)
        cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64).tolist()
        return np.array([pieces[start:end] == own for start, end, own in zip(cuts, cuts[1:], data)], bool)

    def _numbers(self, keys: list[str]) -> np.ndarray:
        codes = np.fromiter(map(self.codes.get, keys, repeat(-1)), np.int64, len(keys))
        unknown = np.flatnonzero(codes < 0).tolist()
        if unknown:
            self._learn(list({keys[i] for i in unknown}))
            codes[unknown] = [self.codes[keys[i]] for i in unknown]
        return codes

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Chunk numbers of all texts in a row, and where each text starts among them."""
        if len(self.codes) > KNOWN_CHUNKS:
            self.forget()
        strings = [texts.text(i).decode("utf-8", "replace") for i in range(len(texts))]
        keys = [text.replace("\n", " \n").split(" ") if text else [] for text in strings]
        offsets = np.concatenate([[0], np.cumsum(list(map(len, keys)))]).astype(np.int64)
        codes = self._numbers(list(chain.from_iterable(keys)))
        # The last chunk of a text may end in any way.
        open_ = np.array(self.closed)[codes] == 0
        open_[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False
        unusual = np.flatnonzero(_per_text(open_, offsets))
        if len(unusual):
            parts = np.split(codes, offsets[1:-1])
            for i in unusual:
                parts[i] = self._numbers(_merged(keys[i]))
            codes = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum(list(map(len, parts)))]).astype(np.int64)
        return codes, offsets


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the number of the list that each is from."""
    return np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(np.arange(len(ids)), list(map(len, ids)))


def _merged(keys: list[str]) -> list[str]:
    """Chunks again, where some end in white space or an unusual character."""
    merged: list[str] = []
    open_ = False
    for key in keys:
        chunk = key if "\n" in key else " " + key
        if open_:
            merged[-1] += chunk
        else:
            merged.append(chunk)
        open_ = not WORD_END.search(chunk)
    return [chunk[1:] if chunk.count(" ") == 1 and chunk[0] == " " and "\n" not in chunk else chunk for chunk in merged]


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)]).astype(np.int64)
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _count_pairs(tokenizers):
    """Pairs of the documents of one task with the number of their links."""

    def total(found: list) -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, place, np.concatenate([counts for _, counts in found]))
        return pairs, counts

    def count(batches):
        own, found, held = aligner(*tokenizers.value), [], 0
        for _, texts in blocks(batches, "text"):
            codes, offsets = own.chunks(texts)
            whole = _per_text(np.array(own.whole)[codes] == 0, offsets) == 0
            used = np.bincount(codes[np.repeat(whole, np.diff(offsets))], minlength=len(own.groups))
            counts = np.repeat(used, np.diff(np.array(own.first)))
            some = counts > 0
            found.append((np.array(own.pairs)[some], counts[some]))
            held += int(some.sum())
            if held > 4_000_000:
                found = [total(found)]
                held = len(found[0][0])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in total(found)], names=["pair", "n"])

    return count


def _vectors(numbers, width: int):
    def add(batches):
        vector = np.zeros(width, np.int64)
        for batch in batches:
            np.add.at(vector, numbers.value.find(batch["pair"].to_numpy()), batch["n"].to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()]), pa.array([vector.tobytes()], pa.binary())], names=["part", "counts"]
        )

    return add


def _sum_vectors(group: pa.Table) -> pa.Table:
    vectors = [np.frombuffer(vector.as_buffer(), np.int64) for vector in group["counts"]]
    return pa.table([[group["part"][0].as_py() // FAN_IN], pa.array([sum(vectors).tobytes()], pa.binary())], names=["part", "counts"])


def pair_counts(docs: DataFrame, tokenizers) -> tuple[PairHash, np.ndarray]:
    """The hash of all distinct pairs, and by it their number of links in ``docs``."""
    spark = docs.sparkSession
    counted = overwrite(docs.mapInArrow(_count_pairs(tokenizers), "pair long, n long"), fresh_folder(spark, "token-pairs"))
    # Bounded by the vocabularies, see above.
    distinct = counted.select("pair").distinct().toArrow()["pair"].to_numpy()
    numbers = PairHash(distinct)
    if not len(distinct):
        return numbers, np.zeros(0, np.int64)
    parts = counted.rdd.getNumPartitions()
    vectors = counted.mapInArrow(_vectors(spark.sparkContext.broadcast(numbers), len(distinct)), "part long, counts binary")
    while parts > 1:
        vectors = vectors.groupBy((F.col("part") / FAN_IN).cast("long")).applyInArrow(_sum_vectors, "part long, counts binary")
        parts = -(-parts // FAN_IN)
    return numbers, np.frombuffer(vectors.first()["counts"], np.int64)


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokens(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """How the tokens of two tokenizers match in each row of ``docs`` (doc_id, text).

    A is a byte-level BPE of the tokenizers library, B a sentencepiece model
    with byte fallback; both read a space and the text, special tokens as plain
    text. Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``groups`` (ids
    between the places where both end, as ``a1,a2|b1;a3|b2``), their number
    ``n_groups``, ``n_links`` (pairs of tokens that end together), ``n_best``
    (links that no other A id has more often, over all rows, with the same B
    id) and ``count_sum`` (how often all rows hold each link's pair, summed).
    A null or empty text, or one that B changes, has no tokens and counts for
    nothing. Repeated rows count each; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with open(byte_tokenizer_file, encoding="utf-8") as text, open(piece_model_file, "rb") as data:
        tokenizers = spark.sparkContext.broadcast((text.read(), data.read()))
    numbers, counts = pair_counts(docs, tokenizers)
    b_ids = numbers.keys & ((1 << ID_BITS) - 1)
    highest = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    looked_up = spark.sparkContext.broadcast((numbers, counts, counts == highest[b_ids]))

    def align(batches):
        own, (numbers, counts, best) = aligner(*tokenizers.value), looked_up.value
        for rows, texts in blocks(batches, "text"):
            codes, offsets = own.chunks(texts)
            whole = _per_text(np.array(own.whole)[codes] == 0, offsets) == 0
            told = np.repeat(whole, np.diff(offsets))
            # Only pairs of whole texts were counted.
            first, used = np.array(own.first), np.bincount(codes[told], minlength=len(own.groups)) > 0
            links = np.repeat(used, np.diff(first))
            at = numbers.find(np.array(own.pairs)[links])
            sums, bests = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
            sums[links], bests[links] = counts[at], best[at]
            per_chunk = [*map(np.array, (own.n_a, own.n_b, own.n_groups, own.n_groups)), _per_text(bests, first), _per_text(sums, first)]
            columns = [pa.array(_per_text(values[codes] * told, offsets)) for values in per_chunk]
            codes = codes.tolist()
            groups = [
                ";".join([own.groups[code] for code in codes[a:b]]) if ok else ""
                for a, b, ok in zip(offsets[:-1].tolist(), offsets[1:].tolist(), whole.tolist())
            ]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns, pa.array(groups)], names=["doc_id", *COUNTS, "groups"])

    return docs.mapInArrow(align, f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, groups string")
