"""Best-fit packing of tokenised documents into fixed-size sequences.

Partitions pack their pieces best-fit, longest first. Nearly full sequences
are final. The others are opened again and their pieces meet those of other
partitions in the next, smaller round (two sequences over half full could
never be merged whole). Rounds end when what is left fits one partition, or
stops shrinking; no task ever holds more than ``per_task`` pieces on average.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmkit.llm.text_arrays import blocks
from lmkit.runtime import ship_package
from lmkit.sources.warehouse import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words that a Python worker remembers in each of two sets; half as many parts of words.
KNOWN_WORDS = 300_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII marks without those of contractions ('s) and of special tokens (<|...|>).
MARKS = r"!\"#$%&()*+,\-./:;=?@\[\\\]^_`{}~"
#: The parts into which the tokenizer splits a word of such characters.
PART = re.compile(f"[{LETTERS}]+|[0-9]|[{MARKS}]+")

_encoders: dict[str, WordEncoder] = {}


class Remembered(dict):
    """Results of ``make`` by key, made when first asked for. When there are
    ``most``, they become the older ones, and the older ones until then go."""

    def __init__(self, make: Callable, most: int):
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class WordEncoder:
    """Token ids (little-endian, 32 bits) of a text by a tokenizer that lower-cases,
    drops white space and splits words into letters, single digits and marks.
    Words are remembered while a Python worker lives, up to a bound."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = self.tokenizer.model.tokenize
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.part_ids = Remembered(self._part_ids, KNOWN_WORDS // 2).__getitem__
        self.word_ids = Remembered(self._word_ids, KNOWN_WORDS).__getitem__

    def _part_ids(self, part: str) -> bytes:
        tokens = self.tokens(part if part.isascii() else part.translate(self.letters))
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        lower = text.lower()
        parts = PART.findall(lower)
        if "".join(parts) == lower:
            return b"".join(map(self.part_ids, parts))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.word_ids, text.split()))


def word_encoder(tokenizer_json: str) -> WordEncoder:
    if tokenizer_json not in _encoders:
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 4096, ids: bool = False) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` and cut into pieces of ``size`` ids.

    Columns: :data:`PIECES`, and with ``ids`` the piece's token ids as binary
    (unsigned little-endian 32-bit). A null text is empty: one piece with the
    end id. ``tokenizer_file`` is read by the driver; its tokenizer must drop
    white space. Repeated rows and null doc_ids give pieces like any row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    names = [field.split()[0] for field in PIECES.split(", ")] + ["ids"] * ids

    def cut(batches):
        encoder = word_encoder(tokenizer.value)
        for rows, texts in blocks(batches, "text"):
            doc_ids = rows.column(0).to_pylist()
            pieces = []
            for i, doc_id in enumerate(doc_ids):
                data = encoder.encode(texts.text(i)) + end
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at : at + 4 * size]
                    pieces.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names=names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, PIECES + ", ids binary" * ids)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, taken in the given order, and each bin's free space.
    An item goes to the bin with the least space that still holds it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(size + 1)]
    open_spaces = 0  # bit s is set if a bin has s free places
    for i, length in enumerate(lengths.tolist()):
        fitting = open_spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            target = by_space[space].pop()
            if not by_space[space]:
                open_spaces ^= 1 << space
        else:
            target, space = len(free), size
            free.append(size)
        bins[i], offsets[i] = target, size - space
        free[target] = space - length
        if free[target]:
            by_space[free[target]].append(target)
            open_spaces |= 1 << free[target]
    return bins, offsets, np.array(free, np.int64)


def _packer(size: int, slack: int, turn: int):
    def pack(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        items = pa.Table.from_batches(batches)
        items = items.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets, free = best_fit(items["length"].to_numpy(), size)
        final = (free <= slack)[bins]
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        items = items.append_column("sequence_id", pa.array(bins + first, mask=~final))
        yield from items.append_column("offset", pa.array(offsets, mask=~final)).to_batches()

    return pack


def pack_pieces(pieces: DataFrame, size: int = 4096, slack: int = 8, per_task: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (:data:`PIECES`).

    Every piece is placed once; the pieces of a sequence lie without gaps from
    offset 0 and have at most ``size`` ids together. A sequence with at most
    ``slack`` places left is final in any round.
    """
    schema = f"{PIECES}, sequence_id long, offset long"
    left, done, turn = cut_lineage(pieces.select(*[field.split()[0] for field in PIECES.split(", ")])), None, 0
    n, before = left.count(), None
    while True:
        parts = max(1, -(-n // per_task))
        last = parts == 1 or (before is not None and parts >= before)
        dealt = left.repartition(1) if parts == 1 else left.repartition(parts, F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)))
        packed = dealt.mapInArrow(_packer(size, size if last else slack, turn), schema)
        packed = packed if last and done is None else cut_lineage(packed)
        placed = packed.where("sequence_id is not null")
        done = placed if done is None else done.union(placed)
        if last:
            return done
        left = packed.where("sequence_id is null").drop("sequence_id", "offset")
        n, before, turn = left.count(), parts, turn + 1


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 4096) -> DataFrame:
    """The packed training sequences: ``sequence_id`` and ``ids`` (binary, as in
    :func:`token_pieces`). ``doc_id`` must be unique and not null."""
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, end_id, size, ids=True))
    placed = pack_pieces(pieces, size).select("doc_id", "piece", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return (
        pieces.join(placed, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))
    )
