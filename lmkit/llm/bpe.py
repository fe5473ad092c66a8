"""Byte-level BPE encoding and decoding with reuse of shared chunks.

A rolling hash cuts texts into chunks that depend only on their content, so
passages that documents share give equal chunks. A task encodes each distinct
chunk once. At the joints, what lies between the last sure word start of one
chunk and the first of the next is encoded again; at a sure word start both
chunks' encodings agree with that of the whole text, whatever stands around.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lmkit.llm.text_arrays import SpanHashes, Texts, blocks
from lmkit.runtime import ship_package

#: How this family of tokenizers splits text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that every Unicode version puts in the same class; others go to the tokenizer's own library.
UNCOMMON = re.compile("[^\x00-\x1b\x20-\x84\x86-ɏ‐-‧€]")
FIRST_WORD = re.compile(rb"[!-~](?= [A-Za-z])")
LAST_WORD = re.compile(rb"(?s).*[!-~](?= [A-Za-z])")
WINDOW, CHUNK_BITS, KNOWN_BYTES = 16, 8, 24 << 20
#: Text encoded at once; its ids take some twelve times that memory.
ENCODE_BYTES = 1 << 20


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of every token. The file writes each byte as a printable
    character: itself, or the next free one from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in special} | special


class Coder:
    """Encoder of one tokenizer, with the chunks seen so far."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.tokenizer_json = tokenizer_json
        spec = json.loads(tokenizer_json)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.split = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        ranks = {data: i for i, data in token_bytes(spec).items() if data not in self.special}
        self.fast = tiktoken.Encoding(
            "bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={k.decode(): v for k, v in self.special.items()}
        )
        self.chunks: dict[bytes, tuple[bytes, list[int], bytes | None]] = {}
        self.joints: dict[bytes, list[int]] = {}
        self.kept_bytes = 0

    @cached_property
    def library(self):
        """The tokenizer's own library, loaded when the first text needs it."""
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.tokenizer_json)
        library.no_truncation()
        library.no_padding()
        return library

    def whole(self, text: bytes) -> list[int]:
        """Encode without reuse; ``text`` holds no special token."""
        string = text.decode()
        if UNCOMMON.search(string):
            return self.library.encode(string, add_special_tokens=False).ids
        return self.fast.encode_ordinary(string)

    def as_plain_text(self, text: str) -> list[int]:
        """Encode without reuse; special tokens written in ``text`` are ordinary text."""
        if UNCOMMON.search(text):
            self.library.encode_special_tokens = True
            ids = self.library.encode(text, add_special_tokens=False).ids
            self.library.encode_special_tokens = False
            return ids
        return self.fast.encode_ordinary(text)

    def _remember(self, table: dict, key: bytes, value):
        if self.kept_bytes > KNOWN_BYTES:
            self.chunks.clear()
            self.joints.clear()
            self.kept_bytes = 0
        table[key] = value
        self.kept_bytes += 8 * len(key) + 200
        return value

    def _chunk(self, chunk: bytes) -> tuple[bytes, list[int], bytes | None]:
        """Text before the first sure word start, ids up to the last, text after it."""
        first = FIRST_WORD.search(chunk)
        if first is None:
            return self._remember(self.chunks, chunk, (chunk, [], None))
        start, end = first.end(), LAST_WORD.match(chunk).end()
        return self._remember(self.chunks, chunk, (chunk[:start], self.whole(chunk[start:end]), chunk[end:]))

    def join(self, chunks: list[bytes]) -> list[int]:
        ids, open_text = [], b""
        for chunk in chunks:
            head, body, tail = self.chunks.get(chunk) or self._chunk(chunk)
            open_text += head
            if tail is not None:
                known = self.joints.get(open_text)
                ids += self._remember(self.joints, open_text, self.whole(open_text)) if known is None else known
                ids += body
                open_text = tail
        return ids + self.whole(open_text)

    def encode(self, texts: Texts) -> list[list[int]]:
        marks = SpanHashes.of_bytes(texts.data).windows(WINDOW)
        cuts = np.flatnonzero(marks & np.uint64((1 << CHUNK_BITS) - 1) == 0) + WINDOW
        at = np.searchsorted(cuts, texts.offsets)
        encoded = []
        for i in range(len(texts)):
            text = texts.text(i)
            if self.split and self.split.search(text):
                parts = self.split.split(text)
                encoded.append([t for p in parts for t in ([self.special[p]] if p in self.special else self.whole(p))])
                continue
            own = (cuts[at[i] : at[i + 1]] - texts.offsets[i]).tolist()
            encoded.append(self.join([text[a:b] for a, b in zip([0, *own], [*own, len(text)])]))
        return encoded


@lru_cache(maxsize=2)
def coder(tokenizer_json: str) -> Coder:
    return Coder(tokenizer_json)


def _with_file(frame: DataFrame, tokenizer_file: str):
    ship_package(frame.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` by ``ids`` (array of int), the tokens of the whole text.

    The ids equal the tokenizer library's own, without added special tokens;
    special tokens written in a text are recognised. A null text is empty.
    Other columns pass through (one named ids is replaced).
    """
    tokenizer = _with_file(docs, tokenizer_file)
    docs = docs.drop("ids").withColumn("text", F.col("text").cast("string"))
    others = [name for name in docs.columns if name != "text"]
    docs = docs.select(*others, "text")

    def encode(batches):
        for rows, texts in blocks(batches, "text", ENCODE_BYTES):
            ids = coder(tokenizer.value).encode(texts)
            yield pa.RecordBatch.from_arrays(rows.columns[:-1] + [pa.array(ids, pa.list_(pa.int32()))], names=[*others, "ids"])

    return docs.mapInArrow(encode, StructType(docs.schema.fields[:-1] + StructType.fromDDL("ids array<int>").fields))


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids`` with special tokens; null ids give an
    empty text. Bytes that are not valid UTF-8 become replacement characters."""
    tokenizer = _with_file(encoded, tokenizer_file)
    encoded = encoded.drop("text")
    place = encoded.columns.index("ids")

    def decode(batches):
        table = token_bytes(json.loads(tokenizer.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [
                    b"".join(map(table.__getitem__, ids or [])).decode("utf-8", "replace") for ids in rows.column(place).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(rows.columns + [pa.array(texts, pa.string())], names=rows.schema.names + ["text"])

    return encoded.mapInArrow(decode, StructType(encoded.schema.fields + StructType.fromDDL("text string").fields))
