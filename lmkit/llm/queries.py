"""Jobs over the tables of one folder; each takes ``(spark, tables_dir)``.

Every job applies one operator to its whole table and derives digests from
the operator's output, so that results of two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmkit.llm import (
    bpe,
    chat,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeated_bytes,
    repeated_words,
    spelling,
    token_alignment,
    vector_search,
    warc,
)
from lmkit.sources.tables import load
from lmkit.sources.warehouse import fresh_folder


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, piece by piece.
    ``tokenizers``: the folder of tokenizer files, TOKENIZER_DIR by default."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(load(spark, tables_dir, "documents"), file))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    predicted = language.identify_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hex(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _hex(F.col("text")).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stays of each."""
    return near_duplicates.near_duplicates(load(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of the quality rules."""
    judged = quality.judge_quality(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", vector_search.quantise(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, 10)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and list their records."""
    path = fresh_folder(spark, "page-archives")
    warc.write_archives(warc.resolve_revisits(load(spark, tables_dir, "pages")), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def _hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    left = repeated_words.remove_repeated_passages(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", _hex(F.col("kept_text")).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    left = repeated_bytes.remove_repeated_strings(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan_licenses(load(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(load(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(_hex(F.col("groups")))
    return aligned.select("doc_id", *token_alignment.COUNTS, digest.alias("groups_sha256"))


def word_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling."""
    return spelling.group_spellings(load(spark, tables_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read turns and loss text back and digest them."""
    formatted = chat.format_chats(turns)
    read = formatted.select(
        "conv_id",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    as_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _hex(as_text).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _hex(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )
