"""The corpus operators applied to whole tables with production settings."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm import (
    contamination,
    fingerprints,
    html_text,
    language,
    lines,
    near_duplicates,
    repeated_strings,
    sentence_pieces,
    sharding,
    word_pieces,
)


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without what stands around it."""
    return html_text.extract_text(_table(spark, sf_dir, "pages", "page_id", "url", "html"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them back to the text."""
    return sentence_pieces.encode_texts(_table(spark, sf_dir, "documents", "doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words and items, and whether they spoil it."""
    docs = _table(spark, sf_dir, "documents", "doc_id", "text")
    hits = contamination.benchmark_hits(docs, _table(spark, sf_dir, "benchmark", "item_id", "text"))
    return contamination.contamination(hits).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hit_words"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents", "doc_id", "text"), width=2, percent=80)


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that repeat in the corpus."""
    cut = repeated_strings.remove_repeated_strings(_table(spark, sf_dir, "documents", "doc_id", "text"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    found = language.identify_languages(docs.select("doc_id", "text"), language.learn(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they and its neighbour are."""
    return fingerprints.fingerprint_documents(_table(spark, sf_dir, "documents", "doc_id", "text"))


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that an earlier line already has, exactly or but for one word."""
    return lines.repeated_lines(_table(spark, sf_dir, "documents", "doc_id", "text")).drop("line_key")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = sharding.assign_shards(_table(spark, sf_dir, "documents", "doc_id", "text"), n_shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


@F.arrow_udf(StringType())
def _ids_sha256(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids, taken as little-endian 32-bit integers."""
    values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())


def word_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as byte-pair tokens and decoded again, by count and digests."""
    docs = _table(spark, sf_dir, "documents", "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    encoded = word_pieces.encode_texts(docs).select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), _ids_sha256("token_ids").alias("ids_sha256")
    )
    return word_pieces.decode_tokens(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
