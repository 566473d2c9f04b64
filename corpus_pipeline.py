"""Prepare a corpus for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept and returns a table
with the same columns; the last adds the token ids. ``run`` applies them to the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import contamination, language, lines, near_duplicates, sentence_pieces
from marquee.session import job_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, or none with letters.

    A missing ``lang`` is filled in with the predicted one. Where no document
    has a ``lang`` to learn from, only texts without letters go.
    """
    model = language.learn(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line already has, exactly or but for one word.

    A document goes when cutting leaves fewer than ten letters, in whatever script.
    """
    cut = lines.without_lines(docs, lines.repeated_lines(docs))
    substance = F.col("text").rlike(r"(?:\p{L}\P{L}*+){10}")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.where((F.col("n_removed") == 0) | substance).withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Rows equal in doc_id and text count as one document.
    """
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    others = groups.where("NOT kept").select("doc_id").distinct()
    return (
        docs.join(others, "doc_id", "left_anti")
        .withColumn("text_key", F.xxhash64("text"))
        .dropDuplicates(["doc_id", "text_key"])
        .select(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up at least 5% of the words."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    judged = contamination.contamination(contamination.benchmark_hits(docs, benchmark))
    return judged.where("NOT contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, checked by decoding."""
    return sentence_pieces.encode_texts(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written as Parquet and read again."""
    folder = job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
