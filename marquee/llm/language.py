"""Language identification with a string kernel.

Texts are compared by the character n-grams they have in common (presence,
lengths 1 to 3 blended). Nyström landmarks turn that kernel into a few
columns, on which one ridge regression per language is fitted against the
rest; scoring is two matrix products per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 8192
SEGMENT = 2048
TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1.0


@cache
def _letters() -> np.ndarray:
    """By code point: the lower-case letter's code, or 0 for all that is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each segment of the texts has, as unit vectors, and the segments' texts.

    Texts are cut into segments of 2,048 characters, so that long ones are
    as comparable as short ones; segments without letters are left out.
    """
    codes = [_letters()[np.frombuffer(t.encode("utf-32-le", "replace"), np.uint32)] for t in texts]
    parts = [(i, c[k : k + SEGMENT]) for i, c in enumerate(codes) for k in range(0, len(c), SEGMENT)]
    parts = [(i, p) for i, p in parts if p.any()]
    found = np.zeros((len(parts), DIMENSIONS), np.float32)
    for row, (_, part) in zip(found, parts, strict=True):
        gram = np.zeros(len(part), np.uint32)
        for n in range(min(3, len(part))):
            gram = (gram[: len(part) - n] * np.uint32(0x01000193) + part[n:] + np.uint32(n)) * np.uint32(0x9E3779B1)
            row[gram >> np.uint32(19)] = 1
    found /= np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
    return found, np.array([i for i, _ in parts], np.int64)


@dataclass
class LanguageModel:
    """Landmark vectors and, for each language, the weight of each landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One row of language scores per text, and whether it has letters."""
        grams, owner = presence(texts)
        total, count = np.zeros((len(texts), len(self.languages))), np.bincount(owner, minlength=len(texts))
        np.add.at(total, owner, (grams @ self.landmarks.T) @ self.weights)
        return total / np.maximum(count, 1)[:, None], count > 0


def fit(labelled: list[tuple[str, str]]) -> LanguageModel:
    """Fit on (language, text) rows: ridge regression on Nyström features of the kernel."""
    languages = sorted({lang for lang, _ in labelled})
    grams, owner = presence([text for _, text in labelled])
    target = np.array([languages.index(labelled[i][0]) for i in owner], np.int64)
    chosen = np.concatenate([np.flatnonzero(target == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(languages))]) if len(target) else target
    landmarks = grams[chosen]
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-4))
    features = grams @ landmarks.T @ whiten
    one_hot = np.eye(len(languages))[target]
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(len(chosen)), features.T @ one_hot)
    return LanguageModel(languages, landmarks, (whiten @ weights).astype(np.float32))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the labelled documents that aren't held out.

    Takes about ``per_language`` texts of each language, picked by a hash of
    the id, and one segment's length of each. None if no document is labelled.
    """
    rows = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = rows.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    some = (
        rows.join(F.broadcast(counts), "lang")
        .where(draw * F.col("count") < per_language)
        .select("lang", F.substring("text", 1, SEGMENT).alias("text"))
    )
    labelled = sorted(map(tuple, some.collect()))
    return fit(labelled) if labelled else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text.

    Adds ``lang_pred`` and ``score`` (0 to 1) to the columns of ``docs``
    (columns of these names are replaced). A text that is null or has no
    letter is ``und`` with score 0, as is every text without a model.
    """
    kept = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                rows = batch.slice(start, 128)
                found, best = [UNKNOWN] * rows.num_rows, [0.0] * rows.num_rows
                if model:
                    texts = [t or "" for t in rows.column(rows.schema.get_field_index("text")).to_pylist()]
                    scores, known = model.scores(texts)
                    for i in np.flatnonzero(known):
                        found[i] = model.languages[scores[i].argmax()]
                        best[i] = float(np.clip(scores[i].max(), 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(found, pa.string()), pa.array(best, pa.float64())],
                    [*rows.schema.names, "lang_pred", "score"],
                )

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(run, schema)
