"""Document fingerprints by winnowing, and comparison of neighbouring documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import StringHashes, window_minima

# Short enough that a text of one sentence has several selected grams.
GRAM, WINDOW = 8, 16
MAX_RANGES, ROWS_PER_RANGE = 10_000, 2_000


def winnow(text: bytes, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the selected grams of a text.

    Every run of ``window`` consecutive ``gram``-byte strings selects the one
    with the smallest hash, the rightmost of equals. Two texts that share
    ``gram + window - 1`` bytes therefore share a selected gram. A text of
    fewer grams selects from all it has; one shorter than a gram is its own
    gram, an empty text has none.
    """
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = StringHashes(np.frombuffer(text, np.uint8)).grams(min(gram, len(text)))
    positions = np.unique(window_minima(hashes, min(window, len(hashes))))
    return positions, hashes[positions].view(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The common part of two sets of hashes, from 0 to 1; two empty texts are alike."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def as_text(hashes: np.ndarray) -> str:
    """Hashes as text: 16 hexadecimal digits each, in order of position."""
    return hashes.astype(">i8").tobytes().hex()


def with_next(docs: DataFrame) -> DataFrame:
    """Lay documents out so that each is followed by the next in descending doc_id.

    Adds ``range``, ``guest`` and ``order``. Each range of ids lies in one partition,
    sorted, and ends with a guest: the first document of the next range (after
    the last range: of the first). Ranges hold about as many rows each,
    whatever the ids are, and texts are shuffled once.
    """
    keyed = docs.withColumn("order", F.coalesce("doc_id", F.lit(-(1 << 63))))
    value = keyed.select(F.col("order").cast("double").alias("value"))
    n_ranges = min(MAX_RANGES, 1 + value.count() // ROWS_PER_RANGE)
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(value.approxQuantile("value", shares, 0.2 / n_ranges))) if shares else [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="value", outputCol="range")
    ranged = ranges.transform(keyed.withColumn("value", F.col("order").cast("double"))).drop("value")
    tops = sorted(map(tuple, ranged.groupBy("range").agg(F.max("order")).collect()))  # MAX_RANGES rows at most
    guests = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    hosts = docs.sparkSession.createDataFrame(guests, "order long, host double")
    places = F.array_compact(F.array(
        F.struct("range", F.lit(False).alias("guest")),
        F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))),
    ))
    return (
        ranged.join(F.broadcast(hosts), "order", "left")
        .withColumn("place", F.explode(places))
        .select(*docs.columns, "place.range", "place.guest", "order")
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc("order"), F.xxhash64("text"))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and compare it with an edited copy and with its neighbour.

    The edited text has the last third of the document's characters (rounded
    down) replaced by the first as many of the next document in descending
    doc_id; the last document is followed by the first. A null text counts as
    empty. Rows that repeat a doc_id follow each other in the order of a hash
    of their text.

    Returns doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (:func:`as_text`), near_edited and near_next (likeness
    of the fingerprint to that of the edited text and of the next document),
    positions and edited_positions (where the grams begin, in UTF-8 bytes).
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double, positions array<long>, edited_positions array<long>"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    places = pa.list_(pa.int64())
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), places, places]

    def compared(doc_id: int, text: str, own: tuple, following: str, its: tuple) -> tuple:
        n = len(text) // 3
        edited = (text[: len(text) - n] + following[:n]).encode()
        new = winnow(edited)
        return (
            doc_id, len(text), hashlib.sha256(edited).hexdigest(), as_text(own[1]), as_text(new[1]),
            likeness(own[1], new[1]), likeness(own[1], its[1]), own[0], new[0],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                done = []
                columns = (c.to_pylist() for c in batch.slice(start, 512).columns)
                for doc_id, text, span, guest in zip(*columns, strict=True):
                    text = text or ""
                    own = winnow(text.encode())
                    if last and last[0] == span:
                        done.append(compared(*last[1:], text, own))
                    last = None if guest else (span, doc_id, text, own)
                if done:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names
                    )

    return with_next(docs.select("doc_id", "text")).drop("order").mapInArrow(run, schema)
