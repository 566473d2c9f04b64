"""Hard negatives: for each anchor and near row of its label, near rows of other labels.

Rows and anchors are packed into blocks, and every block of anchors meets every
block of rows, so all pairs are scored while a task keeps each anchor's best
few only. What tasks keep is shuffled by anchor and sorted within partitions by
falling score. One pass over each sorted run then opens a window below every
positive and hands out the negatives that fall into it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.whitening import usable
from marquee.session import job_folder

# Numbers in one block of vectors.
BLOCK_VALUES = 1 << 18
# Anchors that one task compares with its rows.
TASK_ANCHORS = 1 << 16

BLOCK_SCHEMA = "ids array<bigint>, labels array<bigint>, vectors array<bigint>, low array<bigint>, high array<bigint>"
PAIR_SCHEMA = "anchor_id bigint, score bigint, is_negative boolean, vec_id bigint"
MINED_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)
PAIR_NAMES, MINED_NAMES = ([c.split()[0] for c in schema.split(", ")] for schema in (PAIR_SCHEMA, MINED_SCHEMA))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, label, vector, low, high) as rows of :data:`BLOCK_SCHEMA`."""
    for batch in batches:
        if not batch.num_rows:
            continue
        dims = len(batch["vector"][0])
        if any(length != dims for length in np.diff(batch["vector"].offsets.to_numpy())):
            raise ValueError("all vectors must have the same number of dimensions")
        size = max(BLOCK_VALUES // max(dims, 1), 1)
        for start in range(0, batch.num_rows, size):
            rows = batch.slice(start, size)
            flat = [rows["id"], rows["label"], *(rows[c].flatten() for c in ("vector", "low", "high"))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in flat]
            yield pa.RecordBatch.from_arrays(lists, ["ids", "labels", "vectors", "low", "high"])


class _Best:
    """The ``k`` best (score, id) of each of ``n`` lists: high scores first, then small ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.floor = np.full(n, np.iinfo(np.int64).min)  # the k-th best score so far
        self.owner, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in the allowed cells of a matrix with one row for each list and one column for each id."""
        allowed = allowed & (scores >= self.floor[:, None])
        if np.count_nonzero(allowed) > 8 * self.k * len(scores) and self.k < scores.shape[1]:
            lowest = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
            best = np.partition(np.where(allowed, scores, lowest), -self.k, axis=1)[:, -self.k]
            allowed &= scores >= best[:, None]
        row, column = np.nonzero(allowed)
        owner = np.append(self.owner, row)
        score = np.append(self.score, scores[row, column].astype(np.int64))
        found = np.append(self.id, ids[column])
        order = np.lexsort((found, ~score, owner))
        owner = owner[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = place < self.k
        self.owner, self.score, self.id = owner[kept], score[order][kept], found[order][kept]
        full = place[kept] == self.k - 1
        self.floor[self.owner[full]] = self.score[full]


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, in the fastest type that holds them."""
    largest = np.sqrt((anchors.astype(float) ** 2).sum(1).max() * (rows.astype(float) ** 2).sum(1).max())
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return anchors.astype(kind) @ rows.astype(kind).T


def _scorer(k: int, negative: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score pairs of blocks; for each anchor keep its ``k`` best rows of the same label, or of other
    labels the ``k`` best in each of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[np.ndarray, list[_Best]]] = {}  # by a block's first anchor
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch[name][i].values.to_numpy() for name in batch.schema.names}
                anchors, ids = block["anchor_ids"], block["ids"]
                scores = _products(block["anchor_vectors"].reshape(len(anchors), -1), block["vectors"].reshape(len(ids), -1))
                same = block["anchor_labels"][:, None] == block["labels"]
                low, high = (block[f"anchor_{side}"].reshape(len(anchors), -1) for side in ("low", "high"))
                lists = low.shape[1] if negative else 1
                _, best = kept.setdefault(anchors[0], (anchors.copy(), [_Best(len(anchors), k) for _ in range(lists)]))
                if not negative:
                    best[0].add(scores, same & (anchors[:, None] != ids), ids)
                    continue
                for window, found in enumerate(best):
                    inside = (scores >= low[:, window, None]) & (scores <= high[:, window, None])
                    found.add(scores, inside & ~same, ids)
        for anchors, best in kept.values():
            # A row in several windows of an anchor leaves once.
            parts = [np.stack([anchors[b.owner], b.score, b.id]) for b in best]
            anchor, score, found = np.unique(np.concatenate(parts, axis=1), axis=1)
            flags = np.full(len(anchor), negative)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, score, flags, found)], PAIR_NAMES)

    return run


def _open_windows(negatives: int, low: int, high: int) -> Callable:
    """Read pairs sorted by anchor and falling score; put out each positive's first negatives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            mined = []
            for at, score, is_negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != anchor:
                    anchor, windows = at, []
                if not is_negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, top, count = window
                    if count < negatives and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        mined.append((at, positive, count + 1, row, top, score))
            columns = zip(*mined, strict=True) if mined else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], MINED_NAMES)

    return run


def _meet(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows."""
    return anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns)).crossJoin(rows)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "vector",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """Mine hard negatives from labelled vectors of whole numbers.

    ``is_anchor`` picks the anchors. A row's score is its inner product with the
    anchor; ties go to the smaller id. An anchor's positives are its best
    ``positives`` other rows of the same label. Each positive gets the best
    ``negatives`` rows of other labels that score between ``low`` and ``high``
    percent of its own score; fewer if there are fewer, and none below zero.

    Rows with a null id or label, or a vector that is null or holds a null, take
    no part. Of several rows with one id, the first by label and vector counts.
    Vectors of different lengths are an error, and scores must fit 64 bits. The
    packed rows are kept in the session's checkpoint folder.
    """
    spark = rows.sparkSession
    folder = job_folder(spark, "negatives")
    nothing = F.array().cast("array<bigint>")
    sound = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & usable(vector)).select(
        F.col(id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.col(vector).cast("array<bigint>").alias("vector"), is_anchor.alias("is_anchor"),
    )
    first = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
    sound.groupBy("id").agg(first).select("id", "row.*").write.parquet(f"{folder}/rows")
    sound = spark.read.parquet(f"{folder}/rows")
    no_windows = [nothing.alias("low"), nothing.alias("high")]
    packed = sound.select("id", "label", "vector", *no_windows).mapInArrow(_pack, BLOCK_SCHEMA)
    packed.select("ids", "labels", "vectors").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    anchors = sound.where("is_anchor").select("id", "label", "vector")
    parts = anchors.count() // TASK_ANCHORS + 1

    def packed_anchors(ready: DataFrame, name: str) -> DataFrame:
        """Anchors in blocks, written so that the planner knows their size: it sends few to all tasks, many part by part."""
        ready.repartition(parts, "id").mapInArrow(_pack, BLOCK_SCHEMA).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}").repartition(parts)

    near = _meet(packed_anchors(anchors.select("*", *no_windows), "anchors"), blocks)
    near = near.mapInArrow(_scorer(positives, negative=False), PAIR_SCHEMA)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    near.withColumn("place", place).where(F.col("place") <= positives).drop("place").write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")

    # Windows in whole scores; an anchor with fewer positives gets empty ones.
    tops = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("tops"))
    spare = positives - F.size("tops")

    def bounds(round_: Callable[[Column], Column], percent: int, empty: int) -> Column:
        exact = F.transform("tops", lambda s: round_(s.cast("decimal(20,0)") * percent / 100).cast("bigint"))
        return F.concat(exact, F.array_repeat(F.lit(empty).cast("bigint"), spare))

    windows = anchors.join(tops, "id").select(
        "id", "label", "vector",
        bounds(F.ceil, low, 1).alias("low"), bounds(F.floor, high, 0).alias("high"),
    )
    far = _meet(packed_anchors(windows, "windows"), blocks).mapInArrow(_scorer(negatives, negative=True), PAIR_SCHEMA)

    # At equal scores a positive comes first, so that its window is open.
    runs = near.unionByName(far).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "vec_id")
    return runs.mapInArrow(_open_windows(negatives, low, high), MINED_SCHEMA)
