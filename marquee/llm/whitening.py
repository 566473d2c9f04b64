"""Whitening of vectors by a shifted Cholesky QR factorisation.

The rows, less their mean, are factored as Q R without gathering them: a pass
sums their products R'R, whose Cholesky factor gives R, and the next pass works
on rows already made near-orthogonal by solving with the factors so far. A small
shift keeps the first factors positive definite however ill-conditioned the
rows are; repeating the pass wipes out its effect. The singular value
decomposition of R, a small matrix, then gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Rows turned into one matrix at a time.
BLOCK_ROWS = 4096
# Factors are right once the rows divided by them are orthonormal to this.
ORTHONORMAL = 1e-10
MOST_PASSES = 6
# Directions with less than this part of the largest spread are rounding noise.
NOISE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` rows.

    ``sums`` are the sums of the dimensions. The mean is kept as a whole part
    and a rest, so that differences from it are exact for whole numbers. Column
    i of ``components`` is the unit direction of the i-th largest variance in
    ``variances``; ``covariance`` is that of the whitened rows, as measured.
    """

    n: int
    sums: np.ndarray
    whole: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    covariance: np.ndarray


def usable(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor non-finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.col(vector).isNotNull() & finite


def _matrices(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    """Blocks of vectors as matrices."""
    for start in range(0, len(vectors), BLOCK_ROWS):
        rows = vectors.slice(start, BLOCK_ROWS)
        lengths = np.diff(rows.offsets.to_numpy())
        if (lengths != lengths[0]).any():
            raise ValueError("all vectors must have the same number of dimensions")
        yield rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all blocks: added up within each task, then cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _matrices(batch.column(0)):
                part = measure(block).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in cells.orderBy("cell").collect()])


def _upper_factor(gram: np.ndarray) -> np.ndarray:
    """The Cholesky factor R of R'R = ``gram``, shifted as far as it takes to have one."""
    shift = len(gram) * np.finfo(float).eps * (np.trace(gram) or 1.0)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 100


def learn_whitening(rows: DataFrame, vector: str = "vector") -> Whitening | None:
    """The principal directions of all usable vectors; None if there are none.

    The driver sees matrices of dimensions by dimensions only. Directions in
    which the rows do not vary have no component, so equal rows have none at
    all. Repeated rows count as often as they occur. Vectors of different
    lengths are an error.
    """
    vectors = rows.where(usable(vector) & (F.size(vector) > 0)).select(vector)
    integers = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    number, kind = (np.int64, "bigint") if integers else (np.float64, "double")
    totals = _total(vectors, lambda block: np.append(block.sum(axis=0, dtype=number), number(len(block))), kind)
    if not len(totals):
        return None
    n, sums = int(totals[-1]), totals[:-1]
    whole = sums // n
    rest = (sums - whole * n) / n

    factors: list[np.ndarray] = []
    while True:

        def products(block: np.ndarray, factors: tuple = tuple(factors)) -> np.ndarray:
            columns = ((block - whole) - rest).T
            for factor in factors:
                columns = np.linalg.solve(factor.T, columns)
            return columns @ columns.T / n

        gram = _total(vectors, products).reshape(len(sums), -1)
        varies = gram.diagonal() > 0
        off = np.abs(gram - np.diag(varies.astype(float))).max()
        if off < ORTHONORMAL or len(factors) == MOST_PASSES:
            break
        factors.append(_upper_factor(gram))

    composed = np.eye(len(sums))
    for factor in factors:
        composed = factor @ composed
    turn, spread, directions = np.linalg.svd(composed)
    real = (spread > NOISE * spread[0]) & ((turn.T @ gram @ turn).diagonal() > 0.5)
    turn, spread, directions = turn[:, real], spread[real], directions[real]
    # Either sign is right; the largest entry of each direction is made positive.
    signs = np.sign(directions[np.arange(len(directions)), np.abs(directions).argmax(axis=1)])[:, None]
    turn = turn * signs.T
    return Whitening(n, sums, whole, rest, (directions * signs).T, spread**2, turn.T @ gram @ turn)


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "vector", count: int | None = None) -> DataFrame:
    """Add ``whitened``: the first ``count`` components of every vector, each with mean 0 and variance 1.

    A vector that is null, empty or holds null or non-finite numbers has null,
    as has every vector without a model. A column named ``whitened`` is replaced.
    """
    kept = rows.drop("whitened")
    if model is None:
        return kept.withColumn("whitened", F.lit(None).cast("array<double>"))
    whole, rest = model.whole, model.rest
    directions = model.components[:, :count] / np.sqrt(model.variances[:count])

    def project(vectors: pa.Array) -> pa.Array:
        blocks = [((block - whole) - rest) @ directions for block in _matrices(vectors.drop_null())]
        flat = np.concatenate([b.ravel() for b in blocks]) if blocks else np.empty(0)
        ends = np.cumsum(np.append(0, vectors.is_valid().to_numpy(zero_copy_only=False) * directions.shape[1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.float64()), mask=vectors.is_null())

    sound = F.when(usable(vector) & (F.size(vector) > 0), F.col(vector))
    return kept.withColumn("whitened", F.arrow_udf(project, "array<double>")(sound))
