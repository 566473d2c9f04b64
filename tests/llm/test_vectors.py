"""Whitening and hard negatives against plain matrix work on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.negatives import hard_negatives
from marquee.llm.whitening import learn_whitening, whiten


def vectors(n: int, dims: int, seed: int = 1) -> np.ndarray:
    """Correlated vectors far from zero, with spreads from 1 to 1,000."""
    draw = np.random.default_rng(seed)
    return draw.normal(size=(n, dims)) * np.geomspace(1, 1000, dims) @ draw.normal(size=(dims, dims)) + 1e6


def table(spark, rows, kind="double", parts=3):
    return spark.createDataFrame(rows, f"vec_id long, label int, vector array<{kind}>").repartition(parts)


def test_whitened_rows_are_uncorrelated(spark):
    x = vectors(700, 12)
    odd = [(1000, 1, None), (1001, 1, [None] + [1.0] * 11), (1002, None, [float("nan")] * 12), (1003, 1, [])]
    rows = table(spark, [(i, 1, v.tolist()) for i, v in enumerate(x)] + odd).withColumn("whitened", F.lit("old"))
    model = learn_whitening(rows)
    found = {r.vec_id: r.whitened for r in whiten(rows, model, count=5).collect()}
    assert all(found[i] is None for i in range(1000, 1004))
    got = np.array([found[i] for i in range(700)])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(model.variances, values[::-1], rtol=1e-8)
    assert np.allclose(got, want * np.sign((got * want).sum(0)), atol=1e-6)
    assert np.allclose(got.T @ got / 700, np.eye(5), atol=1e-9) and np.allclose(model.covariance, np.eye(12), atol=1e-9)


def test_directions_without_variance_have_no_component(spark):
    x = np.random.default_rng(2).integers(-50, 50, size=(300, 4))
    flat = np.column_stack([x, np.full(300, 7), x[:, 0] + x[:, 1]])
    rows = table(spark, [(i, 1, v.tolist()) for i, v in enumerate(flat)], "bigint")
    model = learn_whitening(rows)
    assert model.components.shape == (6, 4) and model.sums.tolist() == flat.sum(0).tolist()
    assert np.allclose(model.covariance, np.eye(4), atol=1e-8)
    equal = table(spark, [(i, 1, [3, 4]) for i in range(5)], "bigint")
    assert [r.whitened for r in whiten(equal, learn_whitening(equal)).collect()] == [[]] * 5


def test_no_vectors(spark):
    rows = table(spark, [(1, 1, None)])
    assert learn_whitening(rows) is None
    assert whiten(rows, None).first().whitened is None
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def brute_negatives(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 3) -> list[tuple]:
    found = []
    for anchor, label, x in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(s, i) for s, i, other in scored if other != label and -50 * top <= -100 * s <= -95 * top]
            found += [(anchor, positive, k + 1, i, -top, -s) for k, (s, i) in enumerate(fit[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread", [3, 200, 2**29])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    """Few distinct numbers give many ties, large ones products that only 64-bit integers hold."""
    draw = np.random.default_rng(spread)
    rows = [(i, int(draw.integers(0, 3)), draw.integers(-1, spread, size=4).tolist()) for i in range(400)]
    rows += [(900, 2, [0, 0, 0, 0]), (901, 77, [1, 1, 1, 1])]
    odd = [(902, None, [1, 1, 1, 1]), (903, 1, None), (904, 1, [1, None, 1, 1]), (None, 1, [1, 1, 1, 1]), rows[0], rows[7]]
    monkeypatch.setattr("marquee.llm.negatives.BLOCK_VALUES", 64)
    data = table(spark, rows + odd, "bigint", parts=4).withColumn("score", F.lit(1))
    mined = hard_negatives(data, (F.col("vec_id") % 7 == 0) | (F.col("vec_id") > 899))
    anchors = {i for i, *_ in rows if i % 7 == 0 or i > 899}
    assert sorted(map(tuple, mined.collect())) == brute_negatives(rows, anchors)
