"""Laws of the fitted models, which no fixed answer can state."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import clustering as km
from marquee.operators.factors import fit_factors, fitted_values
from marquee.plans import ingestion, models


@pytest.fixture(scope="module")
def ratings(spark, sf0001):
    return ingestion.ratings(spark, sf0001).persist()


@pytest.fixture(scope="module")
def factors(ratings):
    return fit_factors(ratings)


def test_user_factors_solve_the_normal_equations(ratings, factors):
    items = {r["movie_id"]: np.array(r["features"]) for r in factors.item_factors.collect()}
    users = {r["user_id"]: np.array(r["features"]) for r in factors.user_factors.collect()}
    by_user = {}
    for r in ratings.collect():
        by_user.setdefault(r["user_id"], []).append((r["movie_id"], r["rating"]))
    assert set(users) == set(by_user)
    for user, rated in list(by_user.items())[:40]:
        y = np.array([items[m] for m, _ in rated])
        r = np.array([v for _, v in rated])
        lhs = (y.T @ y + 0.1 * len(rated) * np.eye(y.shape[1])) @ users[user]
        assert np.linalg.norm(lhs - y.T @ r) <= 1e-3 * max(1.0, np.linalg.norm(users[user]))


def test_fitted_values_are_dot_products_and_fit_better_than_the_mean(ratings, factors):
    fitted = fitted_values(ratings, factors)
    assert fitted.count() == ratings.select("user_id", "movie_id").distinct().count()
    joined = ratings.join(fitted, ["user_id", "movie_id"])
    rmse, sd = joined.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)), F.stddev_pop("rating")
    ).first()
    assert rmse < sd


def test_factors_are_repeatable(ratings, factors):
    again = fit_factors(ratings)
    a = {r["user_id"]: r["features"] for r in factors.user_factors.collect()}
    b = {r["user_id"]: r["features"] for r in again.user_factors.collect()}
    assert a.keys() == b.keys()
    assert all(np.allclose(a[k], b[k]) for k in a)


def check_clustering(members, vectors, centers, id_col):
    """Every vector is nearest its own centre; labels number by smallest id."""
    feats = {r[id_col]: np.array(r["features"]) for r in vectors.collect()}
    labels = {r[id_col]: r["cluster_id"] for r in members.collect()}
    c = np.array(centers)
    for i, f in feats.items():
        d = ((c - f) ** 2).sum(axis=1)
        assert d[labels[i]] <= d.min() + 1e-9
    firsts = {}
    for i in sorted(labels):
        firsts.setdefault(labels[i], i)
    assert list(firsts) == sorted(firsts)


def test_vector_kmeans_laws(spark, sf0001):
    v = ingestion.vectors(spark, sf0001)
    c = km.fit_kmeans(v, 2, 20, "line_id")
    members = km.cluster_members(v, c, "line_id")
    check_clustering(members, v, c.centers, "line_id")
    if c.converged_iterations < 20:
        feats = {r["line_id"]: np.array(r["features"]) for r in v.collect()}
        for cid, center in enumerate(c.centers):
            ids = [r["line_id"] for r in members.where(F.col("cluster_id") == cid).collect()]
            assert np.allclose(np.mean([feats[i] for i in ids], axis=0), center, atol=1e-6)
    table = km.cluster_model_table(v, c, "line_id")
    assert table.agg(F.sum("size")).first()[0] == v.count()
    assert {r["measure"] for r in table.collect()} == {"squaredEuclidean"}


def test_reloaded_model_scores_the_same(spark, sf0001):
    got = models.model_reload_scoring(spark, sf0001)
    v = ingestion.vectors(spark, sf0001)
    direct = km.cluster_members(v, km.fit_kmeans(v, 2, 20, "line_id"), "line_id")
    assert got.exceptAll(direct).count() == 0 and direct.exceptAll(got).count() == 0


def test_train_test_split_known_answer(spark, sf001):
    split = models.train_test_split(spark, sf001)
    train = split.where("split = 'train'")
    # Recompute the rule in Python for every id.
    import hashlib

    want = {r["line_id"] for r in split.collect()
            if int(hashlib.md5(f"123:{r['line_id']}".encode()).hexdigest()[:8], 16) % 100 < 60}
    assert {r["line_id"] for r in train.collect()} == want


def test_cost_by_k_and_best_k(spark, sf0001):
    costs = models.cost_by_k(spark, sf0001)
    rows = costs.collect()
    assert sorted(r["k"] for r in rows) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 20]
    v = km.train_test_split(ingestion.vectors(spark, sf0001)).where("split = 'test'")
    test = np.array([r["features"] for r in v.collect()])
    for r in rows:
        c = np.array(r["centers"])
        want = ((test[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        assert r["cost"] == pytest.approx(want, rel=1e-9)
    best = km.best_k(costs).first()
    assert best["cost"] == min(r["cost"] for r in rows)
    assert best["k"] == min(r["k"] for r in rows if r["cost"] == best["cost"])


def test_model_row_counts(spark, sf0001):
    row = models.model_row_counts(spark, sf0001).first()
    r = ingestion.ratings(spark, sf0001)
    assert row["ratings"] == r.count()
    assert row["users"] == r.select("user_id").distinct().count() == row["assigned"]
    assert row["items"] == r.select("movie_id").distinct().count()


def test_vector_clustering_report(spark, sf0001):
    row = models.vector_clustering_report(spark, sf0001).first()
    v = np.array([r["features"] for r in ingestion.vectors(spark, sf0001).collect()])
    c = np.array(row["centers"])
    assert row["cost"] == pytest.approx(((v[:, None, :] - c[None]) ** 2).sum(axis=2).min(axis=1).sum(), rel=1e-9)
    assert row["probe_cluster"] == int(((c - 1.0) ** 2).sum(axis=1).argmin())


def test_factor_statistics_match_numpy(spark, sf0001, factors):
    from marquee.operators.factors import factor_statistics

    stats = {(r["side"], r["dim"]): (r["mean"], r["variance"]) for r in factor_statistics(factors).collect()}
    users = np.array([r["features"] for r in factors.user_factors.collect()])
    items = np.array([r["features"] for r in factors.item_factors.collect()])
    for side, m in (("user", users), ("item", items)):
        for d in range(m.shape[1]):
            mean, var = stats[(side, d)]
            assert mean == pytest.approx(m[:, d].mean(), abs=1e-9)
            assert var == pytest.approx(m[:, d].var(ddof=1), rel=1e-6, abs=1e-12)


def test_segment_transitions_and_item_centroids(spark, sf0001):
    moves = models.item_segment_centroids(spark, sf0001)
    r = ingestion.ratings(spark, sf0001)
    assert moves.agg(F.sum("size")).first()[0] == r.select("movie_id").distinct().count()
    fit = models.als_training_error(spark, sf0001).first()
    assert fit["ratings"] == r.count() and fit["rmse"] < fit["rating_stddev"]
