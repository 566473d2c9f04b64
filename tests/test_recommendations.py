"""Best products against all pairs, and the model jobs built on them."""

from __future__ import annotations

import numpy as np
import pytest
from marquee.plans import ingestion, models


def test_recommended_movies_are_unrated(spark, sf0001):
    best = models.movie_recommendations(spark, sf0001).persist()
    rated = ingestion.ratings(spark, sf0001)
    assert best.join(rated, ["user_id", "movie_id"]).count() == 0
    assert best.select("user_id").distinct().count() == rated.select("user_id").distinct().count()


def test_similar_movies(spark, sf0001):
    rows = {(r.movie_id, r.similar_id): r.similarity for r in models.similar_movies(spark, sf0001).collect()}
    assert all(a != b and abs(s) <= 1 + 1e-9 for (a, b), s in rows.items())
    assert all(abs(s - rows[b, a]) < 1e-9 for (a, b), s in rows.items() if (b, a) in rows)


def test_holdout_error(spark, sf0001):
    row = models.rating_holdout_error(spark, sf0001).first()
    assert row.train + row.test == ingestion.ratings(spark, sf0001).count()
    assert 0 < row.scored <= row.test and row.rmse > 0 and row.baseline_rmse > 0
