"""Approximate reports against exact counts, within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import audience as aud
from marquee.plans import audience


def within(pairs):
    """Share of rows whose estimate is within max(1, 5%) of the exact value."""
    ok = sum(1 for est, exact in pairs if abs(est - exact) <= max(1, 0.05 * exact) and est >= 1)
    return ok / max(1, len(pairs))


def test_approx_active_viewers(spark, sf001):
    exact = {(r["cluster_id"], r["item_id"]): r["viewers"] for r in audience.active_viewers(spark, sf001).collect()}
    est = {(r["cluster_id"], r["item_id"]): r["viewers_est"] for r in audience.approx_active_viewers(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert within([(est[k], exact[k]) for k in exact]) >= 0.99


def test_approx_item_reach(spark, sf001):
    views = aud.valid_views(spark.read.parquet(f"{sf001}/view_messages.parquet"))
    exact = {r["item_id"]: r["n"] for r in views.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r["item_id"]: r["reach_est"] for r in audience.approx_item_reach(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert within([(est[k], exact[k]) for k in exact]) >= 0.99
