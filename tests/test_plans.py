"""Plan shapes the jobs rely on at scale: pushdown, pruning, no Python."""

from __future__ import annotations

import pytest

from marquee.plans import audience, ingestion, models


def physical(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_presence_window_reaches_the_scan(spark, sf001):
    plan = physical(audience.active_viewers(spark, sf001))
    scan = next(line for line in plan.splitlines() if "view_messages.parquet" in line)
    assert "2026-03-08 19:00:00" in scan and "2026-03-08 20:00:00" in scan
    # Only the decoded field and the arrival time are read from the messages.
    columns = {c.split("#")[0] for c in scan.split("FileScan parquet [")[1].split("]")[0].split(",")}
    assert columns == {"value", "arrival"}


@pytest.mark.parametrize(
    "job",
    [audience.cumulative_views, audience.running_views, audience.segment_top_items, audience.tag_views_as_of,
     ingestion.quarantine_summary, models.nearest_center],
)
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = physical(audience.cumulative_views(spark, sf001))
    assert "partial_count" in plan
