"""Published tables and segment numbers that outlast a refit."""

from __future__ import annotations

import tempfile

import pytest

from marquee.operators.assignments import keep_segment_numbers


def test_segments_keep_the_number_most_users_had(spark):
    # New segment 0 holds old 2, 2, 1; new 1 old 0, 0, 1, 1, 1; new 2 old 0 and users without a valid old one.
    new = [0, 0, 0, 1, 1, 1, 1, 1, 2, 2, 2]
    old = [2, 2, 1, 0, 0, 1, 1, 1, 0, 100, None]
    members = spark.createDataFrame(list(enumerate(new)), "user_id long, cluster_id int")
    current = spark.createDataFrame([(i, c) for i, c in enumerate(old) if c is not None], "user_id long, cluster_id int")
    found = keep_segment_numbers(members, current, 3).orderBy("user_id").collect()
    assert [r["cluster_id"] for r in found] == [2] * 3 + [1] * 5 + [0] * 3
    assert [r["old_cluster_id"] for r in found] == old
    again = keep_segment_numbers(members, spark.createDataFrame(found).drop("old_cluster_id"), 3)
    assert again.where("cluster_id != old_cluster_id").count() == 0
