"""Segment log replay and as-of tagging on small rows built here."""

from __future__ import annotations

import datetime as dt

from marquee.operators.assignments import (
    current_assignments,
    segment_transitions,
    tag_views_as_of,
    unknown_viewers,
)

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
WRITES = "write_seq bigint, written_at timestamp, user_id bigint, cluster_id int"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_last_write_wins_by_sequence_not_clock(spark):
    writes = spark.createDataFrame(
        [(1, at(0), 1, 0), (2, at(0), 671, 2), (3, at(-5), 671, 100), (4, at(10), 671, 100)], WRITES
    )
    got = {r["user_id"]: (r["cluster_id"], r["write_seq"]) for r in current_assignments(writes).collect()}
    # Write 3 has an earlier clock but a later sequence; the retry (write 4) changes nothing.
    assert got == {1: (0, 1), 671: (100, 4)}
    moves = {(r["from_cluster"], r["to_cluster"]): r["moves"] for r in segment_transitions(writes).collect()}
    assert moves == {(2, 100): 1}


def test_as_of_tagging(spark):
    writes = spark.createDataFrame(
        [(1, at(10), 1, 0), (5, at(20), 1, 3), (4, at(20), 1, 2), (6, at(30), 1, 4)], WRITES
    )
    views = spark.createDataFrame(
        [(0, 1, at(5), 7, 1), (0, 2, at(10), 7, 1), (0, 3, at(25), 7, 1), (0, 4, at(30), 7, 1), (0, 5, at(40), 7, 2)],
        "partition int, offset bigint, arrival timestamp, item_id bigint, user_id bigint",
    )
    got = {r["offset"]: r["cluster_id"] for r in tag_views_as_of(views, writes).collect()}
    # Before the first write: none. At equal written_at the larger write_seq (5 -> 3) holds.
    assert got == {1: None, 2: 0, 3: 3, 4: 4, 5: None}


def test_unknown_viewers_report_membership(spark):
    current = spark.createDataFrame([(1, 0)], "user_id bigint, cluster_id int")
    members = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    views = spark.createDataFrame([(1,), (2,), (2,), (3,)], "user_id bigint")
    got = {r["user_id"]: (r["views"], r["is_member"]) for r in unknown_viewers(views, current, members).collect()}
    assert got == {2: (2, True), 3: (1, False)}
