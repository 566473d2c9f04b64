"""Users' segments: the assignment log, its current state and view tagging."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_assignments(writes: DataFrame) -> DataFrame:
    """Replay segment writes: each user's row with the largest ``write_seq``.

    ``written_at`` never decides the order, segment values are not
    range-checked and a retried write changes nothing. Both aggregates are
    hash aggregates, combined map-side.
    """
    return writes.groupBy("user_id").agg(
        F.max_by("cluster_id", "write_seq").alias("cluster_id"), F.max("write_seq").alias("write_seq")
    )


def keep_segment_numbers(members: DataFrame, current: DataFrame, k: int) -> DataFrame:
    """Renumber ``k`` new segments from 0 so that as many users as possible keep their old number.

    ``members`` has the new ``user_id, cluster_id``, ``current`` the old ones.
    Numbers from ``k`` on match no segment. All orders of the new segments are
    tried on a table of k x k overlaps, so ``k`` must be small. Of equally good
    orders the first counts. Returns ``user_id, cluster_id, old_cluster_id``.
    """
    old = current.select("user_id", F.col("cluster_id").alias("old_cluster_id"))
    both = members.join(old, "user_id", "left")
    overlaps = both.where(F.col("old_cluster_id").between(0, k - 1)).groupBy("cluster_id", "old_cluster_id").count()
    shared = {(r["cluster_id"], r["old_cluster_id"]): r["count"] for r in overlaps.collect()}
    order = max(permutations(range(k)), key=lambda order: sum(shared.get(pair, 0) for pair in enumerate(order)))
    numbers = F.array(*map(F.lit, order))
    return both.select("user_id", numbers[F.col("cluster_id")].alias("cluster_id"), "old_cluster_id")


def roster_assignments(members: DataFrame, current: DataFrame) -> DataFrame:
    """Every member with their current segment, null when they have none."""
    return members.select("user_id").join(current.select("user_id", "cluster_id"), "user_id", "left")


def assignment_preview(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` assignments with the smallest user ids (a top-n report)."""
    return current.select("user_id", "cluster_id").orderBy("user_id").limit(n)


def segment_sizes(current: DataFrame) -> DataFrame:
    """Users per current segment."""
    return current.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("users"))


def tag_views(views: DataFrame, current: DataFrame) -> DataFrame:
    """Valid views joined to their viewer's current segment (inner join).

    The assignment table grows with the users, so the join strategy is left
    to the optimizer and adaptive execution (broadcast when small at run
    time, sort-merge with skew splitting otherwise).
    """
    return views.join(current.select("user_id", "cluster_id"), "user_id")


def unknown_user_views(views: DataFrame, current: DataFrame) -> DataFrame:
    """Valid views whose user has no current segment (anti join)."""
    return views.join(current.select("user_id"), "user_id", "left_anti")


def unknown_viewers(views: DataFrame, current: DataFrame, members: DataFrame) -> DataFrame:
    """Per user without a segment: their valid views and roster membership."""
    counts = unknown_user_views(views, current).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    roster = members.select("user_id").distinct().withColumn("is_member", F.lit(True))
    return counts.join(roster, "user_id", "left").select(
        "user_id", "views", F.coalesce("is_member", F.lit(False)).alias("is_member")
    )


def assignment_intervals(writes: DataFrame) -> DataFrame:
    """Turn the timed write log into validity intervals per user.

    Writes are ordered by (written_at, write_seq); each holds from its
    ``written_at`` until the next write's, so of two writes at the same
    instant the one with the larger ``write_seq`` is the one that holds.
    A user's writes are few, so the window per user is cheap.
    """
    order = Window.partitionBy("user_id").orderBy("written_at", "write_seq")
    return writes.select(
        "user_id",
        "cluster_id",
        F.col("written_at").alias("valid_from"),
        F.lead("written_at").over(order).alias("valid_to"),
    )


def tag_views_as_of(views: DataFrame, writes: DataFrame) -> DataFrame:
    """Tag each view with the segment its user held when the view arrived.

    An as-of join written as an equi-join on ``user_id`` with a range
    condition on the validity intervals: each view meets at most one
    interval, so the output has one row per view. Views before a user's
    first write get a null segment.
    """
    iv = assignment_intervals(writes)
    cond = (
        (views["user_id"] == iv["user_id"])
        & (views["arrival"] >= iv["valid_from"])
        & (iv["valid_to"].isNull() | (views["arrival"] < iv["valid_to"]))
    )
    return views.join(iv, cond, "left").select(views["*"], iv["cluster_id"])


def segment_transitions(writes: DataFrame) -> DataFrame:
    """``from_cluster, to_cluster, users``: moves between consecutive writes.

    A user's writes are few, so ordering them per user is cheap; the moves
    are then counted with a partial aggregate.
    """
    order = Window.partitionBy("user_id").orderBy("write_seq")
    moves = writes.select(
        "user_id", F.lag("cluster_id").over(order).alias("from_cluster"), F.col("cluster_id").alias("to_cluster")
    ).where(F.col("from_cluster").isNotNull() & (F.col("from_cluster") != F.col("to_cluster")))
    return moves.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("moves"))


def assignment_fields(current: DataFrame, name: str = "clusterAssignment") -> DataFrame:
    """Current segments as fields of one hash of a key-value store, all as text."""
    return current.select(
        F.lit(name).alias("hash"), F.col("user_id").cast("string").alias("field"), F.col("cluster_id").cast("string").alias("value")
    )
