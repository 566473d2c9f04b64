"""Reading a dump of the key-value store the presence marks are written to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import parse_presence_key


def presence_key_import(kv: DataFrame) -> DataFrame:
    """Keys that are exactly ``cluster_<c>_item_<i>_user_<u>``, split up.

    Matching is case-sensitive and whole-key; other keys (hashes, sessions,
    damaged marks) are skipped. ``ttl_seconds`` is copied.
    """
    parts = parse_presence_key(F.col("key"))
    return (
        kv.select("key", parts.alias("p"), "ttl_seconds")
        .where(F.col("p").isNotNull())
        .select("key", "p.cluster_id", "p.item_id", "p.user_id", "ttl_seconds")
    )


def store_active_viewers(marks: DataFrame) -> DataFrame:
    """Live marks per (segment, item); keys are unique, so this counts users."""
    return marks.groupBy("cluster_id", "item_id").agg(F.count(F.lit(1)).alias("viewers"))


def audience_map(counts: DataFrame) -> DataFrame:
    """Nest per-pair viewer counts as segment -> {item -> viewers}.

    Reading the dump writes nothing back to the store. A segment's map has
    one entry per item it has viewers for, so its size is bounded by the
    catalogue, not by the number of views.
    """
    return counts.groupBy("cluster_id").agg(
        F.map_from_entries(F.collect_list(F.struct("item_id", "viewers"))).alias("items")
    )


def replay_marks(kv: DataFrame, marks: DataFrame, snapshot_at: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Keys live at ``as_of`` after the marks set since ``snapshot_at`` were applied to the dump taken then.

    A mark overwrites its key, also one that never expires (``ttl_seconds``
    -1, ``expires_at`` null). Only a key's latest mark matters.
    """

    def after(start: F.Column) -> F.Column:
        return start + F.make_interval(secs=F.col("ttl_seconds"))

    latest = (
        marks.where((F.col("set_at") > F.lit(snapshot_at)) & (F.col("set_at") <= F.lit(as_of)))
        .groupBy("key")
        .agg(F.max_by(F.struct("value", "ttl_seconds"), "set_at").alias("mark"), F.max("set_at").alias("set_at"))
        .select("key", F.col("mark.value").cast("string").alias("value"), "mark.ttl_seconds", "set_at")
        .select("key", "value", after(F.col("set_at")).alias("expires_at"))
    )
    stored = kv.select("key", "value", F.when(F.col("ttl_seconds") != -1, after(F.lit(snapshot_at))).alias("expires_at"))
    return (
        stored.join(latest, "key", "left_anti")
        .unionByName(latest)
        .where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of)))
    )
