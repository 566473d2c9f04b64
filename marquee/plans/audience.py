"""Audience jobs on recorded tables: segments, views, presence and requests.

Each job takes a session and the folder holding the tables. Time is arrival
time; ``as_of`` and ``life_seconds`` fix the moment and length of presence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import assignments as asg
from marquee.operators import audience as aud
from marquee.operators import batches, requests, store
from marquee.operators.ingest import decode_rating_events
from marquee.operators.sinks import deliver, write_table
from marquee.session import assignment_table, job_folder
from marquee.sources.tables import read_table
from marquee.sources.versions import publish_version

# The default moment at which presence is read.
DEFAULT_AS_OF = dt.datetime(2026, 3, 8, 20, 0, 0, tzinfo=dt.timezone.utc)
# The default moment at which the key-value dump was taken.
DEFAULT_SNAPSHOT_AT = dt.datetime(2026, 3, 8, 19, 30, 0, tzinfo=dt.timezone.utc)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return asg.current_assignments(read_table(spark, root, "segment_writes"))


def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_messages")


def assignment_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each user's current segment from the write log, the last write winning.

    The result becomes the next version of the assignment table at ``out``
    (by default the cluster's own). The returned rows are computed
    from the log, so a later write to the table does not change them.
    """
    current = _current(spark, root)
    publish_version(current, out or assignment_table(spark))
    return current


def roster_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Every member with their current segment, null when they have none."""
    return asg.roster_assignments(read_table(spark, root, "members"), _current(spark, root))


def assignment_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` current assignments with the smallest user ids."""
    return asg.assignment_preview(_current(spark, root), n)


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Users per current segment, test values included."""
    return asg.segment_sizes(_current(spark, root))


def tagged_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid views with their viewer's current segment (no deduplication)."""
    return asg.tag_views(aud.valid_views(_views(spark, root)), _current(spark, root))


def tag_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid views with their viewer's current segment. Valid views by users
    without a segment go to ``<out>/quarantine`` with reason ``unknown_user``
    (``out`` defaults to a new folder under the checkpoint root)."""
    out = out or job_folder(spark, "tag_views")
    valid = aud.valid_views(_views(spark, root))
    write_table(valid, f"{out}/views")
    valid = spark.read.parquet(f"{out}/views")
    current = _current(spark, root)
    unknown = asg.unknown_user_views(valid, current).withColumn("reason", F.lit("unknown_user"))
    write_table(unknown, f"{out}/quarantine")
    return asg.tag_views(valid, current).select(*aud.VIEW_COLUMNS, "cluster_id")


def tag_views_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each valid view with the segment its user held when it arrived, from the timed write log."""
    views = aud.valid_views(_views(spark, root)).select("partition", "offset", "arrival", "item_id", "user_id")
    return asg.tag_views_as_of(views, read_table(spark, root, "segment_writes"))


def unknown_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Users with valid views but no segment: their view count and whether they are members."""
    return asg.unknown_viewers(
        aud.valid_views(_views(spark, root)), _current(spark, root), read_table(spark, root, "members")
    )


def batch_distinct(spark: SparkSession, root: str, seconds: int = 1) -> DataFrame:
    """itemViews messages left after collapsing equal raw key and value within each batch."""
    return batches.batch_distinct(_views(spark, root), seconds).select(
        "batch_start", "partition", "offset", "key", "value"
    )


def one_message_per_batch(spark: SparkSession, root: str, seconds: int = 15) -> DataFrame:
    """The first ratings message (smallest partition and offset) of every 15-second batch."""
    return batches.one_message_per_batch(read_table(spark, root, "rating_messages"), seconds)


def counted_views(spark: SparkSession, root: str) -> DataFrame:
    """Views that count: deduplicated per one-second batch, valid, and by a user with a segment."""
    return aud.counted_views(_views(spark, root), _current(spark, root))


def cumulative_views(spark: SparkSession, root: str) -> DataFrame:
    """Counted views per (segment, item) since the start."""
    return aud.cumulative_views(counted_views(spark, root))


def running_views(spark: SparkSession, root: str) -> DataFrame:
    """Each counted view with the views of its (segment, item) up to and including it."""
    return aud.running_views(counted_views(spark, root)).select(
        "partition", "offset", "arrival", "cluster_id", "item_id", "user_id", "views_so_far"
    )


def presence_state(spark: SparkSession, root: str, life_seconds: int = aud.PRESENCE_LIFE_SECONDS) -> DataFrame:
    """Per (segment, item, user): the last view's arrival and when that presence expires."""
    return aud.presence_state(tagged_views(spark, root), life_seconds)


def active_viewers(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, life_seconds: int = aud.PRESENCE_LIFE_SECONDS
) -> DataFrame:
    """Distinct users present per (segment, item) at ``as_of``, a view lasting ``life_seconds``."""
    return aud.active_viewers(tagged_views(spark, root), as_of, life_seconds)


def approx_active_viewers(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, life_seconds: int = aud.PRESENCE_LIFE_SECONDS
) -> DataFrame:
    """HyperLogLog estimate of the present users per (segment, item) at ``as_of``."""
    return aud.approx_active_viewers(tagged_views(spark, root), as_of, life_seconds)


def approx_item_reach(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct users who ever viewed each item."""
    return aud.approx_item_reach(aud.valid_views(_views(spark, root)))


def presence_export(spark: SparkSession, root: str, out: str | None = None, writer=None) -> DataFrame:
    """Presence marks of the counted views, written as a table to ``out``;
    with ``writer`` they are also handed to it, all marks of a key in one
    partition and in ``set_at`` order."""
    marks = aud.presence_marks(counted_views(spark, root))
    out = out or job_folder(spark, "presence_marks")
    write_table(marks, out)
    written = spark.read.parquet(out)
    if writer is not None:
        deliver(written.repartition("key").sortWithinPartitions("set_at"), writer)
    return written


def segment_top_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items of each segment, with their titles."""
    return aud.segment_top_items(cumulative_views(spark, root), read_table(spark, root, "movies"), n)


def store_active_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Live presence marks of the key-value dump per (segment, item)."""
    return store.store_active_viewers(store.presence_key_import(read_table(spark, root, "kv_snapshot")))


def audience_map(spark: SparkSession, root: str) -> DataFrame:
    """The live audience of the key-value dump nested as segment to item to viewers."""
    return store.audience_map(store_active_viewers(spark, root))


def valid_rating_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded ratings messages that are valid, repeats kept."""
    return decode_rating_events(read_table(spark, root, "rating_messages")).where("valid")


def rating_requests(spark: SparkSession, root: str, out: str | None = None, sender=None) -> DataFrame:
    """One delivery request per valid rating event, written to the outbox.

    With ``sender``, the written requests are handed to it partition by
    partition on the executors (at least once; ``request_id`` is stable).
    """
    reqs = requests.rating_requests(valid_rating_events(spark, root))
    out = out or job_folder(spark, "rating_outbox")
    write_table(reqs, out)
    outbox = spark.read.parquet(out)
    if sender is not None:
        deliver(outbox, sender)
    return outbox


def rating_bulk_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One bulk request per user, written to the bulk outbox."""
    reqs = requests.rating_bulk_requests(valid_rating_events(spark, root))
    out = out or job_folder(spark, "rating_bulk_outbox")
    write_table(reqs, out)
    return spark.read.parquet(out)


def segment_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Users moving between segments from one write to the next.

    Each user's writes are ordered by ``write_seq``; a write whose segment
    differs from the user's previous write is a move from the old segment
    to the new one. Retries of the same segment are not moves.
    """
    return asg.segment_transitions(read_table(spark, root, "segment_writes"))


def assignment_export(spark: SparkSession, root: str, out: str | None = None, writer=None) -> DataFrame:
    """Every user's current segment as a field of one hash, written as a table
    to ``out`` and, with ``writer``, handed to it partition by partition."""
    out = out or job_folder(spark, "assignment_fields")
    write_table(asg.assignment_fields(_current(spark, root)), out)
    fields = spark.read.parquet(out)
    if writer is not None:
        deliver(fields, writer)
    return fields


def segment_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """The genres each segment views, with their share and their lift over the whole audience."""
    return aud.segment_genre_profile(cumulative_views(spark, root), read_table(spark, root, "movies"))


def undelivered_requests(spark: SparkSession, root: str, seconds: int = 15, sender=None) -> DataFrame:
    """The forwarder's requests (repeats within ``seconds`` dropped) that the
    delivery log doesn't acknowledge; with ``sender``, they are sent again
    under their old request ids."""
    events = decode_rating_events(batches.batch_distinct(read_table(spark, root, "rating_messages"), seconds)).where("valid")
    missing = requests.undelivered_requests(requests.rating_requests(events), read_table(spark, root, "delivery_log"))
    if sender is not None:
        deliver(missing, sender)
    return missing


def presence_store_replay(
    spark: SparkSession, root: str, snapshot_at: dt.datetime = DEFAULT_SNAPSHOT_AT, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Keys of the key-value dump live at ``as_of``, after the presence marks set since the dump."""
    marks = aud.presence_marks(counted_views(spark, root))
    return store.replay_marks(read_table(spark, root, "kv_snapshot"), marks, snapshot_at, as_of)
