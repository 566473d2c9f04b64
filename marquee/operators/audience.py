"""Audience per segment and item: views, running counts and presence.

Views are counted on arrival (processing) time, never on the timestamp the
message carries. "Counted views" survive per-batch deduplication, decode
cleanly and belong to a user with a segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.keys import presence_key
from marquee.functions.time import truncate_seconds
from marquee.operators.assignments import tag_views
from marquee.operators.batches import batch_distinct
from marquee.operators.ingest import decode_views
from marquee.operators.running import running_total

# A view keeps its user present for an item for one hour.
PRESENCE_LIFE_SECONDS = 3600

VIEW_COLUMNS = ["partition", "offset", "arrival", "ts_raw", "item_id", "user_id"]


def valid_views(messages: DataFrame) -> DataFrame:
    """Decoded, valid views with the columns of the view table."""
    return decode_views(messages).where("valid").select(*VIEW_COLUMNS)


def counted_views(messages: DataFrame, current: DataFrame, batch_seconds: int = 1) -> DataFrame:
    """Views that count: deduplicated per batch, valid and by a known user."""
    survivors = batch_distinct(messages, batch_seconds)
    return tag_views(valid_views(survivors), current)


def cumulative_views(counted: DataFrame) -> DataFrame:
    """Views per (segment, item) since the start; repeat views count again.

    A hash aggregate with a map-side partial count, so a blockbuster item
    is combined on every executor before the shuffle.
    """
    return counted.groupBy("cluster_id", "item_id").agg(F.count(F.lit(1)).alias("views"))


def running_views(counted: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """For each counted view, the views of its (segment, item) so far.

    Order is (arrival, partition, offset). The count is computed per time
    bucket plus the totals of earlier buckets, so a hot item is ranked in
    many tasks instead of one.
    """
    return running_total(
        counted,
        keys=["cluster_id", "item_id"],
        order=["arrival", "partition", "offset"],
        bucket=truncate_seconds(F.col("arrival"), bucket_seconds),
        out="views_so_far",
    )


def presence_state(tagged: DataFrame, life_seconds: int = PRESENCE_LIFE_SECONDS) -> DataFrame:
    """Per (segment, item, user): the last view's arrival and its expiry."""
    return (
        tagged.groupBy("cluster_id", "item_id", "user_id")
        .agg(F.max("arrival").alias("last_seen"))
        .withColumn("expires_at", F.col("last_seen") + F.make_interval(secs=F.lit(life_seconds)))
    )


def present_views(tagged: DataFrame, as_of: dt.datetime, life_seconds: int = PRESENCE_LIFE_SECONDS) -> DataFrame:
    """Views that keep their user present at ``as_of``: t <= as_of < t + life.

    Expressed as a range on ``arrival`` so it is pushed into the scan.
    """
    start = as_of - dt.timedelta(seconds=life_seconds)
    return tagged.where((F.col("arrival") > F.lit(start)) & (F.col("arrival") <= F.lit(as_of)))


def active_viewers(tagged: DataFrame, as_of: dt.datetime, life_seconds: int = PRESENCE_LIFE_SECONDS) -> DataFrame:
    """Distinct present users per (segment, item) at ``as_of``.

    Distinct (segment, item, user) triples are formed first, spread by user,
    then counted per pair with a partial count, so a popular item does not
    gather its viewers in one task. Pairs without viewers have no row.
    """
    return (
        present_views(tagged, as_of, life_seconds)
        .select("cluster_id", "item_id", "user_id")
        .distinct()
        .groupBy("cluster_id", "item_id")
        .agg(F.count(F.lit(1)).alias("viewers"))
    )


def approx_active_viewers(
    tagged: DataFrame, as_of: dt.datetime, life_seconds: int = PRESENCE_LIFE_SECONDS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of present users per (segment, item).

    Memory per pair is fixed by ``rsd``, whatever the audience size.
    """
    return (
        present_views(tagged, as_of, life_seconds)
        .groupBy("cluster_id", "item_id")
        .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).alias("viewers_est"))
    )


def approx_item_reach(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per item, over all views."""
    return views.groupBy("item_id").agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).alias("reach_est")
    )


def presence_marks(counted: DataFrame, life_seconds: int = PRESENCE_LIFE_SECONDS) -> DataFrame:
    """One key-value presence mark per counted view, ready for a store.

    A store applying the marks in ``set_at`` order ends with each key's
    latest view.
    """
    return counted.select(
        "partition",
        "offset",
        presence_key(F.col("cluster_id"), F.col("item_id"), F.col("user_id")).alias("key"),
        F.lit(1).alias("value"),
        F.lit(life_seconds).alias("ttl_seconds"),
        F.col("arrival").alias("set_at"),
    )


def segment_top_items(cumulative: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items per segment, ties to the smaller item id.

    A rank filter over a window lets Spark keep only the top rows per
    segment in each task before the shuffle. Titles are joined after the
    cut, to the few remaining rows.
    """
    rank = Window.partitionBy("cluster_id").orderBy(F.desc("views"), F.asc("item_id"))
    top = cumulative.withColumn("item_rank", F.row_number().over(rank)).where(F.col("item_rank") <= n)
    titles = movies.select(F.col("movie_id").alias("item_id"), "title")
    return top.join(titles, "item_id", "left").select(
        "cluster_id", F.col("item_rank").cast("int").alias("item_rank"), "item_id", "title", "views"
    )


def segment_genre_profile(cumulative: DataFrame, movies: DataFrame) -> DataFrame:
    """Views, share of the segment's views, and lift over the whole audience, per segment and genre.

    Views are counted per item before titles' genres are spread, so the work
    after that follows the catalogue. Items that are no movies are left out;
    a movie's views count once for each of its genres.
    """
    genres = F.array_distinct(F.filter(F.split("genres", "\\|", -1), lambda g: g != ""))
    views = cumulative.join(movies.select(F.col("movie_id").alias("item_id"), genres.alias("genres")), "item_id")
    totals = (
        views.groupBy("cluster_id")
        .agg(F.sum("views").alias("of_segment"))
        .withColumn("of_all", F.sum("of_segment").over(Window.partitionBy(F.lit(0))))
    )
    share = F.col("views") / F.col("of_segment")
    overall = F.sum("views").over(Window.partitionBy("genre")) / F.col("of_all")
    return (
        views.select("cluster_id", F.explode("genres").alias("genre"), "views")
        .groupBy("cluster_id", "genre")
        .agg(F.sum("views").cast("bigint").alias("views"))
        .join(totals, "cluster_id")
        .select("cluster_id", "genre", "views", share.alias("share"), (share / overall).alias("lift"))
    )
