"""Delivery requests for the rating service, built from rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import decimal_text


def request_id() -> F.Column:
    """A request id derived from the message's place in its topic.

    The same message always yields the same id, so a retried task or a
    replayed batch resends a request the receiver can recognise.
    """
    return F.format_string("%s-%d-%d", F.col("topic"), F.col("partition"), F.col("offset"))


def user_path() -> F.Column:
    """``/<user_id>/ratings``, the per-user endpoint."""
    return F.format_string("/%d/ratings", F.col("user_id"))


def rating_body_line() -> F.Column:
    """``<item_id>,<rating>`` with the rating as its shortest decimal."""
    return F.concat_ws(",", F.col("item_id").cast("string"), decimal_text(F.col("rating")))


def rating_requests(ratings: DataFrame) -> DataFrame:
    """One request per valid rating event, repeats included.

    A message's place in its topic is unique, and so is its request's id.
    """
    return ratings.select(
        "partition",
        "offset",
        request_id().alias("request_id"),
        "user_id",
        user_path().alias("path"),
        rating_body_line().alias("body"),
    )


def rating_bulk_requests(ratings: DataFrame) -> DataFrame:
    """One request per user whose body lists all their ratings, one per line.

    Lines are in (arrival, partition, offset) order, joined by newlines.
    A bulk body is one row by design, so its size follows the user's
    ratings; it is not capped.
    """
    entry = F.struct("arrival", "partition", "offset", rating_body_line().alias("line"))
    return (
        ratings.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("lines"))
        .select(
            "user_id",
            user_path().alias("path"),
            F.array_join(F.transform("lines", lambda e: e["line"]), "\n").alias("body"),
            F.size("lines").cast("bigint").alias("n_ratings"),
        )
    )


def undelivered_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests that no attempt in the delivery log got a 2xx answer for, with their number of attempts."""
    tries = log.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("attempts"), F.coalesce(F.max(F.col("status").between(200, 299)), F.lit(False)).alias("answered")
    )
    return (
        requests.join(tries, ["partition", "offset"], "left")
        .where("answered IS NOT TRUE")
        .select("partition", "offset", "request_id", "user_id", "path", "body", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )
