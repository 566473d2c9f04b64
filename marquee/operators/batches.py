"""Micro-batch semantics on message tables.

A batch is the arrival time truncated to a multiple of the batch length since
the epoch, which is what a processing-time trigger of that length groups.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import truncate_seconds


def with_batch(messages: DataFrame, seconds: int) -> DataFrame:
    """Add ``batch_start``, the start of the message's ``seconds``-long batch."""
    return messages.withColumn("batch_start", truncate_seconds(F.col("arrival"), seconds))


def batch_distinct(messages: DataFrame, seconds: int = 1) -> DataFrame:
    """Collapse messages equal in raw key and value within one batch.

    Comparison is exact and null equals null. The survivor is the message
    with the smallest (partition, offset); equal messages in different
    batches or topics both survive. Returns the survivors with all message
    columns and ``batch_start``. Partition and offset are packed into one
    decimal, which a hash aggregate can hold, so a batch full of retries is
    combined before the shuffle without sorting text.
    """
    place = F.col("partition").cast("decimal(10,0)") * F.lit(Decimal(10**19)) + F.col("offset")
    return (
        with_batch(messages, seconds)
        .withColumn("place", place)
        .groupBy("batch_start", "topic", "key", "value")
        .agg(*(F.min_by(c, "place").alias(c) for c in ("partition", "offset", "arrival")))
        .select("batch_start", "topic", "partition", "offset", "key", "value", "arrival")
    )


def one_message_per_batch(messages: DataFrame, seconds: int = 15) -> DataFrame:
    """Keep only the message with the smallest (partition, offset) per batch.

    This is the forwarder's original behaviour, which loses the rest of each
    batch; it is kept as an opt-in report, not as the forwarding rule.
    """
    first = F.min(F.struct("partition", "offset", "value")).alias("first")
    return (
        with_batch(messages, seconds)
        .groupBy("batch_start")
        .agg(first)
        .select(
            "batch_start",
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"),
            F.col("first.value").alias("value"),
        )
    )
