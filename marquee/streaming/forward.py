"""The rating forwarder: ratings topic to an outbox of delivery requests.

Every 15 seconds of arrival are deduplicated on raw key and value, decoded, and
each valid rating becomes one request (all of them, not one per batch). A copy
that an earlier micro-batch has already forwarded is left out. The outbox is
written once per batch id before delivery is attempted, and a committed batch
is never processed again, so a restart does not resend it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.ingest import decode_rating_events, message_quarantine
from marquee.operators.requests import rating_body_line, request_id, user_path
from marquee.operators.sinks import deliver
from marquee.streaming.common import (
    QUARANTINE_SCHEMA,
    BatchLog,
    read_batches,
    read_completed,
    start_logged,
    write_batch,
)

OUTBOX_SCHEMA = (
    "partition int, offset bigint, batch_start timestamp, request_id string, user_id bigint, path string, body string"
)


def start_rating_forwarder(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    sender: Callable[[Iterable[Row]], None] | None = None,
    trigger: str | None = "15 seconds",
    batch_seconds: int = 15,
) -> StreamingQuery:
    """Fill ``<out>/outbox`` and ``<out>/quarantine`` batch by batch and hand
    each batch's requests to ``sender`` (one call per partition, on the
    executors). Delivery is at least once; ``request_id`` is stable."""

    def work(df: DataFrame, batch_id: int, log: BatchLog) -> None:
        decoded = decode_rating_events(log.first_copies(df, batch_id, batch_seconds)).persist()
        try:
            requests = decoded.where("valid").select(
                "partition",
                "offset",
                "batch_start",
                request_id().alias("request_id"),
                "user_id",
                user_path().alias("path"),
                rating_body_line().alias("body"),
            )
            write_batch(requests, f"{out}/outbox", batch_id)
            write_batch(message_quarantine(decoded, "undecodable"), f"{out}/quarantine", batch_id)
        finally:
            decoded.unpersist()
        if sender is not None:
            deliver(read_batches(df.sparkSession, f"{out}/outbox", OUTBOX_SCHEMA, batch_id), sender)

    return start_logged(messages, out, checkpoint, trigger, work)


def read_outbox(spark: SparkSession, out: str) -> DataFrame:
    return read_completed(spark, out, "outbox", OUTBOX_SCHEMA).drop("batch_id")


def read_forward_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_completed(spark, out, "quarantine", QUARANTINE_SCHEMA).drop("batch_id")
