"""Continuous decoding of the itemViews and ratings topics.

Each micro-batch is decoded once; valid rows go to the typed table and the
rest to the quarantine with their raw value, both under the batch's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.audience import VIEW_COLUMNS
from marquee.operators.ingest import decode_rating_events, decode_views, message_quarantine
from marquee.streaming.common import QUARANTINE_SCHEMA, read_batches, start_batches, write_batch

RATING_COLUMNS = ["partition", "offset", "arrival", "ts_raw", "user_id", "item_id", "rating"]


def _split(decoded: DataFrame, columns: list[str], out: str, batch_id: int) -> None:
    decoded = decoded.persist()
    try:
        write_batch(decoded.where("valid").select(*columns), f"{out}/table", batch_id)
        write_batch(message_quarantine(decoded), f"{out}/quarantine", batch_id)
    finally:
        decoded.unpersist()


def start_view_ingest(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Decode itemViews messages into ``<out>/table`` and ``<out>/quarantine``."""
    return start_batches(messages, lambda df, i: _split(decode_views(df), VIEW_COLUMNS, out, i), checkpoint, trigger)


def start_rating_ingest(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Decode ratings messages into ``<out>/table`` and ``<out>/quarantine``."""
    return start_batches(
        messages, lambda df, i: _split(decode_rating_events(df), RATING_COLUMNS, out, i), checkpoint, trigger
    )


def read_views(spark: SparkSession, out: str) -> DataFrame:
    schema = "partition int, offset bigint, arrival timestamp, ts_raw bigint, item_id bigint, user_id bigint"
    return read_batches(spark, f"{out}/table", schema).drop("batch_id")


def read_rating_events(spark: SparkSession, out: str) -> DataFrame:
    schema = (
        "partition int, offset bigint, arrival timestamp, ts_raw string, user_id bigint, item_id bigint, rating double"
    )
    return read_batches(spark, f"{out}/table", schema).drop("batch_id")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
