"""Topic capture: messages and values as they stream in, and batch previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.tables import MESSAGE_SCHEMA
from marquee.streaming.common import read_batches, start_batches, start_files, with_trigger, write_batch


def start_topic_capture(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every message of the subscribed topics to ``out``.

    The checkpoint holds the read position, so a restart resumes where the
    last committed batch ended.
    """
    return start_files(messages, out, checkpoint, trigger)


def read_topic_capture(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


def start_value_capture(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep only message values, as text lines (null values stay rows)."""
    return start_files(messages.select("value"), out, checkpoint, trigger)


def read_value_capture(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("value string").parquet(out)


def start_preview(
    messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None, rows: int = 10
) -> StreamingQuery:
    """Print the first ``rows`` messages of each micro-batch, in arrival order,
    and keep what was printed under ``out`` so it can be inspected later.

    Only ``rows`` rows per batch reach the driver.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("arrival", "partition", "offset").limit(rows)
        first.show(rows, truncate=False)
        write_batch(first.select("partition", "offset", "arrival", "value"), out, batch_id)

    return start_batches(messages, handle, checkpoint, trigger)


def read_preview(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "partition int, offset bigint, arrival timestamp, value string")


def start_console(messages: DataFrame, checkpoint: str, trigger: str | None = None, rows: int = 10) -> StreamingQuery:
    """Spark's console sink: the first ``rows`` rows of each micro-batch."""
    writer = (
        messages.writeStream.format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()
