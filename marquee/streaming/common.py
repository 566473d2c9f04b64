"""Shared plumbing for the streaming services."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.operators.batches import batch_distinct
from marquee.sources.tables import MESSAGE_SCHEMA

# Trigger value that processes what is available now, in several batches, then stops.
AVAILABLE_NOW = "available_now"

# Rows set aside by a stream: the message's place, its raw value and why.
QUARANTINE_SCHEMA = (
    "topic string, partition int, offset bigint, arrival timestamp, key string, raw string, reason string"
)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a processing-time interval such as ``"1 second"``, or
    :data:`AVAILABLE_NOW`; ``None`` leaves Spark's default."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch, checkpointed."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


@contextmanager
def state_store(spark: SparkSession) -> Iterator[None]:
    """Start queries with the state store that keeps timers; the session's own setting comes back after."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running service has written and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def start_files(
    stream: DataFrame, path: str, checkpoint: str, trigger: str | None, output_mode: str = "append"
) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(output_mode)
    return with_trigger(writer, trigger).start(path)


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned folder (empty when it does not exist yet); ``schema`` names the partition columns too."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:  # the folder does not exist before the first batch
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Read every ``batch_id=<n>`` folder under ``path``, or one of them (empty when there is none)."""
    if batch_id is None:
        return read_parts(spark, path, f"{schema}, batch_id bigint")
    return read_parts(spark, f"{path}/batch_id={batch_id}", schema).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, replacing the same batch from an earlier try."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class BatchLog:
    """The micro-batches that a service has completed, each with the arrival times it covers.

    A batch's outputs are written under its id, and its entry here last.
    Readers go by the entries (:func:`read_completed`), so all outputs of a
    batch appear together, and those of a batch that failed halfway not at all.
    """

    SCHEMA = "first bigint, last bigint"  # microseconds since the epoch

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        entries = read_batches(spark, f"{out}/completed", self.SCHEMA).collect()
        self.spans = {r["batch_id"]: (r["first"], r["last"]) for r in entries}

    def before(self, batch_id: int) -> int:
        """The last completed batch before this one; -1 if there is none."""
        return max((b for b in self.spans if b < batch_id), default=-1)

    def covering(self, batch_id: int, first: int, end: int) -> list[int]:
        """The completed batches before this one with messages from ``first`` until before ``end``."""
        return [b for b, (start, last) in self.spans.items() if b < batch_id and start < end and last >= first]

    def first_copies(self, df: DataFrame, batch_id: int, batch_seconds: int) -> DataFrame:
        """This micro-batch's messages, without copies that it or an earlier one read in the same arrival batch.

        Only micro-batches that cover the same time can hold copies, so no
        other is looked at; and of those, digests are read, not messages.
        """
        names, micros = ["batch_start", "copy_a", "copy_b"], batch_seconds * 1_000_000
        span = df.agg(F.min(F.unix_micros("arrival")), F.max(F.unix_micros("arrival"))).first()
        first, last = (time // micros * micros for time in span)
        fresh = batch_distinct(df, batch_seconds).withColumns({
            "copy_a": F.xxhash64("topic", "key", "value", F.col("key").isNull()),
            "copy_b": F.xxhash64("value", F.col("value").isNull(), "key", "topic"),
        })
        for earlier in self.covering(batch_id, first, last + micros):
            seen = read_batches(self.spark, f"{self.out}/copies", "batch_start timestamp, copy_a bigint, copy_b bigint", earlier)
            fresh = fresh.join(seen.select(names), names, "left_anti")
        write_batch(fresh.select(names), f"{self.out}/copies", batch_id)
        return fresh.drop("copy_a", "copy_b")

    def complete(self, df: DataFrame, batch_id: int) -> None:
        """Enter a batch whose outputs are all written."""
        span = df.agg(F.min(F.unix_micros("arrival")).alias("first"), F.max(F.unix_micros("arrival")).alias("last"))
        write_batch(span, f"{self.out}/completed", batch_id)
        self.spans[batch_id] = tuple(span.first())


def start_logged(
    messages: DataFrame, out: str, checkpoint: str, trigger: str | None, work: Callable[[DataFrame, int, BatchLog], None]
) -> StreamingQuery:
    """Run ``work(messages, batch_id, log)`` for every micro-batch that holds messages, then enter it in the log."""
    log = BatchLog(messages.sparkSession, out)

    def handle(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if not df.isEmpty():
                work(df, batch_id, log)
                log.complete(df, batch_id)
        finally:
            df.unpersist()

    return start_batches(messages, handle, checkpoint, trigger)


def read_completed(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """An output's rows of all completed batches, with their ``batch_id``."""
    last = read_batches(spark, f"{out}/completed", BatchLog.SCHEMA).agg(F.max("batch_id")).first()[0]
    return read_batches(spark, f"{out}/{name}", schema).where(F.col("batch_id") <= F.lit(-1 if last is None else last))
