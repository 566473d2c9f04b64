"""Writers: tables, outboxes, caller-supplied senders, stores and topics.

There is no broker, store or HTTP client inside the library: delivery goes
through a callable the caller passes in, run on the executors partition by
partition. Tables are written as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing older versions by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def deliver(df: DataFrame, sender: Callable[[Iterable[Row]], None]) -> None:
    """Hand every row to ``sender``, one call per partition, on the executors.

    A failed task is retried, so delivery is at least once; rows carry a
    stable ``request_id`` for the receiver to drop repeats.
    """
    df.foreachPartition(sender)


def publish_records(lines: DataFrame, topic: str) -> DataFrame:
    """Records for a topic: the line as value and a null key."""
    return lines.where(F.col("value").isNotNull()).select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), "value"
    )


def publish(records: DataFrame, *, brokers: str | None = None, path: str | None = None) -> None:
    """Write records to Kafka, or to a Parquet folder with the same columns."""
    if brokers:
        records.write.format("kafka").option("kafka.bootstrap.servers", brokers).save()
    elif path:
        records.write.mode("append").parquet(path)
    else:
        raise ValueError("give either brokers or a path")
