"""Topic messages as a stream or a table.

With ``brokers`` the Kafka source is used (the connector package must be on
the classpath); without, messages are read from Parquet files with the same
columns, which is how recorded topics are replayed. Either way the result has
:data:`~marquee.sources.tables.MESSAGE_SCHEMA`, with key and value as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import MESSAGE_SCHEMA


def topic_list(topics: str) -> list[str]:
    """Split a comma-separated topic list; names compare exactly."""
    return topics.split(",")


def _from_kafka(reader, brokers: str, topics: str, group_id: str | None, min_partitions: int | None):
    reader = reader.format("kafka").option("kafka.bootstrap.servers", brokers).option(
        "subscribe", topics
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival"),
    )


def read_topic_stream(
    spark: SparkSession,
    topics: str,
    *,
    path: str | None = None,
    brokers: str | None = None,
    group_id: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a comma-separated list of topics as a streaming DataFrame.

    Kafka starts at the latest offsets unless the checkpoint says otherwise;
    a replay folder is read file by file, ``max_files_per_trigger`` at a time.
    """
    if brokers:
        return _from_kafka(spark.readStream, brokers, topics, group_id, min_partitions)
    if path is None:
        raise ValueError("give either brokers or a replay path")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).where(F.col("topic").isin(topic_list(topics)))


def read_topic_table(df: DataFrame, topics: str) -> DataFrame:
    """Messages of the listed topics from a recorded message table."""
    return df.where(F.col("topic").isin(topic_list(topics))).select(
        *[f.split(" ")[0] for f in MESSAGE_SCHEMA.split(", ")]
    )
