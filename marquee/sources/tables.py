"""Parquet tables of the service, one folder holding one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A broker message: the columns every topic table and topic stream carries.
MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, key string, value string, arrival timestamp"
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps column statistics, so filters and projections applied
    later are pushed into the scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
