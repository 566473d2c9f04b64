"""Readers for the service's inputs: tables, text files, topics and dumps."""

from marquee.sources.tables import MESSAGE_SCHEMA, read_table
from marquee.sources.topics import read_topic_stream, read_topic_table

__all__ = [
    "MESSAGE_SCHEMA",
    "read_table",
    "read_topic_stream",
    "read_topic_table",
]
