"""Columns of a table keep their place and content, whatever they are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.llm import lines, repeated_strings, sharding


@pytest.mark.parametrize("operator, names, added", [
    (sharding.assign_shards, ["text_key", "lane", "lane_start"], ["size", "text_crc32", "shard", "slot"]),
    (repeated_strings.remove_repeated_strings, ["text_key", "starts", "ends"], ["n_bytes", "n_removed", "n_spans", "kept"]),
    (lambda docs: lines.without_lines(docs, lines.repeated_lines(docs)), ["removed", "parts"], ["n_removed"]),
])
def test_clashing_names(spark, operator, names, added):
    """Made-up columns with the names that the operators use inside."""
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "one"), (3, None)], "doc_id long, text string")
    docs = docs.select("doc_id", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names), "text")
    found = operator(docs)
    assert sorted(found.columns) == sorted([*docs.columns, *added])
    for row in found.collect():
        assert [row[n] for n in names] == [f"{n}{row.doc_id}" for n in names]
