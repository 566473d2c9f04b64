"""Streaming services on small replays, stopped and restarted midway."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from marquee.sources.topics import read_topic_stream
from marquee.streaming import  forward
from marquee.streaming.common import AVAILABLE_NOW

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
MESSAGE = "topic string, partition int, offset bigint, key string, value string, arrival timestamp"

# Views as (arrival second, event timestamp, user, item), grouped by arrival second.
BATCHES = [
    [(0, 1000, 1, 10), (0, 1000, 1, 10), (0, 1010, 2, 10), (0, 1020, 3, 10), (0, 1030, 99, 10)],
    [(1, 1000, 1, 10), (1, 3000, 1, 10), (1, 3100, 2, 20)],
    [(2, 4610, 3, 20), (2, 900, 2, 10)],
]


def view_files(spark, folder, batches, first_offset=0):
    offset = first_offset
    for batch in batches:
        rows = []
        for second, ts, user, item in batch:
            value = json.dumps({"timestamp": ts, "item": item, "user": user}, separators=(",", ":"))
            rows.append(("itemViews", 0, offset, None, value, T0 + dt.timedelta(seconds=second)))
            offset += 1
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)
    return offset


def segments(spark):
    return spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "user_id bigint, cluster_id int")


def run_twice(spark, start, files_first, files_second):
    base = tempfile.mkdtemp(prefix="marquee-stream-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    offset = view_files(spark, src, files_first)
    for more in (None, files_second):
        if more:
            view_files(spark, src, more, offset)
        q = start(read_topic_stream(spark, "itemViews", path=src, max_files_per_trigger=1), out, ck)
        q.awaitTermination()
    return out


def test_forwarder_sends_a_copy_in_a_later_micro_batch_once(spark):
    base = tempfile.mkdtemp(prefix="marquee-forward-")
    body = '{"timestamp":1,"user":7,"item":42,"rating":4}'
    for offset, second in enumerate((0, 3, 20)):
        row = ("ratings", 0, offset, None, body, T0 + dt.timedelta(seconds=second))
        spark.createDataFrame([row], MESSAGE).coalesce(1).write.mode("append").parquet(f"{base}/src")
        stream = read_topic_stream(spark, "ratings", path=f"{base}/src")
        forward.start_rating_forwarder(stream, f"{base}/out", f"{base}/ck", None, AVAILABLE_NOW).awaitTermination()
    assert sorted(r["offset"] for r in forward.read_outbox(spark, f"{base}/out").collect()) == [0, 2]


def test_forwarder_writes_each_batch_once_and_sends(spark):
    sent = tempfile.mkdtemp(prefix="marquee-sent-")

    def sender(rows):
        with open(os.path.join(sent, f"{os.getpid()}-{id(rows)}.txt"), "a", encoding="utf-8") as fh:
            for r in rows:
                fh.write(r["request_id"] + "\n")

    base = tempfile.mkdtemp(prefix="marquee-forward-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    ratings = [
        ("ratings", 0, 0, None, '{"timestamp":1,"user":7,"item":42,"rating":4}', T0),
        ("ratings", 0, 1, None, '{"timestamp":1,"user":7,"item":42,"rating":4}', T0 + dt.timedelta(seconds=3)),
        ("ratings", 0, 2, None, '{"timestamp":1,"user":7,"item":42,"rating":4}', T0 + dt.timedelta(seconds=20)),
        ("ratings", 0, 3, None, "nope", T0 + dt.timedelta(seconds=21)),
    ]
    spark.createDataFrame(ratings, MESSAGE).coalesce(1).write.parquet(src)
    for _ in range(2):
        stream = read_topic_stream(spark, "ratings", path=src)
        forward.start_rating_forwarder(stream, out, ck, sender, AVAILABLE_NOW).awaitTermination()
    outbox = forward.read_outbox(spark, out)
    # Offsets 0 and 1 share a 15-second batch; offset 2 is in the next one.
    assert sorted(r["offset"] for r in outbox.collect()) == [0, 2]
    assert {r["body"] for r in outbox.collect()} == {"42,4.0"}
    delivered = []
    for name in os.listdir(sent):
        with open(os.path.join(sent, name), encoding="utf-8") as fh:
            delivered += fh.read().split()
    assert sorted(delivered) == sorted(r["request_id"] for r in outbox.collect())
    assert forward.read_forward_quarantine(spark, out).count() == 1
