"""Decoding and tokenising edge cases on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import ingest, store
from marquee.operators.audience import presence_marks
from marquee.operators.batches import batch_distinct, one_message_per_batch
from marquee.operators.requests import rating_bulk_requests, rating_requests

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
MESSAGE = "topic string, partition int, offset bigint, key string, value string, arrival timestamp"


def messages(spark, values, topic="itemViews", seconds=None):
    rows = [
        (topic, 0, i, None, v, T0 + dt.timedelta(seconds=(seconds[i] if seconds else i)))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE)


def test_view_decoding(spark):
    values = [
        '{"timestamp":1772409600,"item":10,"user":1}',
        ' {"user":2,"item":11,"timestamp":1772409600.7} ',
        '{"timestamp":1.7E9,"item":12.9,"user":-3.9,"device":"tv"}',
        '{"timestamp":"1772409600","item":1,"user":1}',
        '{"timestamp":1,"item":1,"user":null}',
        '{"timestamp":1,"item":1}',
        '{"timestamp":1,"item":1,"user":3e19}',
        "{'timestamp':1,'item':1,'user':1}",
        '[{"timestamp":1,"item":1,"user":1}]',
        'nope', 'null', '', None,
        '{"timestamp":1,"item":1,"user":1} x',
        '{"timestamp":1,"item":1,"user":true}',
        '{"timestamp":1,"item":1,"user":9223372036854775807}',
    ]
    rows = {r["offset"]: r for r in ingest.decode_views(messages(spark, values)).collect()}
    assert (rows[0]["ts_raw"], rows[0]["item_id"], rows[0]["user_id"], rows[0]["valid"]) == (1772409600, 10, 1, True)
    assert (rows[1]["ts_raw"], rows[1]["user_id"]) == (1772409600, 2)
    assert (rows[2]["ts_raw"], rows[2]["item_id"], rows[2]["user_id"]) == (1700000000, 12, -3)
    assert rows[15]["user_id"] == 9223372036854775807
    for i in range(3, 15):
        assert rows[i]["valid"] is False, values[i]
        assert rows[i]["user_id"] is None


def test_rating_decoding(spark):
    values = [
        '{"timestamp":"abc","user":1.9,"item":-2.9,"rating":4.5}',
        '{"timestamp":1500000000,"user":1,"item":2,"rating":4}',
        '{"timestamp":1772409600.250,"user":1,"item":2,"rating":7.25}',
        '{"timestamp":true,"user":1,"item":2,"rating":-2.5}',
        '{"timestamp":{"s":1},"user":1,"item":2,"rating":3}',
        '{"timestamp":1,"user":"1","item":2,"rating":4}',
        '{"timestamp":1,"user":null,"item":2,"rating":4}',
        '{"timestamp":1,"user":3e10,"item":2,"rating":4}',
        '{"timestamp":null,"user":1,"item":2,"rating":4}',
        '{"timestamp":1,"user":1,"item":2}',
        '{"timestamp":1,"user":1,"item":2,"rating":"3.0"}',
        '{"timestamp":1,"item":2}',
    ]
    rows = {r["offset"]: r for r in ingest.decode_rating_events(messages(spark, values, "ratings")).collect()}
    assert (rows[0]["ts_raw"], rows[0]["user_id"], rows[0]["item_id"], rows[0]["rating"]) == ("abc", 1, -2, 4.5)
    assert rows[1]["ts_raw"] == "1500000000"
    assert rows[2]["ts_raw"] == "1772409600.250"
    assert rows[3]["ts_raw"] == "true"
    assert rows[4]["ts_raw"] == '{"s":1}'
    # 3e10 fits in 64 bits, so that message is valid.
    assert rows[7]["valid"] and rows[7]["user_id"] == 30000000000
    for i in (5, 6, 8, 9, 10, 11):
        assert rows[i]["valid"] is False, values[i]


def test_rating_requests_render_ratings_shortest(spark):
    values = [
        '{"timestamp":1,"user":7,"item":42,"rating":4}',
        '{"timestamp":2,"user":7,"item":43,"rating":9.0}',
        '{"timestamp":3,"user":8,"item":42,"rating":2.5}',
        '{"timestamp":4,"user":8,"item":44,"rating":7.25}',
    ]
    valid = ingest.decode_rating_events(messages(spark, values, "ratings")).where("valid")
    bodies = {r["offset"]: (r["path"], r["body"]) for r in rating_requests(valid).collect()}
    assert bodies[0] == ("/7/ratings", "42,4.0")
    assert bodies[3] == ("/8/ratings", "44,7.25")
    bulk = {r["user_id"]: (r["body"], r["n_ratings"]) for r in rating_bulk_requests(valid).collect()}
    assert bulk[7] == ("42,4.0\n43,9.0", 2)
    assert bulk[8] == ("42,2.5\n44,7.25", 2)


def test_rating_lines(spark):
    lines = [
        "userId,movieId,rating,timestamp\r", "7,42,3.5,1700000000", "7,43,4", "7,44,2.0,1700000000,extra",
        "7,45", "x,1,3.0", "", "\ufeffuserId,movieId,rating,timestamp", "12.0,1,3.0", " 7, 46, 4.0",
        "7,47,NaN", "7,48,", "99999999999999999999,1,1.0", '"7","49","4.0"', "-7,50,-1.0\r",
    ]
    df = spark.createDataFrame([(i, "f.csv", i + 1, v) for i, v in enumerate(lines)],
                               "line_id bigint, file string, line_no int, value string")
    kept = ingest.header_filter(df)
    assert kept.where("line_id = 0").count() == 0
    assert kept.where("line_id = 7").count() == 1
    rows = {r["line_id"]: r for r in ingest.parse_rating_lines(kept).collect()}
    assert (rows[1]["user_id"], rows[1]["movie_id"], rows[1]["rating"]) == (7, 42, 3.5)
    assert rows[2]["rating"] == 4.0 and rows[3]["valid"]
    assert (rows[14]["user_id"], rows[14]["rating"]) == (-7, -1.0)
    for i in (4, 5, 6, 7, 8, 9, 10, 11, 12, 13):
        assert rows[i]["valid"] is False, lines[i]


def test_vector_lines(spark):
    ok = " ".join(["1.5"] * 16)
    lines = [ok, ok + "  ", " " + ok, ok.replace(" ", "  ", 1), ok.replace(" ", "\t", 1), "", "nan " + " ".join(["1"] * 15),
             " ".join(["1"] * 15), " ".join(["1"] * 17), ok.replace("1.5", "1,5", 1), " ".join(["-1e-3"] * 16)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    rows = {r["line_id"]: r for r in ingest.parse_vector_lines(df).collect()}
    assert rows[0]["valid"] and rows[1]["valid"] and rows[10]["valid"]
    assert rows[10]["features"][0] == -0.001
    for i in range(2, 10):
        assert rows[i]["valid"] is False and rows[i]["features"] is None


def test_batch_distinct_scope(spark):
    # Batch 0 holds a message twice; batch 1 repeats it once more.
    values = ['{"timestamp":1,"item":10,"user":1}', '{"timestamp":1,"item":10,"user":1}',
              '{"timestamp":1,"item":10,"user":1}']
    df = messages(spark, values, seconds=[0, 0, 1])
    got = sorted((r["batch_start"], r["offset"]) for r in batch_distinct(df, 1).collect())
    assert [o for _, o in got] == [0, 2]
    assert batch_distinct(df, 15).count() == 1
    assert one_message_per_batch(df, 15).collect()[0]["offset"] == 0


def test_presence_keys_round_trip(spark):
    counted = spark.createDataFrame([(0, 1, 3, 10, -5, T0)],
                                    "partition int, offset bigint, cluster_id int, item_id bigint, user_id bigint, arrival timestamp")
    mark = presence_marks(counted).collect()[0]
    assert (mark["key"], mark["value"], mark["ttl_seconds"]) == ("cluster_3_item_10_user_-5", 1, 3600)
    keys = ["cluster_0_item_10_user_1", "Cluster_0_item_10_user_1", "cluster_1__item_2_user_3", "cluster0",
            "cluster_", "clusterAssignment", "cluster_1_item_x_user_3", "cluster_1_item_2_user_3_extra",
            "cluster_99999999999_item_1_user_1", "cluster_2_item_5_user_7"]
    kv = spark.createDataFrame([(k, "1", 60) for k in keys], "key string, value string, ttl_seconds int")
    marks = store.presence_key_import(kv)
    assert sorted(r["key"] for r in marks.collect()) == ["cluster_0_item_10_user_1", "cluster_2_item_5_user_7"]
    nested = {r["cluster_id"]: r["items"] for r in store.audience_map(store.store_active_viewers(marks)).collect()}
    assert nested == {0: {10: 1}, 2: {5: 1}}


@pytest.mark.parametrize("x,text", [(4.0, "4.0"), (2.5, "2.5"), (7.25, "7.25"), (-2.5, "-2.5"), (0.0, "0.0"),
                                    (1e7, "10000000.0"), (0.0005, "0.0005"), (1e30, "1" + "0" * 30 + ".0"),
                                    (1e-13, "0.0000000000001"), (0.0001234567890123, "0.0001234567890123"),
                                    (-12345678.25, "-12345678.25")])
def test_decimal_text(spark, x, text):
    from pyspark.sql import functions as F

    from marquee.functions.numbers import decimal_text

    assert spark.createDataFrame([(x,)], "x double").select(decimal_text(F.col("x"))).first()[0] == text


@pytest.mark.parametrize("tail", [' {"x":1}', "}", ",{}", ' "end"', "]"])
def test_text_after_the_object_is_rejected(spark, tail):
    view = '{"timestamp":1,"item":10,"user":1, "x":0}'
    rating = '{"timestamp":1,"item":10,"user":1,"rating":4.0}'
    assert [r["valid"] for r in ingest.decode_views(messages(spark, [view, view + tail])).collect()] == [True, False]
    decoded = ingest.decode_rating_events(messages(spark, [rating, rating + tail])).collect()
    assert [r["valid"] for r in decoded] == [True, False]


def test_long_fractions_are_cut_not_rounded(spark):
    value = '{"timestamp":1, "item":2.99999999999999999999, "user":-2.99999999999999999999}'
    row = ingest.decode_views(messages(spark, [value])).first()
    assert (row["item_id"], row["user_id"]) == (2, -2)


@pytest.mark.parametrize("timestamp, text", [
    ('{"sec": 12, "a":1.50}', '{"sec": 12, "a":1.50}'),
    ("[1, 2]", "[1, 2]"),
    ("12.50", "12.50"),
    ("1e3", "1e3"),
    ('"a, \\"b\\""', 'a, "b"'),
])
def test_timestamps_stay_as_written(spark, timestamp, text):
    """Also behind made-up fields that hold a timestamp, brackets or quotes of their own."""
    first = '{"x" : {"timestamp":7, "s":"}\\"]"}, "timestamp2":[[1],{}] ,"timestamp" : '
    value = first + timestamp + ',"user":1,"item":2,"rating":4, "context":"' + "long " * 5000 + '"}'
    row = ingest.decode_rating_events(spark.createDataFrame([(value,)], "value string")).first()
    assert row["valid"] and row["ts_raw"] == text


def test_vector_numbers_with_a_point_at_either_end(spark):
    lines = spark.createDataFrame([("5. .5 -1.5e3",), ("+.5E1 5.e1 7",), (". 1 2",), ("e1 1 2",), ("1.2.3 1 2",)], "value string")
    got = [r["features"] for r in ingest.parse_vector_lines(lines.coalesce(1), dims=3).collect()]
    assert got == [[5.0, 0.5, -1500.0], [5.0, 50.0, 7.0], None, None, None]
