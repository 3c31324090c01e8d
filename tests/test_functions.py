"""Unit tests of the small helpers: durations, interval ends, topics, UTF-8."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postline.functions.time import interval_end, pane_end, parse_seconds
from postline.sources import ENVELOPE_SCHEMA, decode_envelope, payloads, select_topics, utf8_text
from postline.operators import has_at_most, spread

UTC = dt.timezone.utc


def test_parse_seconds():
    assert parse_seconds("100 seconds") == 100
    assert parse_seconds("1 second") == 1
    assert parse_seconds("2 minutes") == 120
    assert parse_seconds(10) == 10
    with pytest.raises(ValueError):
        parse_seconds("3 fortnights")


def test_interval_ends_floor_across_the_epoch(spark):
    stamps = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC),
        dt.datetime(1970, 1, 1, 0, 0, 0, tzinfo=UTC),
        dt.datetime(1970, 1, 1, 0, 0, 9, 999999, tzinfo=UTC),
        dt.datetime(2026, 3, 2, 3, 0, 0, 500000, tzinfo=UTC),
    ]
    frame = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    rows = frame.select(
        interval_end(F.col("ts")).alias("second"), pane_end(F.col("ts"), 10).alias("pane")
    ).collect()
    base = int(dt.datetime(2026, 3, 2, 3, tzinfo=UTC).timestamp())
    assert [(r.second, r.pane) for r in rows] == [(0, 0), (1, 10), (10, 10), (base + 1, base + 10)]


def test_select_topics_matches_names_exactly(spark):
    rows = [(None, None, t, 0, i, None, 0) for i, t in enumerate(["posts", "Posts", "posts-replay", "ops"])]
    frame = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    assert [r.topic for r in select_topics(frame, ["posts", "ops"]).collect()] == ["posts", "ops"]
    with pytest.raises(ValueError):
        select_topics(frame, [])


def test_envelope_text_keeps_bytes_nulls_and_empties(spark):
    # made-up payloads: a valid one, an invalid byte, an empty value and a tombstone
    rows = [
        (bytearray(b"k\xc3\xa9y"), bytearray(b' {"a":1}\t'), "posts", 0, 1, None, 0),
        (None, bytearray(b"x\xffy"), "posts", 0, 2, None, 0),
        (bytearray(b""), bytearray(b""), "posts", 0, 3, None, 0),
        (None, None, "posts", 0, 4, None, -1),
    ]
    frame = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = [(r.key, r.value) for r in decode_envelope(frame).orderBy("offset").collect()]
    assert got == [("kéy", ' {"a":1}\t'), (None, "x�y"), ("", ""), (None, None)]
    assert payloads(frame).columns == ["topic", "partition", "offset", "timestamp", "value"]
    text = spark.createDataFrame([("already text",)], "s string").select(utf8_text("s").alias("s"))
    assert text.first().s == "already text"


def test_has_at_most_and_spread(spark):
    frame = spark.range(10)
    assert has_at_most(frame, 10) and not has_at_most(frame, 9)
    narrow = frame.coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    assert spread(narrow) is narrow


def test_time_zone_free_timestamps_are_accepted(spark):
    from postline.operators import count_words_sliding

    frame = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 3, 0, 5), "a")], "ts timestamp_ntz, word string"
    )
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = count_words_sliding(frame, ts="ts").collect()
    base = int(dt.datetime(2026, 3, 2, 3, tzinfo=UTC).timestamp())
    assert sorted(r.window_end - base for r in rows) == list(range(10, 101, 10))
