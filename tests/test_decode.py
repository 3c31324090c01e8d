"""Decoding, cleaning and tokenizing: documented edge cases and brute-force checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import bruteforce
from frames import bag
from postline.functions.text import clean_text, split_words
from postline.operators import decode_posts, drop_malformed, rejected, require_fields
from postline.operators.cleaning import clean_decoded
from postline.plans import batch
from postline.plans.tables import feed_records
from postline.sources import ENVELOPE_SCHEMA

# Made-up payloads covering every decoding rule: (payload, expected result).
DECODE_CASES = [
    ('{"id":1,"text":"Hi"}', (1, "Hi", None, None)),
    ('{"id":9007199254740993,"text":"a"}', (9007199254740993, "a", None, None)),
    ('{"user":{"id":7,"text":"x"},"id":1,"text":"a"}', (1, "a", None, None)),
    ('{"id":"12","text":"a"}', (0, "a", None, None)),
    ('{"id":null,"text":"a"}', (0, "a", None, None)),
    ('{"id":true,"text":"a"}', (0, "a", None, None)),
    ('{"id":[1],"text":"a"}', (0, "a", None, None)),
    ('{"id":{"v":1},"text":"a"}', (0, "a", None, None)),
    ('{"id":-1.9,"text":"a"}', (-1, "a", None, None)),
    ('{"id":1e3,"text":"a"}', (1000, "a", None, None)),
    ('{"id":1,"id":2,"text":"a"}', (2, "a", None, None)),
    ('{"id":1.234567890123456789e18,"text":"a"}', (1234567890123456789, "a", None, None)),
    ('{"id":-9.223372036854775808e18,"text":"a"}', (-(2**63), "a", None, None)),
    ('{"id":9.223372036854775808e18,"text":"a"}', (None, None, None, "id_out_of_range")),
    ('{"id":1e400,"text":"a"}', (None, None, None, "id_out_of_range")),
    ('{"id":1e100000000,"text":"a"}', (None, None, None, "id_out_of_range")),
    ('{"id":-1e-100000000,"text":"a"}', (0, "a", None, None)),
    ('{"id":0e100000000,"text":"a"}', (0, "a", None, None)),
    ('{"id":12.' + "3" * 60 + ',"text":"a"}', (12, "a", None, None)),
    ('{"id":4,"text":"a","x":' + "[" * 900 + "]" * 900 + "}", (4, "a", None, None)),
    ('{"id":5,"text":"a","x":' + "7" * 1001 + "}", (5, "a", None, None)),
    ('{"id":1,"text":"a"} junk', (1, "a", None, None)),
    ('{"id":1,"text":"a"}{"id":2}', (1, "a", None, None)),
    ('  {"id":1,"text":"a"}', (1, "a", None, None)),
    ('{"id":1,"text":"a","_corrupt_record":"x"}', (1, "a", None, None)),
    ('{"id":-9223372036854775808,"text":"a"}', (-9223372036854775808, "a", None, None)),
    ('{"id":1,"text":"caf\\u00e9 \\/ x","lang":"en"}', (1, "café / x", "en", None)),
    ('{"id":1,"text":"a","lang":5}', (1, "a", None, None)),
    ('{"id":1,"text":"a","lang":"EN"}', (1, "a", "EN", None)),
    ('{"id":1,"text":"a","retweeted_status":{"lang":"en"}}', (1, "a", None, None)),
    ('{"id":1e30,"text":"a"}', (None, None, None, "id_out_of_range")),
    ('{"id":9223372036854775808,"text":"a"}', (None, None, None, "id_out_of_range")),
    ('{"text":"a"}', (None, None, None, "missing_id")),
    ('{"ID":1,"Text":"a"}', (None, None, None, "missing_id")),
    ('{"delete":{"status":{"id":1}}}', (None, None, None, "missing_id")),
    ('{"id":1}', (None, None, None, "missing_text")),
    ('{"id":1,"full_text":"a"}', (None, None, None, "missing_text")),
    ('{"id":1,"text":null}', (None, None, None, "non_string_text")),
    ('{"id":1,"text":5}', (None, None, None, "non_string_text")),
    ('{"id":1,"text":"a","text":5}', (None, None, None, "non_string_text")),
    ("{'id':1,'text':'a'}", (None, None, None, "malformed")),
    ('{"id":NaN,"text":"a"}', (None, None, None, "malformed")),
    ('{"id":01,"text":"a"}', (None, None, None, "malformed")),
    ('{"id":1,"text":"a",}', (None, None, None, "malformed")),
    ('{"id":1,"text":"a"', (None, None, None, "malformed")),
    ('[{"id":1,"text":"a"}]', (None, None, None, "malformed")),
    ("null", (None, None, None, "malformed")),
    ("true", (None, None, None, "malformed")),
    ("42", (None, None, None, "malformed")),
    ('"a string"', (None, None, None, "malformed")),
    ("PING", (None, None, None, "malformed")),
    ("", (None, None, None, "malformed")),
    ("   ", (None, None, None, "malformed")),
    (None, (None, None, None, "null_payload")),
]

CLEAN_CASES = [
    ("Hello, World! 123", "hello world"),
    ("\t Hi \n", "hi"),
    ("a - b", "a  b"),
    ("Café İstanbul 😀", "caf stanbul"),
    ("@Bob #Spark http://t.co/x1", "bob spark httptcox"),
    ("123 !!!", ""),
    ("a\xa0b", "ab"),
    ("a​b", "ab"),
    ("\x0bA\x0bB\x0b", "a\x0bb"),
    ("Don't\nSTOP", "dont\nstop"),
    ("x\r\ny\f", "x\r\ny"),
    ("a�b", "ab"),
]

SPLIT_CASES = [
    ("A a", ["A", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a \n", ["a", "\n"]),
    ("a \n ", ["a", "\n"]),
]


def _records(spark, payloads):
    rows = [
        (None, None if p is None else bytearray(p.encode("utf-8")), "posts", 0, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_decode_cases(spark):
    frame = _records(spark, [p for p, _ in DECODE_CASES])
    got = {
        r.offset: (r.id, r.text, r.lang, r.reason)
        for r in decode_posts(frame).select("offset", "id", "text", "lang", "reason").collect()
    }
    for i, (payload, expected) in enumerate(DECODE_CASES):
        assert got[i] == expected, payload
        assert bruteforce.decode(None if payload is None else payload.encode()) == expected, payload


def test_invalid_utf8_becomes_replacement_character(spark):
    # made-up payload with a deliberately invalid byte
    rows = [(None, bytearray(b'{"id":3,"text":"a\xffb"}'), "posts", 0, 0, None, 0)]
    frame = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    row = decode_posts(frame).collect()[0]
    assert row.text == "a�b" and row.value == '{"id":3,"text":"a�b"}'


def test_accepted_plus_rejected_is_everything(spark):
    frame = _records(spark, [p for p, _ in DECODE_CASES])
    decoded = decode_posts(frame)
    assert require_fields(decoded).count() + rejected(decoded).count() == frame.count()
    kept = drop_malformed(decoded).select("reason").distinct().collect()
    assert {r.reason for r in kept} <= {None, "missing_id", "missing_text", "non_string_text", "id_out_of_range"}


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_single_parse_no_shuffle_in_clean_flow(spark, sf_small):
    plan = _plan(clean_decoded(decode_posts(feed_records(spark, sf_small))))
    # one parse of every payload; only ids that a double cannot hold are read again
    assert plan.count("from_json(StructField(id,VariantType") == 1, plan
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_job_reads_only_its_columns(spark, sf_small):
    plan = _plan(batch.clean_posts(spark, sf_small))
    assert plan.count("from_json(StructField(id,VariantType") == 1, plan
    assert "Exchange" not in plan
    # the scan reads only the columns the job needs
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan, plan


def test_clean_cases(spark):
    frame = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEAN_CASES)], "i int, s string")
    got = dict(frame.select("i", clean_text(F.col("s")).alias("c")).collect())
    for i, (raw, expected) in enumerate(CLEAN_CASES):
        assert got[i] == expected, repr(raw)
        assert bruteforce.clean(raw) == expected
        assert bruteforce.clean(expected) == expected


def test_split_cases(spark):
    frame = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLIT_CASES)], "i int, s string")
    got = dict(frame.select("i", split_words(F.col("s")).alias("w")).collect())
    for i, (raw, expected) in enumerate(SPLIT_CASES):
        assert got[i] == expected, repr(raw)
        assert bruteforce.split_words(raw) == expected


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_decode_matches_bruteforce(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = feed_records(spark, folder).select("topic", "partition", "offset", "value").collect()
    expected = bag((r.topic, r.partition, r.offset) + bruteforce.decode(r.value) for r in raw)
    got = bag(tuple(r) for r in batch.decode_posts(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_clean_posts_match_bruteforce(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = feed_records(spark, folder).select("topic", "partition", "offset", "value").collect()
    expected = []
    for r in raw:
        pid, text, _, reason = bruteforce.decode(r.value)
        if reason is None:
            expected.append((r.topic, r.partition, r.offset, pid, bruteforce.clean(text)))
    got = [tuple(r) for r in batch.clean_posts(spark, folder).collect()]
    assert bag(got) == bag(expected)
    for row in got:
        text = row[4]
        assert text == text.strip(" \t\n\x0b\f\r")
        assert all(c.isascii() and (c.islower() or c in " \t\n\x0b\f\r") for c in text)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_routing_jobs_match_bruteforce(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = feed_records(spark, folder).select("topic", "partition", "offset", "value").collect()
    dec = [((r.topic, r.partition, r.offset), bruteforce.decode(r.value), r.value) for r in raw]
    expect = {
        "required_fields": [k + (d[0], d[1]) for k, d, _ in dec if d[3] is None],
        "english_posts": [k + (d[0], d[1]) for k, d, _ in dec if d[3] is None and d[2] == "en"],
        "english_clean_posts": [
            k + (d[0], bruteforce.clean(d[1])) for k, d, _ in dec if d[3] is None and d[2] == "en"
        ],
        "drop_malformed": [k + d for k, d, _ in dec if d[3] not in ("malformed", "null_payload")],
        "rejected_messages": [k + (bruteforce.utf8(v), d[3]) for k, d, v in dec if d[3] is not None],
        "rendered_records": [
            (f"({d[0]},{bruteforce.clean(d[1])})",) for k, d, _ in dec if d[3] is None
        ],
    }
    for name, rows in expect.items():
        got = [tuple(r) for r in getattr(batch, name)(spark, folder).collect()]
        assert bag(got) == bag(rows), name
    counts = {}
    for k, d, _ in dec:
        if d[3] is not None:
            counts[(k[0], d[3])] = counts.get((k[0], d[3]), 0) + 1
    got = {(r.topic, r.reason): r.n for r in batch.reject_reason_counts(spark, folder).collect()}
    assert got == counts


def test_strict_mode_fails_and_writes_nothing(spark, sf_small, tmp_path):
    with pytest.raises(Exception, match="without usable id or text"):
        batch.required_fields_strict(spark, sf_small).limit(1).collect()
    strict = require_fields(decode_posts(feed_records(spark, sf_small)), on_invalid="fail").select("id", "text")
    out = tmp_path / "strict"
    with pytest.raises(Exception):
        strict.write.parquet(str(out))
    committed = list(out.glob("*.parquet")) if out.exists() else []
    assert committed == []


def test_strict_mode_passes_clean_input(spark):
    # made-up payloads: one post, bad JSON, a tombstone and an oversized id
    frame = _records(spark, ['{"id":1,"text":"a"}', "not json", None, '{"id":1e30,"text":"b"}'])
    rows = require_fields(decode_posts(frame), on_invalid="fail").select("id", "text").collect()
    assert [tuple(r) for r in rows] == [(1, "a")]


def test_unknown_mode_is_rejected(spark):
    frame = _records(spark, ["{}"])
    with pytest.raises(ValueError):
        require_fields(decode_posts(frame), on_invalid="explode")


