"""The feed for readers: replays, deletion notices, repaired posts and rising hashtags."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce
from frames import bag
from postline.plans import batch
from postline.plans.kept_feed import read_feed
from postline.plans.log_archive import archive_records, read_archive
from postline.plans.tables import feed_records
from postline.sources import ENVELOPE_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log(spark, folder, payloads):
    """A record table of made-up payloads, one a second; a pair holds its own second."""
    rows = []
    for i, payload in enumerate(payloads):
        second, payload = payload if isinstance(payload, tuple) else (i, payload)
        value = None if payload is None else bytearray(payload.encode())
        rows.append((None, value, "posts", 0, i, START + dt.timedelta(seconds=second), 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/feed_records.parquet")
    return str(folder)


def test_first_delivery_stays(spark, tmp_path):
    folder = log(spark, tmp_path, [
        (5, '{"id":1,"text":"late"}'), (2, '{"id":1,"text":"First!"}'), (2, '{"id":1,"text":"tie"}'),
        '{"id":"x","text":"no id"}', '{"id":"x","text":"no id"}', '{"text":"dead"}', None,
    ])
    found = batch.unique_posts(spark, folder)
    assert bag(found.select("offset", "id", "text").collect()) == bag([(1, 1, "first"), (3, 0, "no id"), (4, 0, "no id")])


def test_reading_twice_changes_nothing(spark, odd_dir, tmp_path):
    records = feed_records(spark, odd_dir)
    records.unionAll(records).write.parquet(f"{tmp_path}/feed_records.parquet")
    once, twice = batch.unique_posts(spark, odd_dir), batch.unique_posts(spark, str(tmp_path))
    assert bag(once.collect()) == bag(twice.collect())
    ids = batch.clean_posts(spark, odd_dir).select("id").distinct()
    assert once.select("id").distinct().exceptAll(ids).isEmpty() and ids.exceptAll(once.select("id").distinct()).isEmpty()
    assert once.where("id <> 0").groupBy("id").count().where("count > 1").isEmpty()


def test_notices_withdraw_posts(spark, tmp_path):
    folder = log(spark, tmp_path, [
        '{"id":1,"text":"gone"}', '{"delete":{"status":{"id":1}}}', '{"id":1,"text":"replayed"}',
        '{"delete":{"status":{"id":1e100000000}}}', '{"delete":{"status":{"id":1e-100000000}}}',
        '{"id":2,"text":"stays","retweeted_status":{"id":1}}', '{"delete":{"status":{"id":"2"}}}',
        '{"id":3,"text":"gone too"}', '{"delete":{"status":{"id":3.7}},"id":4,"text":"post and notice"}',
        '{"id":null,"text":"no id"}', '{"delete":{"status":{"id":0}}}', '{"delete":5}', '{"delete":{"status":[]}}',
        '{"id":1234567890123456789,"text":"exact"}', '{"delete":{"status":{"id":1.234567890123456789e18}}}',
    ])
    assert bag(batch.posts_without_deleted(spark, folder).select("id", "text").collect()) == bag(
        [(2, "stays"), (4, "post and notice"), (0, "no id")]
    )


def test_later_notices_take_posts_out_of_the_kept_feed(spark, tmp_path):
    feed = f"{tmp_path}/feed"
    payloads = ['{"id":1,"text":"gone later"}', '{"id":2,"text":"stays"}', '{"id":0,"text":"no id"}']
    batch.posts_without_deleted(spark, log(spark, tmp_path / "first", payloads), feed)
    assert bag(read_feed(spark, feed).select("id").collect()) == bag([(1,), (2,), (0,)])
    payloads += ['{"delete":{"status":{"id":1}}}', '{"id":3,"text":"new"}']
    batch.posts_without_deleted(spark, log(spark, tmp_path / "second", payloads), feed)
    assert bag(read_feed(spark, feed).select("offset", "id").collect()) == bag([(1, 2), (2, 0), (4, 3)])
    # the log has lost the notice, and the post is delivered again
    batch.posts_without_deleted(spark, log(spark, tmp_path / "third", [None] * 5 + ['{"id":1,"text":"again"}']), feed)
    assert bag(read_feed(spark, feed).select("offset", "id").collect()) == bag([(1, 2), (2, 0), (4, 3)])


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ('{"id_str":"7","text":"A b"}', (7, "a b", "missing_id")),
        ('{"id":8,"full_text":"Full"}', (8, "full", "missing_text")),
        ('{"id":8,"text":5,"full_text":"!"}', (8, "", "non_string_text")),
        ('{"id":99999999999999999999,"id_str":"9","text":"big"}', (9, "big", "id_out_of_range")),
        ('{"id":99999999999999999999,"id_str":"99999999999999999999","text":"big"}', None),
        ('{"id_str":"7\\n","text":"a"}', None),
        ('{"id_str":7,"text":"a"}', None),
        ('{"id":"x","full_text":"a"}', None),
        ('{"id_str":"7"', None),
        (None, None),
        ('{"id":1,"text":"accepted"}', None),
    ],
)
def test_spare_fields_repair_posts(spark, tmp_path, payload, expected):
    found = batch.recovered_posts(spark, log(spark, tmp_path, [payload])).select("id", "text", "reason").collect()
    assert [tuple(r) for r in found] == ([expected] if expected else [])


def test_rising_hashtags_match_a_plain_count(spark, tmp_path):
    def post(i, tags):
        return json.dumps({"id": i, "text": "t", "entities": {"hashtags": tags}})

    posts = [(i * 7 % 400, i, sorted({"Ab", "ÉÀ", f"t{i % 13}", f"t{i % 5}"})[: i % 4]) for i in range(1, 150)]
    payloads = [(s, post(i, [{"text": t} for t in [*tags, *tags]] + [3, "x", {"text": 5}, {}])) for s, i, tags in posts]
    odd = [(401, '{"id":900,"text":"t","entities":7}'), (401, '{"id":901,"text":"t","entities":{"hashtags":{"text":"no"}}}')]
    replays = [(s + 30, p) for s, p in payloads[:40]]
    found = batch.trending_hashtags(spark, log(spark, tmp_path, payloads + odd + replays))

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts: dict[int, Counter] = defaultdict(Counter)
    for s, _, tags in posts:
        t = int(START.timestamp()) + s
        for k in range(1, 11):
            counts[(t // 10 + k) * 10].update({tag.translate(lower) for tag in tags})
    expected = []
    for end, now in list(counts.items()):
        before = counts.get(end - 100, Counter())
        rises = sorted((-(n - before[t]), -n, t.encode(), t) for t, n in now.items() if n > before[t])[:10]
        expected += [(end, r, t, -n, -n + rise, -rise) for r, (rise, n, _, t) in enumerate(rises, 1)]
    assert bag(found.collect()) == bag(expected)


def test_every_record_ends_somewhere(spark, odd_dir):
    recovered = batch.recovered_posts(spark, odd_dir).count()
    assert 0 <= recovered <= batch.rejected_messages(spark, odd_dir).where(F.col("reason") != "malformed").count()


def test_archive_is_the_same_however_often_and_in_whatever_portions(spark, odd_dir, tmp_path):
    records = feed_records(spark, odd_dir)
    once = bag(archive_records(records, f"{tmp_path}/once").collect())
    portions = [records.where("offset % 3 = 0"), records.where("offset % 3 <> 1"), records, records.limit(0), records]
    for portion in portions:
        archive_records(portion, f"{tmp_path}/portions")
    assert bag(read_archive(spark, f"{tmp_path}/portions").collect()) == once
    envelope = ENVELOPE_SCHEMA.fieldNames()  # bytes, nulls and times are those of the log
    assert bag(read_archive(spark, f"{tmp_path}/once").select(envelope).collect()) == bag(records.distinct().collect())


def test_archive_keeps_topic_names_and_starts_empty(spark, tmp_path):
    # made-up records of a topic whose name reads as a number, before and at the start of 1970
    rows = [(b"", None, "007", 0, i, START.replace(year=1970, month=1, day=1) + dt.timedelta(milliseconds=i - 1), -1) for i in (0, 1)]
    path = f"{tmp_path}/archive"
    assert archive_records(spark.createDataFrame([], ENVELOPE_SCHEMA), path).isEmpty()
    found = archive_records(spark.createDataFrame(rows, ENVELOPE_SCHEMA), path)
    assert sorted((r.topic, r.hour, bytes(r.key), r.value) for r in found.collect()) == [("007", -3600, b"", None), ("007", 0, b"", None)]


def test_sessions_end_after_silence(spark, tmp_path):
    def post(i, user):
        return f'{{"id":{i},"text":"t","user":{user}}}'

    folder = log(spark, tmp_path, [
        (0, post(1, '{"id":7}')), (1800, post(2, '{"id":7.9}')), (3601, post(3, '{"id":7}')),  # the gap itself, and a second more
        (3000, post(1, '{"id":7}')),  # a replay
        (10, post(4, '{"id":8,"id":9}')), (20, post(5, '{"id":9},"user":{"id":1}')),
        post(6, '{"id":"7"}'), post(7, '{"id":0}'), post(8, '"{\\"id\\":7}"'), post(9, "null"), post(10, '{"id":1e30}'), '{"id":11,"text":"t"}',
    ])
    found = [(r.user_id, *((t - START.replace(tzinfo=t.tzinfo)).seconds for t in (r.session_start, r.session_end)), r.posts)
             for r in batch.poster_sessions(spark, folder).collect()]
    assert sorted(found) == [(1, 20, 20, 1), (7, 0, 1800, 2), (7, 3601, 3601, 1), (9, 10, 10, 1)]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_sessions_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    first = {}
    for r in feed_records(spark, folder).where("timestampType <> -1").collect():
        post_id, _, _, reason = bruteforce.decode(r.value)
        if reason is None:
            place = (r.timestamp, r.topic, r.partition, r.offset)
            key = post_id or place[1:]
            first[key] = min(first.get(key, (place,)), (place, r.value), key=lambda x: x[0]) if key in first else (place, r.value)
    times = defaultdict(list)
    for place, value in first.values():
        user = json.JSONDecoder().raw_decode(bruteforce.utf8(value).lstrip())[0].get("user")
        number = user.get("id") if isinstance(user, dict) else None
        if isinstance(number, (int, float)) and not isinstance(number, bool) and int(number) != 0 and abs(number) < 2**63:
            times[int(number)].append(place[0])
    expected = Counter()
    for user_id, seen in times.items():
        start = before = None
        n = 0
        for t in [*sorted(seen), None]:
            if before is not None and (t is None or t - before > dt.timedelta(minutes=30)):
                expected[(user_id, start, before, n)] += 1
                start, n = None, 0
            start, before, n = start or t, t, n + 1
    assert Counter(tuple(r) for r in batch.poster_sessions(spark, folder).collect()) == expected
