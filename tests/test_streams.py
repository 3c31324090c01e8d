"""Streaming jobs: restarts, late data, replayed batches and one-read outputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import bag, duckdb_rows, spark_rows
from postline.sources.readers import read_record_stream
from postline.plans import batch, result_sql
from postline.plans.tables import feed_records
from postline.sources import ENVELOPE_SCHEMA, kafka_options, read_record_stream
from postline.streaming import (
    AVAILABLE_NOW,
    drop_batch_column,
    idempotent_writer,
    landed_word_counts,
    start_clean_and_count,
    start_clean_stream,
    start_landed_windows,
    start_pane_counts,
    start_window_counts,
    windowed_word_counts,
)
from postline.plans.streams import drain, finish, latest_updates

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up runs of (seconds after BASE, payload): the third run's row is late.
RUNS = [
    [(1, "a b a"), (12, "a")],
    [(500, "z")],
    [(2, "a")],
]
# Windows newly closed by each run: {window_end: {word: n}}, ends in seconds after BASE.
EMITTED = [
    {10: {"a": 2, "b": 1}},
    {**{e: {"a": 3, "b": 1} for e in range(20, 101, 10)}, 110: {"a": 1}},
    {},
]


def _land(spark, folder, rows, run):
    records = [
        (None, bytearray(v.encode()), "posts", 0, run * 100 + i, BASE + dt.timedelta(seconds=t), 0)
        for i, (t, v) in enumerate(rows)
    ]
    spark.createDataFrame(records, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _clean_and_count(source, posts, dead, windows, ckpt):
    """Run the one-read job and its window query over all that is there."""
    finish(start_clean_and_count(source, posts, dead, ckpt, trigger=AVAILABLE_NOW))
    counts = landed_word_counts(source.sparkSession, ckpt)
    finish(start_window_counts(counts, windows, f"{ckpt}/windows", trigger=AVAILABLE_NOW))


def _by_window(rows):
    base = int(BASE.timestamp())
    out: dict[int, dict[str, int]] = {}
    for end, word, n in rows:
        out.setdefault(end - base, {})[word] = n
    return out


def test_window_job_restarts_and_drops_late_rows(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "windows", "checkpoint"))
    seen: set = set()
    for run, rows in enumerate(RUNS):
        _land(spark, landing, rows, run)
        counts = windowed_word_counts(read_record_stream(spark, landing), "100 seconds", "10 seconds")
        finish(start_window_counts(counts, out, ckpt, trigger=AVAILABLE_NOW))
        everything = {tuple(r) for r in spark.read.parquet(out).collect()}
        new = everything - seen
        seen = everything
        assert _by_window(new) == EMITTED[run], run


def test_one_read_job_restarts_like_spark_windows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    posts, dead, windows, ckpt = (str(tmp_path / p) for p in ("posts", "dead", "windows", "checkpoint"))
    seen: set = set()
    for run, rows in enumerate(RUNS):
        _land(spark, landing, rows, run)
        _clean_and_count(read_record_stream(spark, landing), posts, dead, windows, ckpt)
        everything = {tuple(r) for r in spark.read.parquet(windows).select("window_end", "word", "n").collect()}
        new = everything - seen
        seen = everything
        assert _by_window(new) == EMITTED[run], run
    # none of the made-up payloads is a JSON post: all are dead letters
    assert spark.read.parquet(dead).count() == sum(len(r) for r in RUNS)
    assert spark.read.parquet(posts).count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_one_read_job_matches_batch_results(spark, request, which, tmp_path):
    sf_small = request.getfixturevalue(which)
    posts, dead, windows, ckpt = (str(tmp_path / p) for p in ("posts", "dead", "windows", "checkpoint"))
    source = read_record_stream(spark, sf_small, file_glob="feed_records.parquet")
    _clean_and_count(source, posts, dead, windows, ckpt)

    def read(path):
        return drop_batch_column(spark.read.parquet(path))

    assert bag(spark_rows(read(posts))) == bag(spark_rows(batch.clean_posts(spark, sf_small)))
    assert bag(spark_rows(read(dead))) == bag(spark_rows(batch.rejected_messages(spark, sf_small)))
    expected = bag(duckdb_rows(sf_small, result_sql.CLOSED_SLIDING_WORD_COUNTS_SQL))
    assert bag(spark_rows(read(windows), ["window_end", "word", "n"])) == expected


def test_one_read_job_leaves_memory_to_the_word_counts(spark, sf_small, tmp_path, monkeypatch):
    """The decoded batch takes no memory while its words are counted, and its files go with the batch."""
    from postline.streaming import jobs

    kept, land_panes = [], jobs.land_panes

    def land(*args):
        kept.append((len(spark.sparkContext._jsc.sc().getRDDStorageInfo()), len(list(decoded.iterdir()))))
        land_panes(*args)

    monkeypatch.setattr(jobs, "land_panes", land)
    source = read_record_stream(spark, sf_small, file_glob="feed_records.parquet")
    posts, dead, ckpt = (str(tmp_path / p) for p in ("posts", "dead", "checkpoint"))
    decoded = tmp_path / "checkpoint" / "decoded"
    finish(start_clean_and_count(source, posts, dead, ckpt, trigger=AVAILABLE_NOW))
    assert kept == [(0, 1)]
    assert list(decoded.glob("[!.]*")) == []


def test_window_state_over_many_batches_matches_spark(spark, sf_small, tmp_path):
    """Feed the table in four time-ordered batches to both window implementations."""
    records = feed_records(spark, sf_small)
    bounds = records.select(F.percentile_approx(F.unix_micros("timestamp"), [0.25, 0.5, 0.75])).first()[0]
    edges = [None, *bounds, None]
    staged = str(tmp_path / "staged")
    spark_out, spark_ckpt = str(tmp_path / "spark"), str(tmp_path / "spark_ckpt")
    mine = {p: str(tmp_path / p) for p in ("posts", "dead", "windows", "ckpt")}
    for i in range(4):
        part = records
        if edges[i] is not None:
            part = part.where(F.unix_micros("timestamp") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("timestamp") < edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(staged)
        counts = windowed_word_counts(read_record_stream(spark, staged), "100 seconds", "10 seconds")
        finish(start_window_counts(counts, spark_out, spark_ckpt, trigger=AVAILABLE_NOW))
        _clean_and_count(read_record_stream(spark, staged), mine["posts"], mine["dead"], mine["windows"], mine["ckpt"])
    expected = bag(spark_rows(spark.read.parquet(spark_out)))
    got = bag(spark_rows(spark.read.parquet(mine["windows"]), ["window_end", "word", "n"]))
    assert got == expected
    assert sum(expected.values()) > 0


def test_clean_stream_resumes_without_loss_or_repeats(spark, sf_small, tmp_path):
    records = feed_records(spark, sf_small)
    split = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc).timestamp())))
    landing = str(tmp_path / "landing")
    posts, dead, ckpt = (str(tmp_path / p) for p in ("posts", "dead", "checkpoint"))
    records.where(F.col("timestamp") < split).write.parquet(landing)
    drain(start_clean_stream(read_record_stream(spark, landing), posts, dead, ckpt))
    first = spark.read.parquet(posts).count()
    records.where(F.col("timestamp") >= split).write.mode("append").parquet(landing)
    drain(start_clean_stream(read_record_stream(spark, landing), posts, dead, ckpt))
    got = bag(spark_rows(drop_batch_column(spark.read.parquet(posts))))
    assert 0 < first < sum(got.values())
    assert got == bag(spark_rows(batch.clean_posts(spark, sf_small)))
    assert bag(spark_rows(drop_batch_column(spark.read.parquet(dead)))) == bag(
        spark_rows(batch.rejected_messages(spark, sf_small))
    )


def test_replayed_batch_replaces_its_write(spark, tmp_path):
    # made-up posts written as batch 0, batch 1 and a replay of batch 0
    path = str(tmp_path / "sink")
    write = idempotent_writer(path)
    write(spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string"), 0)
    write(spark.createDataFrame([(3, "c")], "id long, text string"), 1)
    write(spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string"), 0)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("id", "text", "batch_id").collect())
    assert rows == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]


def test_latest_update_wins(spark):
    # made-up per-batch updates of two window counts
    updates = spark.createDataFrame(
        [(10, "a", 1, 0), (10, "a", 3, 2), (10, "a", 2, 1), (20, "b", 5, 1)],
        "window_end long, word string, n long, batch_id int",
    )
    assert sorted(tuple(r) for r in latest_updates(updates).collect()) == [(10, "a", 3), (20, "b", 5)]


def test_kafka_options():
    # made-up broker addresses
    opts = kafka_options("broker-1:9092,broker-2:9092", ["posts", "posts-replay"], max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "posts,posts-replay"
    assert opts["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    assert opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    with pytest.raises(ValueError):
        kafka_options("b:9092", [])


def test_rendered_stream_writes_every_line(spark, sf_small, tmp_path):
    from postline.streaming import start_rendered_stream

    out, ckpt = str(tmp_path / "lines"), str(tmp_path / "checkpoint")
    source = read_record_stream(spark, sf_small, file_glob="feed_records.parquet")
    finish(start_rendered_stream(source, out, ckpt, trigger=AVAILABLE_NOW))
    text = "".join(path.read_text(encoding="utf-8") for path in sorted((tmp_path / "lines").glob("part-*")))
    expected = [r.line for r in batch.rendered_records(spark, sf_small).collect()]
    assert len(text) == sum(len(line) + 1 for line in expected)
    for line in expected:
        assert line + "\n" in text


def test_clean_stream_reports_ingest_metrics(spark, sf_small, tmp_path):
    from postline.streaming import INGEST_METRICS

    posts, dead, ckpt = (str(tmp_path / p) for p in ("posts", "dead", "checkpoint"))
    source = read_record_stream(spark, sf_small, file_glob="feed_records.parquet")
    query = start_clean_stream(source, posts, dead, ckpt, trigger=AVAILABLE_NOW)
    finish(query)
    reported = [p["observedMetrics"][INGEST_METRICS] for p in query.recentProgress
                if INGEST_METRICS in p.get("observedMetrics", {})]
    total = feed_records(spark, sf_small)
    assert sum(m["records"] for m in reported) == total.count()
    assert sum(m["null_payloads"] for m in reported) == total.where(F.col("value").isNull()).count()


def test_state_partitions_are_set_per_query(spark, sf_small, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    source = read_record_stream(spark, sf_small, file_glob="feed_records.parquet")
    counts = windowed_word_counts(source, "1 second")
    query = start_window_counts(counts, str(tmp_path / "w"), str(tmp_path / "c"), trigger=AVAILABLE_NOW,
                                state_partitions=3)
    finish(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    used = {op["numShufflePartitions"] for p in query.recentProgress for op in p["stateOperators"]}
    assert used == {3}


def test_table_stream_reads_file_or_folder_layout(spark, sf_small, tmp_path):
    from postline.sources import read_table_stream
    from postline.streaming import start_record_stream

    folder_table = str(tmp_path / "table" / "feed_records.parquet")
    feed_records(spark, sf_small).repartition(3).write.parquet(folder_table)
    counts = []
    for path in (f"{sf_small}/feed_records.parquet", folder_table):
        out = str(tmp_path / f"out{len(counts)}")
        finish(start_record_stream(read_table_stream(spark, path), out, out + "_ckpt", trigger=AVAILABLE_NOW))
        counts.append(spark.read.parquet(out).count())
    assert counts == [feed_records(spark, sf_small).count()] * 2
    with pytest.raises(FileNotFoundError):
        read_table_stream(spark, str(tmp_path / "no_such_table.parquet"))


def test_live_job_validation_mode_fails_and_commits_no_posts(spark, sf_small, tmp_path):
    posts, dead, ckpt = (str(tmp_path / p) for p in ("posts", "dead", "checkpoint"))
    source = read_record_stream(spark, sf_small, file_glob="feed_records.parquet")
    query = start_clean_stream(source, posts, dead, ckpt, on_invalid="fail", trigger=AVAILABLE_NOW)
    with pytest.raises(Exception, match="without usable id or text"):
        query.awaitTermination()
    committed = [p for p in (tmp_path / "posts").rglob("*.parquet") if "_temporary" not in p.parts]
    assert committed == []


def test_record_files_are_read_once_across_batches_and_restarts(spark, sf_small, tmp_path):
    from postline.streaming import start_record_stream

    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "records", "checkpoint"))
    feed_records(spark, sf_small).repartition(3).write.parquet(landing)
    for _ in range(2):  # the second run finds no new file
        query = start_record_stream(read_record_stream(spark, landing, max_files_per_trigger=1), out, ckpt,
                                    trigger=AVAILABLE_NOW)
        finish(query)
    assert spark.read.parquet(out).count() == feed_records(spark, sf_small).count()
    data_batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert data_batches == []  # everything was read by the first run


def test_a_new_checkpoint_keeps_earlier_output(spark, tmp_path):
    """Two streams, each with its own checkpoint, write batch 0 to the same folder; a replay writes once."""
    from postline.streaming import AVAILABLE_NOW, start_clean_stream

    # made-up posts
    rows = [(None, bytearray(f'{{"id":{i},"text":"hi"}}'.encode()), "posts", 0, i, None, 0) for i in range(5)]
    source = str(tmp_path / "in")
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(source)
    posts, dead = str(tmp_path / "posts"), str(tmp_path / "dead")
    for checkpoint in ("a", "b", "b"):
        stream = read_record_stream(spark, source)
        start_clean_stream(stream, posts, dead, str(tmp_path / checkpoint), trigger=AVAILABLE_NOW).awaitTermination()
    assert spark.read.parquet(posts).count() == 10
    # hand the only batch of the second stream over again
    for commit in (tmp_path / "b" / "commits").glob("*0*"):
        commit.unlink()
    stream = read_record_stream(spark, source)
    start_clean_stream(stream, posts, dead, str(tmp_path / "b"), trigger=AVAILABLE_NOW).awaitTermination()
    assert spark.read.parquet(posts).count() == 10


@pytest.mark.parametrize("clean", [False, True])
def test_landed_counts_equal_those_of_one_query(spark, odd_dir, tmp_path, clean):
    source = read_record_stream(spark, odd_dir, file_glob="feed_records.parquet")
    finish(start_pane_counts(source, f"{tmp_path}/panes", clean=clean, trigger=AVAILABLE_NOW))
    both = landed_word_counts(spark, f"{tmp_path}/panes"), windowed_word_counts(source, "100 seconds", "10 seconds", clean=clean)
    for name, counts in zip("ab", both, strict=True):
        finish(start_window_counts(counts, f"{tmp_path}/{name}", f"{tmp_path}/ckpt_{name}", trigger=AVAILABLE_NOW))
    a, b = (bag(spark_rows(spark.read.parquet(f"{tmp_path}/{name}"))) for name in "ab")
    assert a == b and a


# Made-up run after RUNS[0]: its last word comes late, when some of its windows have closed.
PARTLY_LATE = [RUNS[0], [(55, "a c")], [(3, "a"), (130, "z")]]


@pytest.mark.parametrize("runs", [RUNS, PARTLY_LATE])
def test_landed_windows_close_like_spark_windows(spark, tmp_path, runs):
    """Each run closes the same windows as Spark's own state; only pane counts of open windows are kept."""
    landing, panes = str(tmp_path / "landing"), str(tmp_path / "panes")
    for run, rows in enumerate(runs):
        _land(spark, landing, rows, run)
        finish(start_pane_counts(read_record_stream(spark, landing), panes, trigger=AVAILABLE_NOW))
        finish(start_landed_windows(spark, panes, f"{tmp_path}/a", f"{tmp_path}/ckpt_a", trigger=AVAILABLE_NOW))
        counts = windowed_word_counts(read_record_stream(spark, landing), "100 seconds", "10 seconds")
        finish(start_window_counts(counts, f"{tmp_path}/b", f"{tmp_path}/ckpt_b", trigger=AVAILABLE_NOW))
        a, b = (bag(spark_rows(spark.read.parquet(f"{tmp_path}/{name}"), ["window_end", "word", "n"])) for name in "ab")
        assert a == b and a, run
    newest = max(t for rows in runs for t, _ in rows)
    kept = spark.read.parquet(f"{tmp_path}/ckpt_a/open_panes").where(F.col("batch_id") == len(runs) - 1)
    open_words = {(t // 10, w) for rows in runs for t, text in rows for w in text.split() if t // 10 * 10 + 100 > newest}
    assert {(int(r.timestamp.timestamp() - BASE.timestamp()) // 10, r.word) for r in kept.collect()} == open_words


def test_landed_changes_end_at_the_whole_counts(spark, tmp_path):
    """Every batch writes the counts it has changed, and no others; the last ones hold all words that were not late."""
    landing, panes = str(tmp_path / "landing"), str(tmp_path / "panes")
    for run, rows in enumerate([RUNS[0], [(55, "a c")]]):
        _land(spark, landing, rows, run)
        finish(start_pane_counts(read_record_stream(spark, landing), panes, trigger=AVAILABLE_NOW))
        finish(start_landed_windows(spark, panes, f"{tmp_path}/out", f"{tmp_path}/ckpt", changes=True, trigger=AVAILABLE_NOW))
    written = spark.read.parquet(f"{tmp_path}/out")
    second = _by_window(spark_rows(written.where("batch_id = 1"), ["window_end", "word", "n"]))
    assert second == {e: {"a": 4 if e <= 100 else 2 if e <= 110 else 1, "c": 1} for e in range(60, 151, 10)}
    last = _by_window(spark_rows(latest_updates(written)))
    assert last[10] == {"a": 2, "b": 1} and last[100] == {"a": 4, "b": 1, "c": 1}


def test_landed_preview_sorts_frequent_words_only(spark, tmp_path, monkeypatch):
    """Windows over several batches keep their ten top words, and few others reach the ranking."""
    from postline.streaming import jobs

    ranked, top_words = [], jobs.top_words

    def top(windows, n):
        ranked.append(windows.count())
        return top_words(windows, n)

    monkeypatch.setattr(jobs, "top_words", top)
    panes, landing = str(tmp_path / "panes"), str(tmp_path / "landing")
    common = " ".join(f"c{i} " * (2 + i % 3) for i in range(20))
    for run in range(2):
        # made-up payloads: twenty words that each of them repeats, and forty of its own
        rows = [(t, common + " ".join(f"r{t}-{i}" for i in range(40))) for t in range(200 * run, 200 * run + 200, 5)]
        _land(spark, landing, rows, run)
        finish(start_pane_counts(read_record_stream(spark, landing), panes, trigger=AVAILABLE_NOW))
        finish(start_landed_windows(spark, panes, f"{tmp_path}/all", f"{tmp_path}/ckpt_all", trigger=AVAILABLE_NOW))
        finish(start_landed_windows(spark, panes, f"{tmp_path}/top", f"{tmp_path}/ckpt_top", top=10, trigger=AVAILABLE_NOW))
    windows = drop_batch_column(spark.read.parquet(f"{tmp_path}/all"))
    preview = drop_batch_column(spark.read.parquet(f"{tmp_path}/top"))
    assert bag(spark_rows(preview)) == bag(spark_rows(top_words(windows, 10))) and preview.count()
    assert sum(ranked) < windows.count() / 2
