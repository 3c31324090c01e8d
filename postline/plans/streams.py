"""Streaming jobs run over a folder of tables, to completion.

Each function treats the folder's ``feed_records`` Parquet file(s) as a
landing folder of record files, starts the streaming job on it with fresh
output and checkpoint folders under the session's shared work root, runs it
until everything available is processed, and returns what the job wrote.

Live jobs run on their one-second trigger and are stopped once the input is
drained; windowed jobs use an available-now trigger, which also runs the
final no-data batch that closes windows behind the watermark.  Where words are
counted before they reach their windows, the window query runs alongside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postline.operators.layout import session_parallelism
from postline.plans.tables import FEED_RECORDS, table_path
from postline.plans.workspace import fresh_dir
from postline.sources.readers import read_table_stream
from postline.streaming import (
    ARRIVAL_TIME,
    AVAILABLE_NOW,
    LIVE_TRIGGER,
    drop_batch_column,
    idempotent_writer,
    start_batch_sink,
    start_clean_and_count,
    start_clean_stream,
    start_dead_letter_stream,
    start_landed_windows,
    start_pane_counts,
    start_record_stream,
    start_window_counts,
    windowed_message_counts,
)

WINDOW_LENGTH = "100 seconds"
WINDOW_SLIDE = "10 seconds"

#: How often a window query that runs alongside looks for new counts.
FOLLOW_TRIGGER = "100 milliseconds"

#: Files that one micro-batch of a cleaning job reads at most.  Windowed jobs
#: read all that is there: a record must not turn late by where it was filed.
FILES_PER_BATCH = 64


def record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The folder's record table as a stream with the explicit envelope schema."""
    return read_table_stream(spark, table_path(folder, FEED_RECORDS), max_files_per_trigger=files_per_batch)


def state_partitions(spark: SparkSession) -> int:
    """State tasks for windowed jobs: one per core of the cluster.

    Streaming aggregations are not coalesced adaptively, so a session default
    sized for large batch shuffles would leave most state tasks nearly empty.
    """
    return session_parallelism(spark)


def drain(query: StreamingQuery) -> None:
    """Wait until the query has processed all available input, then stop it.

    Re-raises the query's failure, if any.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to end; re-raises its failure."""
    query.awaitTermination()


def _read(spark: SparkSession, path: str) -> DataFrame:
    return drop_batch_column(spark.read.parquet(path))


# -- record streams ----------------------------------------------------------------


def record_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed record files ingested as a stream; key and value as text."""
    run = fresh_dir(spark, "record_files_stream")
    finish(start_record_stream(record_stream(spark, folder), f"{run}/records", f"{run}/checkpoint",
                               trigger=AVAILABLE_NOW))
    return _read(spark, f"{run}/records")


def read_topic_stream(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    """Records of the subscribed topics (default ``posts``) as text."""
    run = fresh_dir(spark, "read_topic_stream")
    query = start_record_stream(record_stream(spark, folder), f"{run}/records", f"{run}/checkpoint",
                                topics=list(topics or ["posts"]), trigger=AVAILABLE_NOW)
    finish(query)
    return _read(spark, f"{run}/records")


# -- the live cleaning job ------------------------------------------------------------


def _clean_stream(spark: SparkSession, folder: str, name: str, lang: str | None) -> DataFrame:
    run = fresh_dir(spark, name)
    query = start_clean_stream(record_stream(spark, folder, FILES_PER_BATCH), f"{run}/posts", f"{run}/dead_letters",
                               f"{run}/checkpoint", lang=lang, trigger=LIVE_TRIGGER)
    drain(query)
    return _read(spark, f"{run}/posts")


def clean_post_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live job: clean posts written per batch, rejected records set aside."""
    return _clean_stream(spark, folder, "clean_post_stream", None)


def english_post_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live job with its language guard on (``lang`` exactly ``en``)."""
    return _clean_stream(spark, folder, "english_post_stream", "en")


def dead_letter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records with payload and reason, written as they arrive."""
    run = fresh_dir(spark, "dead_letter_stream")
    drain(start_dead_letter_stream(record_stream(spark, folder, FILES_PER_BATCH), f"{run}/dead_letters",
                                   f"{run}/checkpoint", trigger=LIVE_TRIGGER))
    return _read(spark, f"{run}/dead_letters")


def batch_sink_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean posts handed per micro-batch to a writer that is idempotent by batch id."""
    run = fresh_dir(spark, "batch_sink_records")
    writer = idempotent_writer(f"{run}/posts")
    drain(start_batch_sink(record_stream(spark, folder, FILES_PER_BATCH), writer, f"{run}/checkpoint",
                           trigger=LIVE_TRIGGER))
    return _read(spark, f"{run}/posts")


def run_with_windows(windows: StreamingQuery, start: Callable[[Callable[[], None]], StreamingQuery]) -> None:
    """Run the query that lands pane counts to its end, and ``windows`` over them until all are added up.

    ``start`` gets what the landing query has to call after each stretch, if it
    is to land its counts in stretches.
    """
    try:
        finish(start(windows.processAllAvailable))
    except BaseException:
        windows.stop()
        raise
    drain(windows)


def _follow_windows(spark: SparkSession, run: str) -> StreamingQuery:
    """Add up the pane counts that a run lands to windows, and write those that close."""
    return start_landed_windows(spark, f"{run}/checkpoint", f"{run}/windows", f"{run}/windows_checkpoint",
                                length=WINDOW_LENGTH, slide=WINDOW_SLIDE, trigger=FOLLOW_TRIGGER)


def clean_and_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One read of the log feeding clean posts, dead letters and window counts.

    Returns the clean posts; the dead letters and closed window counts are in
    the sibling folders of the same run.
    """
    run = fresh_dir(spark, "clean_and_count_stream")
    run_with_windows(_follow_windows(spark, run), lambda _: start_clean_and_count(
        record_stream(spark, folder), f"{run}/posts", f"{run}/dead_letters", f"{run}/checkpoint", pane=WINDOW_SLIDE,
        trigger=AVAILABLE_NOW))
    return _read(spark, f"{run}/posts")


def live_application(spark: SparkSession, folder: str, lang: str | None = "en", on_invalid: str = "drop") -> DataFrame:
    """The whole live application, and what became of every record that arrived.

    Clean posts, dead letters and closed word windows go to folders of the same
    run.  Returns ``topic, partition, arrived, clean, other_language, rejected``.
    """
    run = fresh_dir(spark, "live_application")
    run_with_windows(_follow_windows(spark, run), lambda _: start_clean_and_count(
        record_stream(spark, folder), f"{run}/posts", f"{run}/dead_letters", f"{run}/checkpoint", pane=WINDOW_SLIDE,
        accounts_path=f"{run}/accounts", lang=lang, on_invalid=on_invalid, trigger=AVAILABLE_NOW))
    counts = ["arrived", "clean", "other_language", "rejected"]
    batches = _read(spark, f"{run}/accounts")
    return batches.groupBy("topic", "partition").agg(*[F.sum(c).alias(c) for c in counts])


# -- windowed counts --------------------------------------------------------------------


def _windows(spark: SparkSession, folder: str, name: str, counts_of) -> DataFrame:
    run = fresh_dir(spark, name)
    counts = counts_of(record_stream(spark, folder))
    finish(start_window_counts(counts, f"{run}/windows", f"{run}/checkpoint", trigger=AVAILABLE_NOW,
                               state_partitions=state_partitions(spark)))
    return _read(spark, f"{run}/windows")


def _word_windows(
    spark: SparkSession, folder: str, name: str, *, clean: bool = False, ts: str = "timestamp",
    length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, **written,
) -> DataFrame:
    """Streaming word counts per window; words are counted per slide before they reach their windows."""
    run = fresh_dir(spark, name)
    panes = f"{run}/panes_checkpoint"
    windows = start_landed_windows(spark, panes, f"{run}/windows", f"{run}/checkpoint", length=length, slide=slide,
                                   trigger=FOLLOW_TRIGGER, **written)
    run_with_windows(windows, lambda _: start_pane_counts(
        record_stream(spark, folder), panes, pane=slide, clean=clean, ts=ts, trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/windows")


def sliding_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts over 100 s windows every 10 s, each emitted once when closed."""
    return drop_batch_column(_word_windows(spark, folder, "sliding_word_count_stream"))


def clean_sliding_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-text word counts over 100 s windows every 10 s, each emitted once when closed.

    Counting the words of clean post text rather than raw payload tokens
    keeps the window state to real words (no ids, links or JSON syntax).
    """
    return drop_batch_column(_word_windows(spark, folder, "clean_sliding_word_count_stream", clean=True))


def word_counts_per_second_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts per one-second interval, each emitted once when closed."""
    return drop_batch_column(_word_windows(spark, folder, "word_counts_per_second_stream", length="1 second", slide="1 second"))


def message_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Records per one-second interval, before parsing, emitted once when closed."""
    return _windows(spark, folder, "message_rate_stream",
                    lambda s: windowed_message_counts(s, "1 second"))


def window_preview_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw tokens of every window as it closes."""
    return drop_batch_column(_word_windows(spark, folder, "window_preview_stream", top=10))


def sliding_word_counts_update_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts emitted as they change; returns the last value per window and word."""
    return latest_updates(_word_windows(spark, folder, "sliding_word_counts_update_stream", changes=True))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Last emitted count per window and word from per-batch update folders."""
    last = F.max_by(F.col("n"), F.col("batch_id")).alias("n")
    return updates.groupBy("window_end", "word").agg(last)


def arrival_time_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts over 100 s windows of the receiver's clock.

    Rows are windowed by the processing time of the micro-batch that read
    them, as a receiver groups by batch arrival.  Counts are emitted as they
    change (update mode); the result is the last value per window and word.
    """
    return latest_updates(_word_windows(spark, folder, "arrival_time_word_counts", ts=ARRIVAL_TIME, changes=True))


__all__ = [
    "arrival_time_word_counts",
    "batch_sink_records",
    "clean_and_count_stream",
    "clean_post_stream",
    "clean_sliding_word_count_stream",
    "dead_letter_stream",
    "english_post_stream",
    "live_application",
    "message_rate_stream",
    "read_topic_stream",
    "record_files_stream",
    "sliding_word_count_stream",
    "sliding_word_counts_update_stream",
    "window_preview_stream",
    "word_counts_per_second_stream",
]
