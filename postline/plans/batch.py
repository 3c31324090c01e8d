"""Batch jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``feed_records``, ``offset_commits``, ``topic_partitions`` as Parquet) and
returns a DataFrame.  Jobs that are defined by what they write (a dead-letter
folder, a text sink, a commit table) write it under a fresh folder of the
session's shared work root and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.posts import hashtags, user_id
from postline.operators import (
    advance_commits,
    consumer_backlog as backlog_of,
    consumer_time_lag,
    count_messages,
    count_words,
    count_words_per_interval,
    count_words_sliding,
    decode_posts as decode,
    drop_malformed as keep_parsed,
    filter_language,
    first_deliveries,
    latest_commits,
    offset_continuity,
    reject_counts_per_interval,
    reject_reason_counts as reason_counts,
    rejected,
    render_records,
    repair_posts,
    repeated_posts,
    require_fields,
    rising_hashtags,
    sessions,
    tokenize,
    top_words,
    unread_records,
)
from postline.operators.cleaning import DEAD_LETTER_COLUMNS, POST_COLUMNS, clean_decoded
from postline.operators.text import normalize_text
from postline.plans.kept_feed import update_feed
from postline.plans.log_archive import archive_records
from postline.plans.tables import feed_records, offset_commits, topic_partitions
from postline.plans.workspace import fresh_dir
from postline.sources.envelope import decode_envelope
from postline.sources.envelope import payloads as payload_text

DECODED_COLUMNS = ["topic", "partition", "offset", "id", "text", "lang", "reason"]
WINDOW_LENGTH = "100 seconds"
WINDOW_SLIDE = "10 seconds"
PREVIEW_ROWS = 10


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode(feed_records(spark, folder))


# -- records and payloads ---------------------------------------------------


def message_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Records with ``key`` and ``value`` read as UTF-8 text; nothing else changes."""
    return decode_envelope(feed_records(spark, folder))


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload as text, key dropped."""
    return payload_text(feed_records(spark, folder))


# -- decoding and routing ----------------------------------------------------


def decode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its post ``id``, ``text``, ``lang`` or rejection ``reason``."""
    return _decoded(spark, folder).select(*DECODED_COLUMNS)


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Records that parsed as JSON objects, including wrongly shaped ones."""
    return keep_parsed(_decoded(spark, folder)).select(*DECODED_COLUMNS)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter table: every non-accepted record with payload and reason.

    Written to a dead-letter folder (Parquet) and returned from there.
    """
    out = fresh_dir(spark, "dead_letters")
    rejected(_decoded(spark, folder)).select(*DEAD_LETTER_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def english_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts whose top-level ``lang`` is exactly ``en``; text unchanged."""
    posts = filter_language(require_fields(_decoded(spark, folder)), "en")
    return posts.select(*POST_COLUMNS)


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts (top-level id and string text); text unchanged."""
    return require_fields(_decoded(spark, folder)).select(*POST_COLUMNS)


def required_fields_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`required_fields`, but the job fails on any post without id or text.

    All records are checked and written to a fresh folder before the first row
    is returned, so a table with a bad post gives no rows at all.
    """
    out = fresh_dir(spark, "required_fields_strict")
    require_fields(_decoded(spark, folder), on_invalid="fail").select(*POST_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The core transform: accepted posts with cleaned, lower-case ASCII text."""
    return clean_decoded(_decoded(spark, folder)).select(*POST_COLUMNS)


def english_clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean posts with the language guard on (``lang`` exactly ``en``)."""
    return clean_decoded(_decoded(spark, folder), lang="en").select(*POST_COLUMNS)


def rendered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean post as its printed line ``(id,text)``, written to a text sink.

    Clean text may hold newlines, so a text sink cannot be read back line by
    line.  The lines are computed once into a Parquet table, the text sink is
    written from it, and the table is returned.
    """
    run = fresh_dir(spark, "rendered_records")
    render_records(clean_decoded(_decoded(spark, folder))).write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    lines.write.text(f"{run}/text")
    return lines


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per topic and reason."""
    return reason_counts(_decoded(spark, folder))


def reject_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per topic, reason and minute of record time."""
    return reject_counts_per_interval(_decoded(spark, folder), "1 minute")


def replayed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts delivered more than once, with delivery count and time span."""
    return repeated_posts(_decoded(spark, folder))


# -- raw word counts -----------------------------------------------------------


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of every raw payload, with its position."""
    records = feed_records(spark, folder).select("topic", "partition", "offset", "value")
    return tokenize(records, "value", ["topic", "partition", "offset"], with_position=True)


def _raw_words(spark: SparkSession, folder: str) -> DataFrame:
    records = feed_records(spark, folder).select("timestamp", "value")
    return tokenize(records, "value", ["timestamp"])


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts over the whole input."""
    return count_words(_raw_words(spark, folder))


def word_counts_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts within each one-second interval of record time."""
    return count_words_per_interval(_raw_words(spark, folder), "1 second")


def message_counts_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Records per one-second interval of record time, before parsing."""
    return count_messages(feed_records(spark, folder).select("timestamp"), "1 second")


def sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts over 100 s windows sliding every 10 s."""
    return count_words_sliding(_raw_words(spark, folder), WINDOW_LENGTH, WINDOW_SLIDE)


def window_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw tokens of every sliding window, ranked."""
    return top_words(sliding_word_counts(spark, folder), PREVIEW_ROWS)


def clean_sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window counts of the non-empty words of clean post text."""
    posts = clean_decoded(_decoded(spark, folder))
    words = tokenize(posts, "text", ["timestamp"], drop_empty=True)
    return count_words_sliding(words, WINDOW_LENGTH, WINDOW_SLIDE)


# -- consumer offsets ------------------------------------------------------------


def latest_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Current committed position of each group on each partition."""
    return latest_commits(offset_commits(spark, folder))


def consumer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records at or after each group's committed position."""
    return backlog_of(latest_commits(offset_commits(spark, folder)), feed_records(spark, folder))


def consumer_lag_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """How far behind each group is in record time, per partition."""
    records = feed_records(spark, folder).select("topic", "partition", "offset", "timestamp")
    return consumer_time_lag(latest_commits(offset_commits(spark, folder)), records)


def resume_from_committed_offsets(
    spark: SparkSession, folder: str, group: str = "post-cleaner"
) -> DataFrame:
    """Clean only the records ``group`` has not committed yet.

    The offset filter is applied before decoding, so already consumed
    payloads are never parsed.
    """
    latest = latest_commits(offset_commits(spark, folder))
    records = feed_records(spark, folder)
    pending = unread_records(records, latest, group)
    return clean_decoded(decode(pending)).select(*POST_COLUMNS)


def advance_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Merged commit state after consuming every record read, written as a table."""
    latest = latest_commits(offset_commits(spark, folder))
    state = advance_commits(latest, feed_records(spark, folder).select("topic", "partition", "offset"))
    out = fresh_dir(spark, "committed_offsets")
    state.write.parquet(out)
    return spark.read.parquet(out)


def offset_continuity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: offset range, records, repeated rows, gaps, rows before log start."""
    records = feed_records(spark, folder).select("topic", "partition", "offset")
    return offset_continuity(records, topic_partitions(spark, folder))


# -- the feed for readers ---------------------------------------------------


def unique_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The clean feed without replays: each accepted post once, as first delivered."""
    first = first_deliveries(clean_decoded(_decoded(spark, folder)), "text")
    return first.select("topic", "partition", "offset", "timestamp", "id", "text")


def log_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """The raw log kept by topic and hour in the folder ``archive``, each record once; shown as text.

    Given the archive of an earlier run, the job adds only what it lacks.
    """
    kept = archive_records(feed_records(spark, folder), archive or fresh_dir(spark, "log_archive"))
    return decode_envelope(kept).select("topic", "partition", "offset", "hour", "key", "value", "timestamp", "timestampType")


def poster_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Bursts of posting: each account's posts in sessions that end after a silence longer than ``gap``.

    Replays add nothing, and records without a time of their own are left out.
    """
    timed = feed_records(spark, folder).where("timestampType <> -1")
    posts = require_fields(decode(timed)).withColumn("user_id", user_id(F.col("value")))
    return sessions(first_deliveries(posts, "user_id").where("user_id IS NOT NULL"), gap)


def posts_without_deleted(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Clean posts without those that a deletion notice anywhere in the log withdraws.

    They are written to the folder ``feed``.  Given the feed of an earlier run,
    the job adds what is new and takes out what has been withdrawn since.
    """
    return update_feed(_decoded(spark, folder), feed or fresh_dir(spark, "posts_without_deleted"))


def recovered_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected posts whose id and text could be read from spare fields, cleaned.

    All rejected records are read once into a folder; those that stay
    rejected go from there to a dead-letter folder.
    """
    run = fresh_dir(spark, "recovered_posts")
    repair_posts(_decoded(spark, folder)).select(*DEAD_LETTER_COLUMNS, "id", "text").write.parquet(f"{run}/repaired")
    repaired = spark.read.parquet(f"{run}/repaired")
    usable = F.col("id").isNotNull() & F.col("text").isNotNull()
    repaired.where(~usable).select(*DEAD_LETTER_COLUMNS).write.parquet(f"{run}/dead_letters")
    return normalize_text(repaired.where(usable)).select(*POST_COLUMNS, "reason")


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding window, the ten hashtags that gained most posts over the window before; replays raise nothing."""
    posts = require_fields(_decoded(spark, folder)).withColumn("hashtags", hashtags(F.col("value")))
    return rising_hashtags(first_deliveries(posts, "hashtags"), WINDOW_LENGTH, WINDOW_SLIDE, PREVIEW_ROWS)


__all__ = [
    "advance_committed_offsets",
    "clean_posts",
    "clean_sliding_word_counts",
    "consumer_backlog",
    "consumer_lag_seconds",
    "decode_posts",
    "drop_malformed",
    "english_clean_posts",
    "english_posts",
    "latest_committed_offsets",
    "log_archive",
    "message_counts_per_second",
    "message_envelope",
    "offset_continuity_check",
    "payloads",
    "poster_sessions",
    "posts_without_deleted",
    "reject_counts_per_minute",
    "reject_reason_counts",
    "recovered_posts",
    "rejected_messages",
    "rendered_records",
    "replayed_posts",
    "required_fields",
    "required_fields_strict",
    "resume_from_committed_offsets",
    "sliding_word_counts",
    "tokens",
    "trending_hashtags",
    "unique_posts",
    "window_preview",
    "word_counts",
    "word_counts_per_second",
]
