"""Checkpointed streaming jobs over a stream of log records.

Every ``start_*`` function takes a streaming DataFrame in the record envelope
(from :func:`postline.sources.read_record_stream` or
:func:`postline.sources.read_kafka_stream`), output folders and a checkpoint
folder, starts the query and returns the :class:`StreamingQuery` to await or
stop.  The checkpoint keeps source offsets (and window state); restarting a
job with the same checkpoint resumes where it stopped without losing or
repeating output.

``trigger`` is a processing-time interval such as ``"1 second"`` (the live
default: one micro-batch per second until stopped) or ``"available-now"`` to
process what is available, in as many batches as the source limits ask, and
stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postline.functions.time import MICROS_PER_SECOND, epoch_micros, parse_seconds, window_end_seconds
from postline.operators.cleaning import DEAD_LETTER_COLUMNS, POST_COLUMNS, clean_decoded
from postline.operators.counts import top_words
from postline.operators.decode import decode_posts, rejected
from postline.operators.layout import spread
from postline.operators.quality import record_accounts
from postline.operators.text import render_records, tokenize
from postline.sources.envelope import decode_envelope
from postline.sources.readers import select_topics
from postline.streaming.panes import OpenPanes, count_panes, land_panes, landed_panes, read_panes, read_summaries
from postline.streaming.sinks import BatchFunction, stored, write_batch

AVAILABLE_NOW = "available-now"
LIVE_TRIGGER = "1 second"


def _with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str,
    name: str | None,
    *,
    frame: DataFrame | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    writer = _with_trigger(writer.option("checkpointLocation", checkpoint), trigger)
    if name:
        writer = writer.queryName(name)
    if state_partitions is None or frame is None:
        return writer.start()
    # A stateful query takes its state partition count from the session when
    # it first starts and keeps it in its checkpoint; the query runs on a
    # copy of the session made by start(), so the setting is restored after.
    spark = frame.sparkSession
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def _to_files(frame: DataFrame, path: str, file_format: str = "parquet") -> DataStreamWriter:
    """Spark's file sink: exactly-once through its own commit log."""
    return frame.writeStream.format(file_format).option("path", path).outputMode("append")


# -- record streams ----------------------------------------------------------


def start_record_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    *,
    topics: list[str] | None = None,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Land records with text ``key``/``value`` in a table folder.

    ``topics`` keeps only the listed topics (names match exactly).
    """
    if topics is not None:
        records = select_topics(records, topics)
    return _start(_to_files(decode_envelope(records), path), checkpoint, trigger, name)


def start_dead_letter_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Write every rejected record with its payload and reason as it arrives.

    ``spread_to`` deals each micro-batch round-robin over that many tasks
    before decoding, for sources whose batches arrive as few partitions.
    """
    if spread_to:
        records = records.repartition(spread_to)
    dead = rejected(decode_posts(records)).select(*DEAD_LETTER_COLUMNS)
    return _start(_to_files(dead, path), checkpoint, trigger, name)


def start_for_each_batch(
    frame: DataFrame, fn: BatchFunction, checkpoint: str, *, trigger: str = LIVE_TRIGGER, name: str | None = None
) -> StreamingQuery:
    """Hand every micro-batch of ``frame`` with its batch id to ``fn``.

    Delivery is at-least-once: after a failure the last batch is handed over
    again with the same id, so ``fn`` must make its write idempotent by
    batch id (see :func:`postline.streaming.sinks.idempotent_writer`).
    """
    return _start(frame.writeStream.foreachBatch(fn), checkpoint, trigger, name)


def start_batch_sink(
    records: DataFrame,
    fn: BatchFunction,
    checkpoint: str,
    *,
    lang: str | None = None,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Clean every micro-batch and hand the clean posts to a caller's ``fn``.

    ``spread_to`` deals each micro-batch round-robin over that many tasks
    before decoding, here and in the jobs below; by default nothing is moved.
    """

    def clean_then_hand_over(batch: DataFrame, batch_id: int) -> None:
        posts = clean_decoded(decode_posts(spread(batch, spread_to)), lang=lang).select(*POST_COLUMNS)
        fn(posts, batch_id)

    return start_for_each_batch(records, clean_then_hand_over, checkpoint, trigger=trigger, name=name)


def start_clean_stream(
    records: DataFrame,
    clean_path: str,
    dead_letter_path: str,
    checkpoint: str,
    *,
    lang: str | None = None,
    on_invalid: str = "drop",
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    spread_to: int | None = None,
) -> StreamingQuery:
    """The live job: decode and clean every post, set rejected records aside.

    The log is read once: each micro-batch is decoded once, kept in memory
    for the two writes, and written to ``clean_path`` (``topic, partition,
    offset, id, text``) and ``dead_letter_path`` (``topic, partition, offset,
    value, reason``), each batch into its own ``batch_id=N`` folder so a
    replayed batch replaces its earlier write.  ``lang`` turns the language
    guard on.  A bad record never stops the job, unless ``on_invalid="fail"``
    asks for the validation mode: then a post without a usable id or text
    fails the query and its batch commits no clean posts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_posts(spread(batch, spread_to)).persist()
        try:
            posts = clean_decoded(decoded, lang=lang, on_invalid=on_invalid).select(*POST_COLUMNS)
            write_batch(posts, clean_path, batch_id)
            write_batch(rejected(decoded).select(*DEAD_LETTER_COLUMNS), dead_letter_path, batch_id)
        finally:
            decoded.unpersist()

    return start_for_each_batch(observe_ingest(records), write, checkpoint, trigger=trigger, name=name)


#: Name of the per-batch metrics reported in ``query.lastProgress["observedMetrics"]``.
INGEST_METRICS = "ingest"


def observe_ingest(records: DataFrame) -> DataFrame:
    """Report per micro-batch how many records arrived and how many had no payload.

    The counts are computed while the batch is read, with no extra pass, and
    appear in the query's progress under :data:`INGEST_METRICS`.
    """
    return records.observe(
        INGEST_METRICS,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_payloads"),
    )


def start_rendered_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    *,
    lang: str | None = None,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Write every clean post as its printed line ``(id,text)`` to text files.

    No limit, order or truncation: every line of every batch is written,
    exactly once through the file sink's commit log.
    """
    lines = render_records(clean_decoded(decode_posts(records), lang=lang))
    return _start(_to_files(lines, path, "text"), checkpoint, trigger, name)


# -- windowed counts ------------------------------------------------------------


#: Streaming windows run on event time moved forward by at least this much.
#: Spark's watermark starts at the epoch, so in the first batch it treats
#: every window ending at or before 1970-01-01 as late; records the log
#: stamps as "no timestamp" (1969-12-31 23:59:59.999) would be dropped.
#: Moving event time by a whole number of slides keeps the windows' epoch
#: alignment and the watermark's behaviour, and window ends are moved back.
EPOCH_GUARD_SECONDS = 86_400

_EVENT = "__event_time"

#: Groups among which records are dealt to find late ones.
LATE_GROUPS = 4096


#: Pass as ``ts`` to window on arrival: the processing time of each micro-batch.
ARRIVAL_TIME = "__arrival"


def _event_time(stream: DataFrame, ts: str, slide_s: int, delay_s: int) -> tuple[DataFrame, int]:
    if ts == ARRIVAL_TIME:
        # every row of a micro-batch gets that batch's processing time
        return stream.withColumn(_EVENT, F.current_timestamp()).withWatermark(_EVENT, f"{delay_s} seconds"), 0
    shift_s = -(-EPOCH_GUARD_SECONDS // slide_s) * slide_s
    shifted = F.timestamp_micros(epoch_micros(F.col(ts)) + F.lit(shift_s * 1_000_000))
    return stream.withColumn(_EVENT, shifted).withWatermark(_EVENT, f"{delay_s} seconds"), shift_s


def _window_end(shift_s: int) -> Column:
    return (window_end_seconds(F.col("w")) - F.lit(shift_s)).alias("window_end")


def windowed_word_counts(
    records: DataFrame,
    length: str | int,
    slide: str | int | None = None,
    *,
    delay: str | int = 0,
    clean: bool = False,
    ts: str = "timestamp",
    spread_to: int | None = None,
) -> DataFrame:
    """Streaming word counts per event-time window: ``window_end, word, n``.

    Raw payload tokens by default; ``clean=True`` counts the non-empty words
    of clean post text instead, which bounds state to real words.  The
    watermark trails the greatest event time by ``delay``; in append mode a
    window is emitted once, complete, when the watermark passes its end.
    ``spread_to`` deals each micro-batch round-robin over that many tasks
    before tokenizing, for sources whose batches arrive as few partitions.
    With ``ts=ARRIVAL_TIME`` rows are windowed by when their micro-batch ran
    (the receiver's clock) instead of by record time.
    """
    length_s = parse_seconds(length)
    slide_s = parse_seconds(slide) if slide is not None else length_s
    if spread_to:
        records = records.repartition(spread_to)
    stream, shift_s = _event_time(records, ts, slide_s, parse_seconds(delay))
    if clean:
        posts = clean_decoded(decode_posts(stream))
        words = tokenize(posts, "text", [_EVENT], drop_empty=True)
    else:
        words = tokenize(stream, "value", [_EVENT])
    window = F.window(F.col(_EVENT), f"{length_s} seconds", f"{slide_s} seconds")
    counts = words.groupBy(window.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(_window_end(shift_s), "word", "n")


def windowed_message_counts(
    records: DataFrame, length: str | int = "1 second", *, delay: str | int = 0, ts: str = "timestamp"
) -> DataFrame:
    """Streaming arrivals per event-time interval, before parsing: ``window_end, n``."""
    length_s = parse_seconds(length)
    stream, shift_s = _event_time(records.select(ts), ts, length_s, parse_seconds(delay))
    counts = stream.groupBy(F.window(F.col(_EVENT), f"{length_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(_window_end(shift_s), "n")


def start_window_counts(
    counts: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit each window once, complete, when the watermark passes its end.

    ``state_partitions`` sets how many tasks hold the window state; it is
    fixed when the query first starts (default: the session's shuffle
    partitions).
    """
    return _start(_to_files(counts, path), checkpoint, trigger, name,
                  frame=counts, state_partitions=state_partitions)


def start_window_updates(
    counts: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit the changed window counts of every micro-batch (update mode).

    Each batch's changes go to their own ``batch_id=N`` folder; the latest
    value of a window and word is the one with the greatest ``batch_id``.
    Early values are partial and must not feed a per-window top list.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, trigger, name, frame=counts, state_partitions=state_partitions)


def start_window_preview(
    counts: DataFrame,
    path: str,
    checkpoint: str,
    *,
    n: int = 10,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The ``n`` most frequent words of every window as it closes.

    Windows arrive complete and once (append mode), so ranking within one
    micro-batch ranks the whole window.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(top_words(batch, n), path, batch_id)

    writer = counts.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, trigger, name, frame=counts, state_partitions=state_partitions)


def _panes_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/panes"


def start_clean_and_count(
    records: DataFrame,
    clean_path: str,
    dead_letter_path: str,
    checkpoint: str,
    *,
    pane: str | int = "10 seconds",
    accounts_path: str | None = None,
    lang: str | None = None,
    on_invalid: str = "drop",
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    spread_to: int | None = None,
    taken: Callable[[], None] | None = None,
) -> StreamingQuery:
    """The whole application from one read of the log.

    Every micro-batch is read once and feeds three outputs: clean posts, dead
    letters, and raw-token counts per ``pane`` of record time, which
    :func:`start_landed_windows` adds up to windows in a second query.  The pane
    counts are landed in the checkpoint folder, and every output is written per
    batch id, so a restart loses and repeats nothing.

    ``accounts_path`` adds the counts of :func:`record_accounts` of every
    batch.  ``lang`` and ``on_invalid`` guard the clean posts as in
    :func:`start_clean_stream`; arriving records are reported the same way.
    ``taken`` is as in :func:`start_pane_counts`.
    """
    pane_s = parse_seconds(pane)

    def write(batch: DataFrame, batch_id: int) -> None:
        # in a file, as a batch kept in memory takes the room in which its words are counted
        with stored(decode_posts(spread(batch, spread_to)), f"{checkpoint.rstrip('/')}/decoded") as decoded:
            posts = clean_decoded(decoded, lang=lang, on_invalid=on_invalid).select(*POST_COLUMNS)
            write_batch(posts, clean_path, batch_id)
            write_batch(rejected(decoded).select(*DEAD_LETTER_COLUMNS), dead_letter_path, batch_id)
            if accounts_path is not None:
                write_batch(record_accounts(decoded, lang), accounts_path, batch_id)
            words = tokenize(decoded, "value", ["timestamp"])
            land_panes(count_panes(words, pane_s), _panes_path(checkpoint), batch_id, taken)

    return start_for_each_batch(observe_ingest(records), write, checkpoint, trigger=trigger, name=name)


def start_pane_counts(
    records: DataFrame,
    checkpoint: str,
    *,
    pane: str | int = "10 seconds",
    clean: bool = False,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    ts: str = "timestamp",
    spread_to: int | None = None,
    taken: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Count words per ``pane`` of record time, for :func:`start_landed_windows` to add up to windows.

    A word is so counted once before it reaches the windows that overlap there.
    Raw payload tokens by default; ``clean=True`` counts the non-empty words of
    clean post text.  With ``ts=ARRIVAL_TIME`` the time of a word is that of its
    micro-batch.

    :func:`landed_word_counts` keeps a row of state for each word of each open
    window.  Give the ``processAllAvailable`` of a query over it as ``taken``, and
    a large batch is landed in stretches of record time, each of them counted
    before the next: windows then close on the way, and that query never holds
    those of the whole batch.
    """
    pane_s = parse_seconds(pane)
    if ts == ARRIVAL_TIME:
        records = records.withColumn("timestamp", F.current_timestamp())
    elif ts != "timestamp":
        records = records.withColumn("timestamp", F.col(ts))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, spread_to)
        if clean:
            words = tokenize(clean_decoded(decode_posts(batch)), "text", ["timestamp"], drop_empty=True)
        else:
            words = tokenize(batch, "value", ["timestamp"])
        land_panes(count_panes(words, pane_s), _panes_path(checkpoint), batch_id, taken)

    return start_for_each_batch(records, write, checkpoint, trigger=trigger, name=name)


def landed_word_counts(
    spark: SparkSession,
    checkpoint: str,
    length: str | int = "100 seconds",
    slide: str | int = "10 seconds",
    *,
    delay: str | int = 0,
) -> DataFrame:
    """Streaming word counts per window, ``window_end, word, n``, from landed pane counts.

    ``checkpoint`` is that of the :func:`start_clean_and_count` or
    :func:`start_pane_counts` query, which may run at the same time; the query over these counts needs a checkpoint of its
    own.  Windows and late words are treated as in :func:`windowed_word_counts`.
    ``length`` and ``slide`` must be multiples of the pane.
    """
    length_s, slide_s = parse_seconds(length), parse_seconds(slide)
    panes, shift_s = _event_time(read_panes(spark, _panes_path(checkpoint)), "timestamp", slide_s, parse_seconds(delay))
    window = F.window(F.col(_EVENT), f"{length_s} seconds", f"{slide_s} seconds")
    counts = panes.groupBy(window.alias("w"), "word").agg(F.sum("n").alias("n"))
    return counts.select(_window_end(shift_s), "word", "n")


def start_landed_windows(
    spark: SparkSession,
    landed: str,
    path: str,
    checkpoint: str,
    *,
    length: str | int = "100 seconds",
    slide: str | int = "10 seconds",
    delay: str | int = 0,
    top: int | None = None,
    changes: bool = False,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Add landed pane counts up to windows and write each, ``window_end, word, n``, once, complete, as it closes.

    ``landed`` is the checkpoint of the :func:`start_clean_and_count` or
    :func:`start_pane_counts` query, which may run at the same time.  ``length``
    and ``slide`` must be multiples of the pane.  ``top`` keeps so many words of
    each window, the most frequent ones, with their ``rank``.  ``changes`` writes
    the counts that a micro-batch has changed instead, of open windows too, as
    :func:`start_window_updates` does.

    Windows and late words are treated as in :func:`windowed_word_counts`, but
    only the pane counts of open windows are kept from one micro-batch to the
    next, in the checkpoint folder.  Each batch is written to its own
    ``batch_id=N`` folder.
    """
    if top is not None and changes:
        raise ValueError("counts of open windows are partial and cannot be ranked")
    state = OpenPanes(
        f"{checkpoint.rstrip('/')}/open_panes", parse_seconds(length), parse_seconds(slide), parse_seconds(delay), top)

    def write(batch: DataFrame, batch_id: int) -> None:
        panes, newest = landed_panes(batch, _panes_path(landed))
        state.add(panes, newest, batch_id, lambda windows: write_batch(
            windows if top is None else top_words(windows, top), path, batch_id), changes)

    return start_for_each_batch(read_summaries(spark, _panes_path(landed)), write, checkpoint, trigger=trigger, name=name)


# -- late records ---------------------------------------------------------------


def start_late_records(
    records: DataFrame,
    path: str,
    checkpoint: str,
    *,
    length: str | int = "100 seconds",
    slide: str | int = "10 seconds",
    delay: str | int = 0,
    trigger: str = LIVE_TRIGGER,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the records that arrive behind the watermark of a windowed job.

    Adds ``watermark``, the one Spark held when the record arrived, and
    ``closed_windows``, how many of the record's windows had closed by then: a
    record counts only in its other windows.  Records are dealt to tasks by
    position, and no state is kept for them.
    """
    length_s, slide_s = parse_seconds(length), parse_seconds(slide)
    narrow = records.select("topic", "partition", "offset", "timestamp")
    stream, shift_s = _event_time(narrow, "timestamp", slide_s, parse_seconds(delay))

    def behind(_key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        mark = state.getCurrentWatermarkMs() * 1000
        for part in parts:
            late = part[part["at"] < mark]
            yield late[["topic", "partition", "offset", "at"]].assign(mark=mark)

    dealt = stream.select(
        "topic", "partition", "offset", F.unix_micros(_EVENT).alias("at"), _EVENT,
        F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(LATE_GROUPS)).alias("deal"),
    )
    late = dealt.groupBy("deal").applyInPandasWithState(
        behind, "topic string, partition int, offset long, at long, mark long", "seen boolean", "append",
        GroupStateTimeout.NoTimeout,
    )
    slide_us, shift_us = slide_s * MICROS_PER_SECOND, shift_s * MICROS_PER_SECOND
    closed = F.floor(F.col("mark") / slide_us) - F.floor(F.col("at") / slide_us)
    rows = late.where(closed > 0).select(
        "topic", "partition", "offset",
        F.timestamp_micros(F.col("at") - shift_us).alias("timestamp"),
        F.timestamp_micros(F.col("mark") - shift_us).alias("watermark"),
        F.least(closed, F.lit(length_s // slide_s)).cast("int").alias("closed_windows"),
    )
    return _start(_to_files(rows, path), checkpoint, trigger, name, frame=rows, state_partitions=state_partitions)
