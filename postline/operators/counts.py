"""Counting operators: per interval, over everything, over sliding windows.

Every count is a hash aggregation, so Spark combines map-side before the
shuffle: a word that dominates the stream becomes one partial row per task,
not a hot reducer.  Window ends are epoch seconds (``bigint``).

Sliding windows are counted through panes.  A window of ``length`` sliding by
``slide`` is the union of ``length / slide`` consecutive slide-long panes, so
tokens are first counted per (pane, word) - one hash update per token - and
each pane count is then spread to the windows that contain it, next to the
other panes of its word.  Spark's ``window()`` would instead copy every token
into all of its windows before aggregating, ten hash updates per token for
100 s / 10 s windows.  Both give the same counts; when ``length`` is not a
multiple of ``slide`` the operator falls back to ``window()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.functions.time import interval_end, pane_end, parse_seconds, window_end_seconds

#: A block of time holds the windows of this many window lengths.
BLOCK_WINDOWS = 36

#: To find frequent words, the words of a pane are dealt to so many groups for each word that is looked for.
GROUPS_PER_TOP_WORD = 4


def count_messages(records: DataFrame, interval: str | int = "1 second", ts: str = "timestamp") -> DataFrame:
    """Records per interval of record time, before any parsing: ``window_end, n``."""
    seconds = parse_seconds(interval)
    return records.groupBy(interval_end(F.col(ts), seconds).alias("window_end")).agg(
        F.count(F.lit(1)).alias("n")
    )


def count_words(words: DataFrame) -> DataFrame:
    """Tokens per distinct word over the whole input: ``word, n``."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_words_per_interval(
    words: DataFrame, interval: str | int = "1 second", ts: str = "timestamp"
) -> DataFrame:
    """Tokens per word within each interval (not running totals): ``window_end, word, n``."""
    seconds = parse_seconds(interval)
    return words.groupBy(interval_end(F.col(ts), seconds).alias("window_end"), "word").agg(
        F.count(F.lit(1)).alias("n")
    )


def count_words_sliding(
    words: DataFrame,
    length: str | int = "100 seconds",
    slide: str | int = "10 seconds",
    ts: str = "timestamp",
) -> DataFrame:
    """Tokens per word over epoch-aligned sliding windows: ``window_end, word, n``.

    A token at ``t`` counts in every window ``[end - length, end)`` holding
    ``t``.  Windows at the edges of the data are partial; a word absent from a
    window has no row.
    """
    length_s, slide_s = parse_seconds(length), parse_seconds(slide)
    if length_s <= 0 or slide_s <= 0:
        raise ValueError("window length and slide must be positive")
    if length_s % slide_s:
        windows = words.groupBy(
            F.window(F.col(ts), f"{length_s} seconds", f"{slide_s} seconds").alias("w"), "word"
        ).agg(F.count(F.lit(1)).alias("n"))
        return windows.select(window_end_seconds(F.col("w")).alias("window_end"), "word", "n")
    panes = words.groupBy(pane_end(F.col(ts), slide_s).alias("pane_end"), "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return spread_panes(panes, length_s, slide_s)


def spread_panes(panes: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Sum ``pane_end, word, n`` pane counts into sliding-window counts.

    A pane ending at ``p`` belongs to the windows ending at ``p``,
    ``p + slide``, ... ``p + length - slide``.  Pane counts are first
    partitioned by word and block of time, so a common word's panes over a long
    span are shared by many tasks.  Panes at the end of a block go to the next
    one too, as its first windows need them.

    Within a block the panes of a word are read in the order of time.  Each
    makes the windows of which it is the last pane, up to the next pane, from
    itself and the few before it.  So a task sorts pane counts only, and never
    holds the many more window counts.  A window of one pane is just summed.
    """
    if length_s == slide_s:
        return panes.groupBy(F.col("pane_end").alias("window_end"), "word").agg(F.sum("n").alias("n"))
    reach, block_s = length_s - slide_s, BLOCK_WINDOWS * length_s

    def block(end: Column) -> Column:
        return F.floor(end / F.lit(block_s))

    blocks = F.array_distinct(F.array(block(F.col("pane_end")), block(F.col("pane_end") + F.lit(reach))))
    dealt = panes.select("pane_end", "word", "n", F.explode(blocks).alias("block")).repartition("word", "block")
    in_time = Window.partitionBy("word", "block").orderBy("pane_end")
    recent = dealt.select(
        "word", "block", "pane_end", F.lead("pane_end").over(in_time).alias("next_end"),
        F.collect_list(F.struct("pane_end", "n")).over(in_time.rangeBetween(-reach, 0)).alias("panes"),
    )
    last = F.least(F.col("pane_end") + F.lit(reach), F.col("next_end") - F.lit(slide_s))
    # of panes that end at the same time, only the last row makes windows
    ends = F.when(last >= F.col("pane_end"), F.sequence("pane_end", last, F.lit(slide_s).cast("bigint")))
    spread = recent.select("word", "block", "panes", F.explode(ends).alias("window_end")).where(
        F.col("block") == block(F.col("window_end"))
    )
    counted = F.filter("panes", lambda p: p.pane_end > F.col("window_end") - F.lit(length_s))
    total = F.aggregate(counted, F.lit(0).cast("bigint"), lambda n, p: n + p.n)
    # most words are rare: the only pane in reach is in all of these windows
    total = F.when(F.size("panes") == 1, F.col("panes")[0]["n"]).otherwise(total)
    return spread.select("window_end", "word", total.alias("n"))


def drop_rare_words(windows: DataFrame, panes: DataFrame, n: int, length_s: int, slide_s: int) -> DataFrame:
    """Remove window counts too small to be among the ``n`` greatest of their window.

    ``windows`` are made from ``panes``, as :func:`spread_panes` does.  Most words
    are rare, so :func:`top_words` then sorts few rows instead of every window's
    words.

    The words of a pane are dealt to groups.  The greatest counts of two groups
    belong to different words, so at least ``n`` words reach the ``n``-th greatest
    of them, in each window over the pane.  There is one such bound per window at
    most, small enough to be sent to every task.
    """
    group = F.pmod(F.xxhash64("word"), F.lit(n * GROUPS_PER_TOP_WORD)).alias("group")
    greatest = panes.groupBy("pane_end", group).agg(F.max("n").alias("bound"))
    order = Window.partitionBy("pane_end").orderBy(F.col("bound").desc())
    reached = greatest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == n)
    ends = F.sequence("pane_end", F.col("pane_end") + F.lit(length_s - slide_s), F.lit(slide_s).cast("bigint"))
    bounds = reached.select("bound", F.explode(ends).alias("window_end")).groupBy("window_end").agg(F.max("bound").alias("bound"))
    # a window of few words has no bound and keeps them all
    joined = windows.join(F.broadcast(bounds), "window_end", "left")
    return joined.where(F.col("bound").isNull() | (F.col("n") >= F.col("bound"))).drop("bound")


def top_words(counts: DataFrame, n: int = 10, by: str = "window_end") -> DataFrame:
    """The ``n`` most frequent words of each ``by`` group, with ``rank`` 1..n.

    Ties on the count go to the word that sorts first by its UTF-8 bytes.
    The rank filter is planned as a group limit on both sides of the
    shuffle, so no task ever holds more than ``n`` rows per group from each
    upstream partition, however many words a window has.
    """
    order = Window.partitionBy(by).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(by, "word", "n", F.col("rank").cast("int"))
