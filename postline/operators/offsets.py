"""Consumer offsets: compact the commit log, measure backlog, resume, advance.

A commit says "group G has consumed every offset below ``next_offset`` of
this topic partition".  The commit log is a history, not a state: commits
may go back (a reset), repeat, or share a commit time.  The current position
is the commit with the greatest ``commit_time``, ties going to the greatest
``next_offset``; it is found with a ``max`` over a struct, one aggregation
with a map-side partial stage instead of a ranking window over the whole
log.  (A struct buffer makes Spark pick its sort-based aggregate; the
commit log is small next to the records, so that sort is cheap.)

Joins between the (large) record table and per-partition positions use a
broadcast of the positions only after :func:`broadcast_if_small` has proven
them small; positions grow with groups x partitions, never with records.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

PARTITION_KEY = ["topic", "partition"]
GROUP_KEY = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Current committed position per group and partition.

    ``group_id, topic, partition, next_offset, commit_time``; pairs never
    committed are absent.  A later commit wins even when its offset is
    smaller.  Repeated rows change nothing.
    """
    last = F.max(F.struct("commit_time", "next_offset")).alias("last")
    return commits.groupBy(*GROUP_KEY).agg(last).select(
        *GROUP_KEY,
        F.col("last.next_offset").alias("next_offset"),
        F.col("last.commit_time").alias("commit_time"),
    )


def _positions(latest: DataFrame, name: str) -> DataFrame:
    return latest.select(
        "group_id",
        F.col("topic").alias("_p_topic"),
        F.col("partition").alias("_p_partition"),
        F.col("next_offset").alias(name),
    )


def _at_or_after(records: DataFrame, positions: DataFrame, name: str) -> DataFrame:
    # The smallest position, as a literal, reaches the Parquet scan: row groups
    # and files wholly below every position are skipped.  The join below
    # still applies each partition's own position.
    lowest = positions.agg(F.min(name).alias("lowest")).first().lowest
    if lowest is not None:
        records = records.where(F.col("offset") >= F.lit(lowest))
    cond = (
        (records["topic"] == positions["_p_topic"])
        & (records["partition"] == positions["_p_partition"])
        & (records["offset"] >= positions[name])
    )
    return records.join(positions, cond, "inner").drop("_p_topic", "_p_partition")


def unread_records(
    records: DataFrame, latest: DataFrame, group: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Records a consumer group has not committed yet, for a restart.

    Each partition starts at the group's committed ``next_offset``; a
    partition the group never committed gives nothing (a reader without a
    commit starts at the log end).  Other groups' commits are ignored.  The
    record columns are returned unchanged, repeated rows kept.
    """
    positions = broadcast_if_small(
        _positions(latest.where(F.col("group_id") == F.lit(group)), "_p_from"), max_broadcast_rows
    )
    return _at_or_after(records, positions, "_p_from").drop("group_id", "_p_from")


def consumer_backlog(
    latest: DataFrame, records: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Distinct offsets at or after each group's committed position.

    ``group_id, topic, partition, committed, pending``; one row per committed
    group and partition, ``pending`` 0 when nothing is left.  Records below all
    positions of their partition are dropped first, so only the unconsumed
    tail of the log is shuffled.  Each offset then counts once, however many
    groups are behind it: offsets are counted between successive positions,
    and a group adds up the stretches from its own position on.
    """
    marks = latest.groupBy(*PARTITION_KEY).agg(F.sort_array(F.collect_set("next_offset")).alias("marks"))
    positions = marks.select(
        F.col("topic").alias("_p_topic"), F.col("partition").alias("_p_partition"), "marks", F.col("marks")[0].alias("_p_from")
    )
    offsets = records.select(*PARTITION_KEY, "offset")
    unread = _at_or_after(offsets, broadcast_if_small(positions, max_broadcast_rows), "_p_from")
    passed = F.size(F.filter("marks", lambda mark: mark <= F.col("offset"))).alias("passed")
    stretches = (
        unread.select(*PARTITION_KEY, "offset", passed).distinct()
        .groupBy(*PARTITION_KEY, "passed").agg(F.count(F.lit(1)).alias("n"))
    )
    behind = (
        latest.join(marks, PARTITION_KEY).join(stretches, PARTITION_KEY)
        .where(F.col("passed") >= F.array_position("marks", F.col("next_offset")))
        .groupBy(*GROUP_KEY).agg(F.sum("n").alias("pending"))
    )
    committed = latest.select(*GROUP_KEY, F.col("next_offset").alias("committed"))
    return committed.join(behind, GROUP_KEY, "left").select(
        *GROUP_KEY, "committed", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")
    )


def log_end_offsets(records: DataFrame) -> DataFrame:
    """One past the greatest offset read per partition: ``topic, partition, end_offset``."""
    return records.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))


def advance_commits(latest: DataFrame, records: DataFrame) -> DataFrame:
    """Commit state after a run that consumed every record read.

    ``group_id, topic, partition, previous_offset, end_offset, next_offset,
    advanced`` for every committed group and partition; ``next_offset`` never
    moves back, and pairs never committed are not added.  The per-partition
    ends are tiny, so adaptive execution turns this join into a broadcast
    once their real size is known.
    """
    ends = log_end_offsets(records)
    merged = latest.join(ends, PARTITION_KEY, "left")
    nxt = F.when(F.col("end_offset").isNull(), F.col("next_offset")).otherwise(
        F.greatest("next_offset", "end_offset")
    )
    return merged.select(
        *GROUP_KEY,
        F.col("next_offset").alias("previous_offset"),
        "end_offset",
        nxt.alias("next_offset"),
        (nxt > F.col("next_offset")).alias("advanced"),
    )


def offset_continuity(
    records: DataFrame, partitions: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Validate a read of the log, per topic partition that has records.

    ``first_offset``/``last_offset`` bound the offsets read, ``records`` counts
    distinct offsets, ``repeated`` the extra copies, ``missing`` the gaps
    inside the range and ``before_log_start`` the distinct offsets below the
    partition's earliest retained offset (0 when it is not listed).
    """
    per_offset = records.groupBy(*PARTITION_KEY, "offset").agg(F.count(F.lit(1)).alias("copies"))
    starts = broadcast_if_small(partitions.select(*PARTITION_KEY, "log_start_offset"), max_broadcast_rows)
    joined = per_offset.join(starts, PARTITION_KEY, "left")
    below = F.when(F.col("offset") < F.col("log_start_offset"), 1).otherwise(0)
    agg = joined.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("rows"),
        F.sum(below).alias("before_log_start"),
    )
    return agg.select(
        *PARTITION_KEY,
        "first_offset",
        "last_offset",
        "records",
        (F.col("rows") - F.col("records")).cast("bigint").alias("repeated"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).cast("bigint").alias("missing"),
        F.col("before_log_start").cast("bigint").alias("before_log_start"),
    )


def kafka_starting_offsets(latest: DataFrame, group: str) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source from a group's commits.

    ``{"topic": {"partition": next_offset, ...}, ...}`` for every partition the
    group has committed, so a new stream (no checkpoint yet) starts where the
    group stopped.  The Kafka source takes this text on the driver, so one
    small row per partition is collected, however many there are.
    """
    positions = latest.where(F.col("group_id") == F.lit(group)).select("topic", "partition", "next_offset")
    by_topic: dict[str, dict[str, int]] = {}
    for row in positions.collect():
        by_topic.setdefault(row.topic, {})[str(row.partition)] = int(row.next_offset)
    return json.dumps(by_topic, sort_keys=True)


def consumer_time_lag(
    latest: DataFrame, records: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """How far behind each group is in record time, per partition.

    ``group_id, topic, partition, committed, consumed_time, newest_time,
    lag_seconds``: ``consumed_time`` is the time of the last record the group
    consumed (the greatest offset below ``committed``, as the log has gaps; null
    when no such record is in the log read), ``newest_time`` the greatest record time of the partition and
    ``lag_seconds`` their difference (0 when nothing is pending, null when a
    time is unknown).  Records meet the size-checked positions of their
    partition and are reduced to the last one before any shuffle.
    """
    positions = broadcast_if_small(
        latest.select(
            "group_id",
            F.col("topic").alias("_p_topic"),
            F.col("partition").alias("_p_partition"),
            F.col("next_offset").alias("_p_next"),
        ),
        max_broadcast_rows,
    )
    stamped = records.select(*PARTITION_KEY, "offset", "timestamp")
    cond = (
        (stamped["topic"] == positions["_p_topic"])
        & (stamped["partition"] == positions["_p_partition"])
        & (stamped["offset"] < positions["_p_next"])
    )
    consumed = (
        stamped.join(positions, cond, "inner")
        .groupBy("group_id", *PARTITION_KEY)
        .agg(F.max(F.struct("offset", "timestamp"))["timestamp"].alias("consumed_time"))
    )
    newest = records.groupBy(*PARTITION_KEY).agg(
        F.max("offset").alias("_last_offset"), F.max("timestamp").alias("newest_time")
    )
    base = latest.select(*GROUP_KEY, F.col("next_offset").alias("committed"))
    joined = base.join(consumed, GROUP_KEY, "left").join(newest, PARTITION_KEY, "left")
    caught_up = F.col("committed") > F.col("_last_offset")
    lag = F.when(caught_up, F.lit(0.0)).otherwise(
        (F.unix_micros("newest_time") - F.unix_micros("consumed_time")) / F.lit(1_000_000.0)
    )
    return joined.select(
        *GROUP_KEY, "committed", "consumed_time", "newest_time", lag.alias("lag_seconds")
    )
