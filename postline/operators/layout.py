"""Partition layout helpers.

Decoding JSON and splitting payloads are CPU-bound per row.  A table stored as
one large Parquet row group scans as one task, which leaves other cores idle.
Dealing its rows out first moves every raw payload through a shuffle, which
pays on such a table and is wasted on one that already scans as many tasks.
Only the caller knows which it is, so nothing is dealt out unless asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def session_parallelism(spark: SparkSession) -> int:
    """The cluster's default parallelism (its cores, for most cluster managers).

    Sessions without a local SparkContext (Spark Connect) fall back to the
    session's shuffle partition count.
    """
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(frame: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows of ``frame`` round-robin to ``partitions`` tasks; unchanged without a number."""
    return frame.repartition(partitions) if partitions else frame
