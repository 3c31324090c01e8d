"""The tables a job reads, by name, from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postline.sources.readers import read_records, read_table

FEED_RECORDS = "feed_records"
OFFSET_COMMITS = "offset_commits"
TOPIC_PARTITIONS = "topic_partitions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records read from the log, in the binary envelope schema."""
    return read_records(spark, table_path(folder, FEED_RECORDS))


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer groups' offset-commit log."""
    return read_table(spark, table_path(folder, OFFSET_COMMITS))


def topic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition metadata: leader, replicas, earliest retained offset."""
    return read_table(spark, table_path(folder, TOPIC_PARTITIONS))
