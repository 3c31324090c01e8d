"""An archive of the raw log, by topic and hour, that outlives the log's retention.

Records keep their bytes; nothing is parsed or rejected.  A record is known by
topic, partition and offset and is stored once, however often it is archived:
each run adds only what the archive lacks.  A run that breaks off halfway loses
nothing either, as the next one adds the rest.  One run at a time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.time import as_instant
from postline.operators.joins import broadcast_if_small
from postline.sources.envelope import ENVELOPE_SCHEMA, POSITION
from postline.sources.readers import is_directory

_HOUR = 3600
_SCHEMA = "partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int, topic string, hour long"


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records: their envelope and ``hour``, the start of their hour in epoch seconds.

    Filters on ``topic`` and ``hour`` read only the folders they need.  Without
    ``hour``, the result can be replayed wherever records are read.
    """
    try:
        is_directory(spark, archive)
    except FileNotFoundError:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(archive)


def archive_records(records: DataFrame, archive: str) -> DataFrame:
    """Add to ``archive`` those ``records`` that it lacks, and return the archive.

    Only the hours that the records span are compared.  New records are dealt
    by topic, hour and position, so that an hour with very many records is
    written by many tasks and a quiet one makes a single file.
    """
    spark = records.sparkSession
    start = F.floor(F.unix_seconds(as_instant(F.col("timestamp"))) / _HOUR) * _HOUR
    records = records.select(*ENVELOPE_SCHEMA.fieldNames(), start.cast("long").alias("hour"))
    span = records.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    in_span = F.col("hour").isNull() | F.col("hour").between(span["first"], span["last"])
    held = read_archive(spark, archive).where(in_span).select(*POSITION)
    place = ["topic", "hour", "partition", "offset"]
    lacking = records.join(broadcast_if_small(held), POSITION, "left_anti").repartitionByRange(*place).dropDuplicates(place)
    lacking.write.mode("append").partitionBy("topic", "hour").parquet(archive)
    return read_archive(spark, archive)
