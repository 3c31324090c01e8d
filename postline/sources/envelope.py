"""The record envelope of a message log and its conversion to text.

A log connector hands every record over as binary ``key`` and ``value`` plus
its position (``topic``, ``partition``, ``offset``) and time (``timestamp``,
``timestampType``).  Downstream code works on text, so the first step of every
job turns the two byte columns into UTF-8 strings.  Bytes that are not valid
UTF-8 become U+FFFD instead of failing the job or leaking raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Schema of a record as a log connector delivers it.  Streams read with this
#: schema given explicitly; it is never inferred.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

#: Columns that locate a record in the log.
POSITION = ["topic", "partition", "offset"]


def utf8_text(c: Column | str) -> Column:
    """Read binary (or string) bytes as UTF-8; invalid bytes become U+FFFD.

    Null stays null and an empty value stays the empty string.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Turn the binary envelope into string ``key`` and ``value``.

    One row out per row in; position and time columns are passed through
    unchanged, and any extra columns are kept.
    """
    cols = []
    for name in records.columns:
        if name in ("key", "value"):
            cols.append(utf8_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return records.select(*cols)


def payloads(records: DataFrame) -> DataFrame:
    """Keep each record's payload as text and drop its key.

    Works on the binary envelope or on an already decoded one.  The payload is
    neither parsed nor trimmed.
    """
    return records.select(
        "topic", "partition", "offset", "timestamp", utf8_text("value").alias("value")
    )
