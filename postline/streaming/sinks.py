"""Sinks for micro-batches: idempotent folder writes and caller callbacks.

Spark's file sink is exactly-once by itself, but a ``foreachBatch`` writer is
only at-least-once: after a failure the last batch is handed over again with
the same batch id.  Writers here make that safe by giving every batch its own
sub-folder ``query_id=Q/batch_id=N`` and overwriting it, so a replayed batch
replaces its earlier (possibly partial) write instead of adding to it.

The query id is kept in the stream's checkpoint: a restart goes on in the same
folders, while a stream with a new checkpoint, whose batch ids start at 0
again, never touches what an earlier one wrote.  Reading the parent folder back
with Spark sees every batch once, with both ids as partition columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BatchFunction = Callable[[DataFrame, int], None]

QUERY_COLUMN = "query_id"
BATCH_COLUMN = "batch_id"

#: Set by Spark in the thread that runs a stream's batches.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_path(path: str, batch_id: int) -> str:
    """The sub-folder owned by one micro-batch."""
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def stream_path(frame: DataFrame, path: str) -> str:
    """The sub-folder of ``path`` owned by the stream that handed over ``frame``."""
    query = frame.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
    return f"{path.rstrip('/')}/{QUERY_COLUMN}={query or 'none'}"


def write_batch(frame: DataFrame, path: str, batch_id: int, file_format: str = "parquet") -> None:
    """Write one micro-batch so that a replay of the same batch replaces it."""
    frame.write.mode("overwrite").format(file_format).save(batch_path(stream_path(frame, path), batch_id))


@contextmanager
def stored(frame: DataFrame, path: str) -> Iterator[DataFrame]:
    """Compute ``frame`` once, into a new folder in ``path`` that is removed at the end.

    For frames with several readers: each reads only the columns it needs, and
    none of the executors' memory is taken meanwhile.
    """
    spark = frame.sparkSession
    folder = f"{path}/{uuid.uuid4().hex}"
    try:
        frame.write.parquet(folder)
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        made, files = hadoop_path(spark, folder)
        files.delete(made, True)


def idempotent_writer(path: str, file_format: str = "parquet") -> BatchFunction:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(frame: DataFrame, batch_id: int) -> None:
        write_batch(frame, path, batch_id, file_format)

    return write


def drop_batch_column(frame: DataFrame) -> DataFrame:
    """Read-back helper: remove the partition columns of stream and batch."""
    return frame.drop(QUERY_COLUMN, BATCH_COLUMN)
