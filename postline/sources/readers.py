"""Readers for the record log: static tables, landed record files and Kafka.

All readers return the binary envelope of :data:`ENVELOPE_SCHEMA`; callers pass
the result through :func:`postline.sources.envelope.decode_envelope` or the
operators, which decode what they need.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.sources.envelope import ENVELOPE_SCHEMA


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table (a file or a folder of files)."""
    return spark.read.parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a static table of log records in the envelope schema.

    The schema is given, so Parquet only reads the listed columns and a
    missing column fails loudly instead of being inferred.
    """
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_record_stream(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    file_glob: str | None = None,
) -> DataFrame:
    """Treat a landing folder of record files as a stream.

    The envelope schema is given explicitly and never inferred.  The file
    source remembers in the query checkpoint which files it has read, so every
    file is read once across restarts, and files added later arrive in later
    micro-batches.  ``file_glob`` keeps only matching file names (for a folder
    shared with other tables); ``max_files_per_trigger`` bounds one batch.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(file_format)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (local, HDFS, object store).

    Raises ``FileNotFoundError`` when nothing exists at ``path``.  Where the
    session has no JVM gateway (Spark Connect) a path is taken to be a
    folder, the usual layout of a table.
    """
    try:
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    except Exception:
        return True
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(jvm_path).isDirectory()


def read_table_stream(spark: SparkSession, table_path: str, **options) -> DataFrame:
    """Stream the record files of one table, stored as a folder or as one file.

    A folder (the usual layout of a Spark table) is the landing folder
    itself; a single file is streamed from its parent folder, keeping only
    that file name.  A missing path fails at once instead of streaming
    nothing.
    """
    if is_directory(spark, table_path):
        return read_record_stream(spark, table_path, **options)
    parent, _, name = table_path.rstrip("/").rpartition("/")
    return read_record_stream(spark, parent or ".", file_glob=name, **options)


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str],
    *,
    group_id_prefix: str = "postline",
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for Spark's Kafka source that subscribe to ``topics``.

    Offsets are tracked in the stream checkpoint, not in the consumer group;
    the group id prefix only names the consumer for the brokers.
    ``min_partitions`` splits large Kafka partitions over more tasks and
    ``max_offsets_per_trigger`` bounds one micro-batch.  ``starting_offsets``
    is ``"latest"``, ``"earliest"`` or a JSON map of positions, such as the one
    :func:`postline.operators.kafka_starting_offsets` builds from a consumer
    group's commits.

    A stream fails when the log has expired offsets it has not read yet;
    ``fail_on_data_loss=False`` skips them instead.
    """
    if not topics:
        raise ValueError("at least one topic is required")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "groupIdPrefix": group_id_prefix,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "includeHeaders": "false",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options
) -> DataFrame:
    """Subscribe to Kafka topics and return the record envelope.

    Needs the ``spark-sql-kafka-0-10`` package on the classpath.  The Kafka
    source already yields the envelope columns; they are selected in the
    envelope order so the rest of the library sees the same frame as from a
    file source.
    """
    frame = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topics, **options)
    ).load()
    return frame.select(*[f.name for f in ENVELOPE_SCHEMA.fields])


def select_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Keep the records of the listed topics; names match exactly.

    On a file source this filter is pushed into the scan; on Kafka the same
    list goes into ``subscribe``.
    """
    names = list(topics)
    if not names:
        raise ValueError("at least one topic is required")
    return records.where(F.col("topic").isin(names))
