"""Record sources: the log envelope, static tables, record files and Kafka."""

from postline.sources.envelope import (
    ENVELOPE_SCHEMA,
    POSITION,
    decode_envelope,
    payloads,
    utf8_text,
)
from postline.sources.readers import (
    is_directory,
    kafka_options,
    read_kafka_stream,
    read_record_stream,
    read_records,
    read_table,
    read_table_stream,
    select_topics,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "POSITION",
    "decode_envelope",
    "is_directory",
    "kafka_options",
    "payloads",
    "read_kafka_stream",
    "read_record_stream",
    "read_records",
    "read_table",
    "read_table_stream",
    "select_topics",
    "utf8_text",
]
