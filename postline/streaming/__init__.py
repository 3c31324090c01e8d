"""Checkpointed Structured Streaming jobs and their sinks."""

from postline.streaming.jobs import (
    ARRIVAL_TIME,
    AVAILABLE_NOW,
    INGEST_METRICS,
    LIVE_TRIGGER,
    landed_word_counts,
    observe_ingest,
    start_batch_sink,
    start_clean_and_count,
    start_clean_stream,
    start_dead_letter_stream,
    start_for_each_batch,
    start_landed_windows,
    start_late_records,
    start_pane_counts,
    start_record_stream,
    start_rendered_stream,
    start_window_counts,
    start_window_preview,
    start_window_updates,
    windowed_message_counts,
    windowed_word_counts,
)
from postline.streaming.sinks import batch_path, drop_batch_column, idempotent_writer, write_batch

__all__ = [
    "ARRIVAL_TIME",
    "AVAILABLE_NOW",
    "INGEST_METRICS",
    "LIVE_TRIGGER",
    "batch_path",
    "drop_batch_column",
    "idempotent_writer",
    "landed_word_counts",
    "start_batch_sink",
    "start_clean_and_count",
    "start_clean_stream",
    "start_dead_letter_stream",
    "start_for_each_batch",
    "start_landed_windows",
    "start_late_records",
    "observe_ingest",
    "start_pane_counts",
    "start_record_stream",
    "start_rendered_stream",
    "start_window_counts",
    "start_window_preview",
    "start_window_updates",
    "windowed_message_counts",
    "windowed_word_counts",
    "write_batch",
]
