"""Batch jobs against the SQL stating their results, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from frames import bag, diff, duckdb_rows, spark_rows
from postline.plans import batch
from postline.plans import result_sql as sql

CASES = {
    "message_envelope": (batch.message_envelope, sql.MESSAGE_ENVELOPE_SQL),
    "log_archive": (batch.log_archive, sql.LOG_ARCHIVE_SQL),
    "payloads": (batch.payloads, sql.PAYLOADS_SQL),
    "tokens": (batch.tokens, sql.TOKENS_SQL),
    "word_counts": (batch.word_counts, sql.WORD_COUNTS_SQL),
    "word_counts_per_second": (batch.word_counts_per_second, sql.WORD_COUNTS_PER_SECOND_SQL),
    "message_counts_per_second": (batch.message_counts_per_second, sql.MESSAGE_COUNTS_PER_SECOND_SQL),
    "sliding_word_counts": (batch.sliding_word_counts, sql.SLIDING_WORD_COUNTS_SQL),
    "window_preview": (batch.window_preview, sql.WINDOW_PREVIEW_SQL),
    "latest_committed_offsets": (batch.latest_committed_offsets, sql.LATEST_COMMITTED_OFFSETS_SQL),
    "consumer_backlog": (batch.consumer_backlog, sql.CONSUMER_BACKLOG_SQL),
    "consumer_lag_seconds": (batch.consumer_lag_seconds, sql.CONSUMER_LAG_SECONDS_SQL),
    "advance_committed_offsets": (batch.advance_committed_offsets, sql.ADVANCE_COMMITTED_OFFSETS_SQL),
    "offset_continuity_check": (batch.offset_continuity_check, sql.OFFSET_CONTINUITY_CHECK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_result_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, query = CASES[name]
    actual = job(spark, folder)
    expected = bag(duckdb_rows(folder, query))
    got = bag(spark_rows(actual))
    assert got == expected, diff(expected, got)


@pytest.mark.parametrize("name", ["sliding_word_counts", "consumer_backlog", "window_preview"])
def test_matches_result_sql_medium(spark, sf_medium, name):
    job, query = CASES[name]
    expected = bag(duckdb_rows(sf_medium, query))
    got = bag(spark_rows(job(spark, sf_medium)))
    assert got == expected, diff(expected, got)
