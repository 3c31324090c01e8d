"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from postline.plans import batch


def _executed(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _optimized_physical(frame) -> str:
    # the plan before adaptive execution rewrites it at run time
    return frame._jdf.queryExecution().sparkPlan().toString()


def test_sliding_counts_use_panes_not_window_copies(spark, sf_small):
    plan = _optimized_physical(batch.sliding_word_counts(spark, sf_small))
    assert "Expand" not in plan  # window() would copy every token ten times
    assert plan.count("HashAggregate") == 2  # partial + final, for panes; windows come from ordered panes
    assert "partial_count" in plan and "partial_sum" not in plan
    # pane counts move once, by word and block of time; windows are then summed without another shuffle
    prepared = _executed(batch.sliding_word_counts(spark, sf_small))
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", prepared)
    assert len(keyed) == 2, keyed  # pane partials, then pane counts by word
    assert any(re.match(r"word#\d+, block#", keys) for keys in keyed), keyed


def test_cleaning_moves_no_payload(spark, sf_small):
    assert "Exchange" not in _executed(batch.clean_posts(spark, sf_small))


def test_word_counts_combine_before_the_shuffle(spark, sf_small):
    plan = _optimized_physical(batch.word_counts(spark, sf_small))
    assert "partial_count" in plan


def test_top_words_limit_both_sides_of_the_shuffle(spark, sf_small):
    plan = _optimized_physical(batch.window_preview(spark, sf_small))
    assert plan.count("WindowGroupLimit") == 2, plan


def test_offset_jobs_never_read_payloads(spark, sf_small):
    for job in (batch.consumer_backlog, batch.consumer_lag_seconds, batch.offset_continuity_check,
                batch.latest_committed_offsets):
        plan = _executed(job(spark, sf_small))
        assert "value:binary" not in plan and "key:binary" not in plan, job.__name__


def test_resume_pushes_the_lowest_position_into_the_scan(spark, sf_small):
    plan = _executed(batch.resume_from_committed_offsets(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(offset,\d+\)", plan), plan
    assert "EqualTo(group_id,post-cleaner)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_no_python_in_any_batch_job(spark, sf_small):
    for name in batch.__all__:
        if name == "required_fields_strict":
            continue
        plan = _executed(getattr(batch, name)(spark, sf_small))
        assert "Python" not in plan, name


def test_scans_read_only_the_columns_a_job_needs(spark, sf_small):
    expected = {
        "word_counts": "struct<value:binary>",
        "reject_reason_counts": "struct<value:binary,topic:string>",
        "message_counts_per_second": "struct<timestamp:timestamp>",
        "replayed_posts": "struct<value:binary,topic:string,timestamp:timestamp>",
    }
    for name, schema in expected.items():
        plan = _executed(getattr(batch, name)(spark, sf_small))
        assert f"ReadSchema: {schema}" in plan, (name, re.findall(r"ReadSchema: \S+", plan))
