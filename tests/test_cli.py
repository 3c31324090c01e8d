"""The command-line entry point."""

from __future__ import annotations

import pytest

from postline.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "clean_posts" in listed and "sliding_word_count_stream" in listed
    assert set(listed) == set(jobs())


def test_runs_a_job_into_a_folder(spark, sf_small, tmp_path):
    out = str(tmp_path / "backlog")
    assert main(["consumer_backlog", sf_small, out]) == 0
    assert spark.read.parquet(out).columns == ["group_id", "topic", "partition", "committed", "pending"]


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere"])
