"""The live application: its command, its guards and its account of all records."""

from __future__ import annotations

from frames import bag
from postline import live
from postline.plans import batch, streams
from postline.streaming import drop_batch_column


def test_accounts_add_up(spark, odd_dir):
    rows = streams.live_application(spark, odd_dir).collect()
    assert all(r.arrived == r.clean + r.other_language + r.rejected for r in rows)
    assert sum(r.arrived for r in rows) == batch.payloads(spark, odd_dir).count()
    assert sum(r.clean for r in rows) == batch.english_clean_posts(spark, odd_dir).count()
    assert sum(r.rejected for r in rows) == batch.rejected_messages(spark, odd_dir).count()


def test_command_runs_until_stopped_and_goes_on(spark, sf_small, tmp_path):
    table = f"{sf_small}/feed_records.parquet"
    args = live.parser().parse_args(["--records", table, "--output", f"{tmp_path}/out", "--checkpoint", f"{tmp_path}/state"])
    for _ in range(2):  # the second start finds everything done
        query = live.start(spark, args)
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    posts = drop_batch_column(spark.read.parquet(f"{tmp_path}/out/posts"))
    assert bag(posts.collect()) == bag(batch.english_clean_posts(spark, sf_small).collect())
    arrived = spark.read.parquet(f"{tmp_path}/out/accounts").groupBy().sum("arrived").first()[0]
    assert arrived == batch.payloads(spark, sf_small).count()


def test_command_reports_arrivals(spark, sf_small, tmp_path, capsys):
    table = f"{sf_small}/feed_records.parquet"
    options = ["--topics", "posts", "--lang", "none", "--trigger", "available-now"]
    assert live.main(["--records", table, "--output", f"{tmp_path}/out", "--checkpoint", f"{tmp_path}/state", *options]) == 0
    assert "records" in capsys.readouterr().out
    posts = spark.read.parquet(f"{tmp_path}/out/posts")
    assert posts.count() == batch.clean_posts(spark, sf_small).where("topic = 'posts'").count()
