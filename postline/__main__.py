"""Run one job over a folder of tables and write its result.

    python -m postline clean_posts /data/log-export /data/out/clean_posts
    PYTHONPATH=. spark-submit --master yarn postline/__main__.py sliding_word_counts /data/log-export /data/out/windows

The result is written as Parquet (or ``--format``) to the output folder; the
job's own outputs (dead letters, checkpoints, stream folders) go under the
session's ``spark.checkpoint.dir``.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postline.plans import batch, streams

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every ready-made job, by name."""
    found: dict[str, Job] = {}
    for module in (batch, streams):
        for name in getattr(module, "__all__", []):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding feed_records, offset_commits, topic_partitions")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"postline-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
