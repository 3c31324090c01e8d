"""Run the live application from the command line until it is stopped.

    PYTHONPATH=. spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 postline/live.py \\
        --brokers broker1:9092,broker2:9092 --topics posts posts-replay \\
        --output /data/live --checkpoint /data/live-checkpoint

Every second, new records are read once and become clean posts, dead letters,
word counts and an account of what arrived; a second query adds the word counts
up to windows.  Each output has a folder of its own under ``--output``.  Started again with the same checkpoint, the application
goes on where it stopped.  ``--records`` reads a folder of record files instead
of Kafka.
"""

from __future__ import annotations

import argparse
import signal
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postline.sources import read_kafka_stream, read_table_stream, select_topics
from postline.streaming import (
    AVAILABLE_NOW, INGEST_METRICS, LIVE_TRIGGER, start_clean_and_count, start_landed_windows,
)

REPORT_SECONDS = 10


def parser() -> argparse.ArgumentParser:
    found = argparse.ArgumentParser(prog="postline.live", description=__doc__.splitlines()[0])
    source = found.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka brokers, host:port with commas between them")
    source.add_argument("--records", help="folder of record files")
    found.add_argument("--topics", nargs="+", help="topics to read (with --records, all by default)")
    found.add_argument("--starting-offsets", default="latest", help="where a new checkpoint starts in Kafka (default latest)")
    found.add_argument("--output", required=True, help="folder for posts, dead_letters, windows and accounts")
    found.add_argument("--checkpoint", required=True, help="folder for offsets and window state")
    found.add_argument("--trigger", default=LIVE_TRIGGER, help="time between batches, or available-now (default 1 second)")
    found.add_argument("--max-offsets", type=int, help="records of Kafka in one batch, at most (default no limit)")
    found.add_argument("--max-files", type=int, help="record files in one batch, at most (default no limit)")
    found.add_argument("--lang", default="en", help="language of the posts to keep, or none for all (default en)")
    found.add_argument("--on-invalid", choices=["drop", "fail"], default="drop", help="what a post without id or text does")
    return found


def read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.brokers:
        return read_kafka_stream(spark, args.brokers, args.topics or [], starting_offsets=args.starting_offsets,
                                 max_offsets_per_trigger=args.max_offsets)
    records = read_table_stream(spark, args.records, max_files_per_trigger=args.max_files)
    return select_topics(records, args.topics) if args.topics else records


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the query that reads the log, as the arguments describe it."""
    out = args.output.rstrip("/")
    return start_clean_and_count(
        read_source(spark, args),
        f"{out}/posts",
        f"{out}/dead_letters",
        args.checkpoint,
        accounts_path=f"{out}/accounts",
        lang=None if args.lang == "none" else args.lang,
        on_invalid=args.on_invalid,
        trigger=args.trigger,
    )


def start_windows(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the query that adds the landed word counts up to windows."""
    checkpoint = args.checkpoint.rstrip("/")
    return start_landed_windows(spark, checkpoint, f"{args.output.rstrip('/')}/windows", f"{checkpoint}/windows",
                                trigger=args.trigger)


def arrivals(query: StreamingQuery) -> str | None:
    """One line on the records of the newest batch; None before the first one."""
    progress = query.lastProgress
    seen = progress and progress.observedMetrics.get(INGEST_METRICS)
    return f"batch {progress.batchId}: {seen['records']} records, {seen['null_payloads']} without payload" if seen else None


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName("postline-live").getOrCreate()
    before = signal.signal(signal.SIGTERM, signal.default_int_handler)
    running = [start(spark, args)]
    try:
        if args.trigger != AVAILABLE_NOW:
            running.append(start_windows(spark, args))
        # a query that fails raises its error here, and the other one is stopped too
        while not any(query.awaitTermination(REPORT_SECONDS / len(running)) for query in running):
            print(arrivals(running[0]) or "no records yet", flush=True)
        print(arrivals(running[0]) or "no records", flush=True)
        if args.trigger == AVAILABLE_NOW:
            running.append(start_windows(spark, args))
            running[1].awaitTermination()
    except KeyboardInterrupt:
        pass
    finally:
        for query in running:
            query.stop()
        signal.signal(signal.SIGTERM, before)
    return 0


if __name__ == "__main__":
    sys.exit(main())
