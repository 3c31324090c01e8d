"""A feed that stays between runs: each run adds new posts and takes withdrawn ones out.

The feed folder holds ``posts`` (Parquet files), ``withdrawn`` (the ids of all
notices so far, so that a post replayed after its notice stays out) and
``versions`` (the files that make up the feed after each run).  A file with a
withdrawn post is replaced by a rewritten one; all others stay as they are.
Files are never deleted here: readers take those of the newest version, and a
run that breaks off changes nothing for them.  One run at a time may write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators.cleaning import POST_COLUMNS, clean_decoded
from postline.operators.feed import withdrawn_ids, without_withdrawn

_POSITION = ["topic", "partition", "offset"]
_POSTS = "topic string, partition int, offset long, id long, text string"
_VERSIONS = "version long, file string"


def _newest(spark: SparkSession, feed: str) -> tuple[int, set[str]]:
    """Number and files of the newest version; 0 and none before the first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{feed}/versions")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0, set()
    versions = spark.read.schema(_VERSIONS).parquet(f"{feed}/versions")
    newest = versions.agg(F.max("version")).first()[0] or 0
    return newest, {r.file for r in versions.where(F.col("version") == newest).collect()}


def _read(spark: SparkSession, feed: str, files: set[str]) -> DataFrame:
    return spark.read.schema(_POSTS).parquet(*(f"{feed}/posts/{name}" for name in sorted(files)))


def _write(posts: DataFrame, feed: str) -> set[str]:
    """Write posts to new files and return their names below ``posts``."""
    run = uuid.uuid4().hex
    posts.write.parquet(f"{feed}/posts/{run}")
    written = posts.sparkSession.read.schema(_POSTS).parquet(f"{feed}/posts/{run}").inputFiles()
    return {f"{run}/{name.rsplit('/', 1)[1]}" for name in written}


def read_feed(spark: SparkSession, feed: str) -> DataFrame:
    """The posts of a kept feed, as its last run left them."""
    files = _newest(spark, feed)[1]
    return _read(spark, feed, files) if files else spark.createDataFrame([], _POSTS)


def update_feed(decoded: DataFrame, feed: str) -> DataFrame:
    """Bring a kept feed up to date with decoded records, and return it.

    Records whose position the feed already holds are not added again.
    """
    spark = decoded.sparkSession
    version, files = _newest(spark, feed)
    withdrawn_ids(decoded).write.mode("append").parquet(f"{feed}/withdrawn")
    withdrawn = spark.read.schema("id long").parquet(f"{feed}/withdrawn").distinct()
    posts = without_withdrawn(clean_decoded(decoded).select(*POST_COLUMNS), withdrawn)
    if files:
        held = _read(spark, feed, files)
        posts = posts.join(held.select(*_POSITION), _POSITION, "left_anti").select(*POST_COLUMNS)
        name = F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0)
        touched = {r.file for r in held.select("id", name.alias("file")).join(withdrawn, "id", "left_semi")
                   .select("file").distinct().collect()}
        if touched:
            files = files - touched | _write(without_withdrawn(_read(spark, feed, touched), withdrawn), feed)
    files = files | _write(posts, feed)
    rows = spark.createDataFrame([(version + 1, name) for name in sorted(files)], _VERSIONS)
    rows.coalesce(1).write.mode("append").parquet(f"{feed}/versions")
    return _read(spark, feed, files)
