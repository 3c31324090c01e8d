"""Text operators: normalize post text, tokenize payloads, render posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.text import clean_text, render_line, split_words
from postline.sources.envelope import utf8_text


def normalize_text(posts: DataFrame, col: str = "text") -> DataFrame:
    """Replace ``col`` by its cleaned form; every other column is kept.

    Cleaning keeps only ASCII letters and ASCII whitespace, strips that
    whitespace at both ends and lower-cases.  A text that becomes empty is
    kept.  Applying it twice changes nothing.
    """
    return posts.withColumn(col, clean_text(F.col(col)))


def tokenize(
    frame: DataFrame,
    col: str = "value",
    keep: list[str] | None = None,
    *,
    with_position: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """One row per space-separated token of ``col`` as ``word``.

    ``col`` may be binary (a raw payload) or text.  ``keep`` lists the
    columns carried onto each token row (default: none).  With
    ``with_position`` a 0-based ``pos`` is added.  ``drop_empty`` discards
    empty tokens, which the raw word count keeps as a word.
    """
    keep = list(keep or [])
    words = split_words(utf8_text(col))
    if with_position:
        out = frame.select(*keep, F.posexplode(words).alias("pos", "word"))
        out = out.withColumn("pos", F.col("pos").cast("int"))
    else:
        out = frame.select(*keep, F.explode(words).alias("word"))
    if drop_empty:
        out = out.where(F.col("word") != F.lit(""))
    return out


def render_records(posts: DataFrame) -> DataFrame:
    """The printed line ``(id,text)`` of every post, no quoting, no limit."""
    return posts.select(render_line(F.col("id"), F.col("text")).alias("line"))
