"""The core transform: records in, clean posts out.

decode -> drop malformed -> require id and text -> (optional language guard)
-> normalize text.  All steps are narrow column expressions, so on a table or
in a micro-batch the whole chain runs in one stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postline.operators.decode import decode_posts, drop_malformed, filter_language, require_fields
from postline.operators.text import normalize_text

POST_COLUMNS = ["topic", "partition", "offset", "id", "text"]
DEAD_LETTER_COLUMNS = ["topic", "partition", "offset", "value", "reason"]


def clean_decoded(decoded: DataFrame, lang: str | None = None, on_invalid: str = "drop") -> DataFrame:
    """Clean posts from already decoded records (all columns kept)."""
    posts = require_fields(drop_malformed(decoded), on_invalid=on_invalid)
    if lang is not None:
        posts = filter_language(posts, lang)
    return normalize_text(posts)


def clean_posts(records: DataFrame, lang: str | None = None, on_invalid: str = "drop") -> DataFrame:
    """Accepted posts with cleaned text, from raw or decoded records.

    ``lang`` switches the language guard on (off by default, as in the live
    job).  Repeated records stay repeated and texts that become empty stay.
    """
    return clean_decoded(decode_posts(records), lang=lang, on_invalid=on_invalid)
