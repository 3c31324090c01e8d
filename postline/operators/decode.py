"""Decode payloads into posts and route records by the result.

:func:`decode_posts` is one pass over the records that adds ``id``, ``text``,
``lang`` and ``reason``; every other operator here is a filter on that
``reason``.  A bad record is data with a reason, never an exception, so one
broken message cannot stop a stream - except in the strict validation mode of
:func:`require_fields`, which is asked for explicitly.

The parse is wrapped in ``explode(array(...))``: a generator is a barrier
for predicate pushdown, so a later filter on ``reason`` cannot inline
``from_json`` into itself and every payload is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions import posts as P
from postline.sources.envelope import utf8_text

_PARSED = "__post"
DECODED_COLUMNS = ["id", "text", "lang", "reason"]


def decode_posts(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse every payload and add ``id``, ``text``, ``lang`` and ``reason``.

    One row out per row in.  ``value`` is replaced by its UTF-8 text, other
    columns pass through.  ``reason`` is null for an accepted post and
    otherwise the first of ``null_payload``, ``malformed``, ``missing_id``,
    ``missing_text``, ``non_string_text``, ``id_out_of_range`` that applies;
    rejected rows have null ``id``, ``text`` and ``lang``.
    """
    passthrough = [c for c in records.columns if c not in DECODED_COLUMNS and c != value_col]
    payload = utf8_text(value_col).alias(value_col)
    parsed = records.select(*passthrough, payload).select(
        "*", F.explode(F.array(P.parse_post(F.col(value_col)))).alias(_PARSED)
    )
    post = F.col(_PARSED)
    with_reason = parsed.select(
        *passthrough,
        value_col,
        post,
        P.reason(F.col(value_col), post).alias("reason"),
    )
    accepted = F.col("reason").isNull()
    return with_reason.select(
        *passthrough,
        value_col,
        F.when(accepted, P.post_id(F.col(value_col), post)).alias("id"),
        F.when(accepted, P.string_field(post, "text")).alias("text"),
        F.when(accepted, P.string_field(post, "lang")).alias("lang"),
        "reason",
    )


def drop_malformed(decoded: DataFrame) -> DataFrame:
    """Remove records whose payload was null or failed to parse.

    Posts that parsed but have the wrong shape stay, with their reason.
    """
    reason = F.col("reason")
    return decoded.where(reason.isNull() | ~reason.isin(*P.UNPARSED))


def rejected(decoded: DataFrame) -> DataFrame:
    """Dead letters: every record that is not an accepted post."""
    return decoded.where(F.col("reason").isNotNull())


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted posts only."""
    return decoded.where(F.col("reason").isNull())


def filter_language(decoded: DataFrame, lang: str = "en") -> DataFrame:
    """Keep posts whose top-level ``lang`` is exactly ``lang``.

    Case-sensitive; a missing, null or non-string ``lang`` is dropped and
    nothing is detected from the text.
    """
    return decoded.where(F.col("lang") == F.lit(lang))


def require_fields(decoded: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Keep posts that have a top-level ``id`` and a string ``text``.

    ``on_invalid="drop"`` rejects the others.  ``on_invalid="fail"`` is a
    validation mode: the job fails at run time as soon as any row has reason
    ``missing_id``, ``missing_text`` or ``non_string_text``, so an action or a
    write returns or commits nothing.  The check runs inside the same scan
    as the output (``raise_error`` in the filter), not as a second pass.
    """
    reason = F.col("reason")
    if on_invalid == "drop":
        return decoded.where(reason.isNull())
    if on_invalid != "fail":
        raise ValueError("on_invalid must be 'drop' or 'fail'")
    message = F.concat(
        F.lit("post without usable id or text ("),
        reason,
        F.lit(") at "),
        F.coalesce(F.col("topic"), F.lit("?")) if "topic" in decoded.columns else F.lit("?"),
        F.lit("/"),
        F.coalesce(F.col("partition").cast("string"), F.lit("?")) if "partition" in decoded.columns else F.lit("?"),
        F.lit("/"),
        F.coalesce(F.col("offset").cast("string"), F.lit("?")) if "offset" in decoded.columns else F.lit("?"),
    )
    keep = (
        F.when(reason.isin(*P.WRONG_SHAPE), F.raise_error(message).cast("boolean"))
        .otherwise(reason.isNull())
    )
    return decoded.where(keep)
