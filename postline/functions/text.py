"""Text expressions: cleaning a post, splitting a payload into words, rendering.

Cleaning keeps ASCII letters and the six ASCII whitespace characters, strips
those six from both ends and lower-cases - in that order.  Because only ASCII
letters survive the first step, lower-casing never depends on a locale.

Splitting follows the word count's rule of a single U+0020 separator:
leading and inner empty tokens are kept, trailing empty tokens are dropped,
an empty string gives one empty token and a string of spaces gives none.
Tabs, newlines and punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII whitespace characters: space, tab, line feed, vertical tab,
#: form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"

#: Runs of characters outside ASCII; cleaning deletes all of them.
NON_ASCII_RUN = r"[^\x00-\x7F]+"

#: The ASCII characters cleaning deletes: everything but letters and the six
#: whitespace characters (control characters, digits, punctuation, DEL).
ASCII_DELETED = "".join(
    chr(code) for code in range(128) if not (chr(code).isalpha() or chr(code) in ASCII_WHITESPACE)
)

#: Token separator: one space, nothing else.
SEPARATOR = " "


def clean_text(c: Column) -> Column:
    """Delete non-letters, strip ASCII whitespace at both ends, lower-case.

    Deleting every character outside ``[a-zA-Z \\t\\n\\x0B\\f\\r]`` is done in
    two cheap steps with the same result: one regular expression removes
    runs of non-ASCII characters (few matches, since such characters come in
    runs), then ``translate`` drops the remaining ASCII non-letters through a
    plain character map.  A single negated character class costs one regex
    replacement per deleted character, several times slower on real posts.
    """
    kept = F.translate(F.regexp_replace(c, NON_ASCII_RUN, ""), ASCII_DELETED, "")
    return F.lower(F.btrim(kept, F.lit(ASCII_WHITESPACE)))


def split_words(c: Column) -> Column:
    """Array of space-separated tokens; null for a null input.

    Trailing spaces are removed before splitting so no trailing empty token
    appears; a non-empty string of only spaces gives an empty array.
    """
    # rtrim without a trim string removes trailing U+0020 only, the separator
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR, -1))
    )


def render_line(post_id: Column, text: Column) -> Column:
    """The printed form of a post, ``(id,text)``, with no quoting."""
    return F.concat(F.lit("("), post_id.cast("string"), F.lit(","), text, F.lit(")"))
