"""Column expressions that read a JSON post: its ``id``, ``text`` and ``lang``.

The payload is parsed once with ``from_json`` in strict mode (no single
quotes, no ``NaN``, no leading zeros, no raw control characters) into a struct
whose three fields are ``VARIANT``.  A variant keeps the JSON type of the
value, which is what the rules need:

* a missing key is a SQL null, while a JSON ``null`` is a non-null variant of
  type ``VOID`` - so "no ``text`` key" and "``text`` is null" differ;
* a numeric ``id`` is truncated toward zero, and one whose integer part does
  not fit in 64 bits is flagged instead of wrapping;
* a string, boolean, null, array or object ``id`` reads as ``0``;
* only a JSON string counts as ``text`` or ``lang``.

Only the first JSON value of the payload is read; anything after the
object's closing brace is ignored, and a repeated key counts with its last
value.  Nested keys never count.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fields read from every payload; the corrupt-record column marks bad syntax.
PARSE_SCHEMA = "id VARIANT, text VARIANT, lang VARIANT, _corrupt_record STRING"

#: Strict JSON: everything Jackson can relax is switched off.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    # any nesting and length that JSON allows
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

#: Reads an id in exponent form, or with very many digits, without rounding.
_EXACT_ID = "id DECIMAL(38,18)"
#: No number of this size or more fits in 64 bits.
_BEYOND_LONG = 1e19

#: Rejection reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
MISSING_ID = "missing_id"
MISSING_TEXT = "missing_text"
NON_STRING_TEXT = "non_string_text"
ID_OUT_OF_RANGE = "id_out_of_range"
REASONS = (NULL_PAYLOAD, MALFORMED, MISSING_ID, MISSING_TEXT, NON_STRING_TEXT, ID_OUT_OF_RANGE)

#: Reasons that mean the payload was not a JSON object at all.
UNPARSED = (NULL_PAYLOAD, MALFORMED)
#: Reasons that mean a parsed object lacks a usable id or text.
WRONG_SHAPE = (MISSING_ID, MISSING_TEXT, NON_STRING_TEXT)

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_post(payload: Column) -> Column:
    """Parse a payload string into ``struct<id, text, lang: variant, _corrupt_record>``.

    Null for a null, empty or all-whitespace payload; ``_corrupt_record`` is
    set when the payload is not one complete JSON object.
    """
    return F.from_json(payload, PARSE_SCHEMA, JSON_OPTIONS)


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric(v: Column) -> Column:
    return _variant_type(v).rlike(_NUMERIC_VARIANT)


def _long_value(v: Column, exact: Column) -> Column:
    """The whole part of a numeric variant, null beyond 64 bits.

    A variant keeps a number in exponent form, or with very many digits, as a
    double, which holds 15 digits only; ``exact`` reads it again in full.  That
    takes time and memory that grow with the exponent, so the double decides
    first whether any digit can matter.
    """
    size = F.abs(F.try_variant_get(v, "$", "double"))
    read = F.when(size < F.lit(1.0), F.lit(0).cast("bigint")).when(size < F.lit(_BEYOND_LONG), exact)
    return F.when(_variant_type(v) == F.lit("DOUBLE"), read).otherwise(F.try_variant_get(v, "$", "bigint"))


def _as_long(payload: Column, v: Column) -> Column:
    return _long_value(v, F.from_json(payload, _EXACT_ID, JSON_OPTIONS).getField("id").try_cast("bigint"))


def reason(payload: Column, parsed: Column) -> Column:
    """The first rejection reason that applies, or null for an accepted post."""
    pid, ptext = parsed.getField("id"), parsed.getField("text")
    return (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(parsed.isNull() | parsed.getField("_corrupt_record").isNotNull(), F.lit(MALFORMED))
        .when(pid.isNull(), F.lit(MISSING_ID))
        .when(ptext.isNull(), F.lit(MISSING_TEXT))
        .when(_variant_type(ptext) != F.lit("STRING"), F.lit(NON_STRING_TEXT))
        .when(_is_numeric(pid) & _as_long(payload, pid).isNull(), F.lit(ID_OUT_OF_RANGE))
    )


def post_id(payload: Column, parsed: Column) -> Column:
    """Numeric id truncated toward zero; any other JSON type reads as 0.

    Digits after the eighteenth decimal place round, so 0.999... with more
    nines reads as 1.
    """
    pid = parsed.getField("id")
    return F.when(_is_numeric(pid), _as_long(payload, pid)).otherwise(F.lit(0).cast("bigint"))


def string_field(parsed: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else null (escapes resolved)."""
    v = parsed.getField(name)
    return F.when(_variant_type(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def notice_id(payload: Column) -> Column:
    """The post id that a deletion notice names at ``delete.status.id``; null if there is no such number."""

    def read(kind: str) -> Column:
        parsed = F.from_json(payload, f"delete STRUCT<status: STRUCT<id: {kind}>>", JSON_OPTIONS)
        return parsed.getField("delete").getField("status").getField("id")

    v = read("VARIANT")
    return F.when(_is_numeric(v), _long_value(v, read("DECIMAL(38,18)").try_cast("bigint")))


def user_id(payload: Column) -> Column:
    """The id of the account that wrote a post, from its object ``user``; null if it is no number of 64 bits, or 0."""
    user = F.from_json(payload, "user STRING", JSON_OPTIONS).getField("user")
    # an object and a string that holds one read alike as text
    quoted = _variant_type(F.from_json(payload, "user VARIANT", JSON_OPTIONS).getField("user")) == F.lit("STRING")
    v = F.from_json(user, "id VARIANT", JSON_OPTIONS).getField("id")
    found = F.when(_is_numeric(v), _as_long(user, v))
    return F.when(~F.coalesce(quoted, F.lit(False)) & (found != 0), found)


def parse_spare_fields(payload: Column) -> Column:
    """The fields of a post that can hold its id or text, as variants."""
    return F.from_json(payload, "id VARIANT, id_str VARIANT, text VARIANT, full_text VARIANT", JSON_OPTIONS)


def spare_id(payload: Column, parsed: Column) -> Column:
    """``id`` if it is a number of 64 bits, else the digits of ``id_str``, else null."""
    pid, digits = parsed.getField("id"), string_field(parsed, "id_str")
    return F.coalesce(
        F.when(_is_numeric(pid), _as_long(payload, pid)),
        F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint")),
    )


def spare_text(parsed: Column) -> Column:
    """``text`` if it is a string, else ``full_text`` if that is one, else null."""
    return F.coalesce(string_field(parsed, "text"), string_field(parsed, "full_text"))


def hashtags(payload: Column) -> Column:
    """The distinct hashtags of a post's ``entities.hashtags``, A-Z in lower case; empty if there are none."""
    parsed = F.from_json(payload, "entities STRUCT<hashtags: VARIANT>", JSON_OPTIONS)
    listed = F.try_variant_get(parsed.getField("entities").getField("hashtags"), "$", "array<variant>")

    def tag(entry: Column) -> Column:
        is_text = _variant_type(F.try_variant_get(entry, "$.text", "variant")) == F.lit("STRING")
        text = F.when(is_text, F.try_variant_get(entry, "$.text", "string"))
        return F.translate(text, ascii_uppercase, ascii_lowercase)

    tags = F.array_distinct(F.array_compact(F.transform(listed, tag)))
    return F.coalesce(tags, F.array().cast("array<string>"))
