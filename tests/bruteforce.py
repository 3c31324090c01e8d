"""Plain-Python statements of the decoding and cleaning rules, row by row.

Used only by the tests, as an independent check of the Spark operators on
small tables: the standard library's JSON parser in strict mode, decimals
for exact numbers, and regular expressions for cleaning and splitting.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
_JSON_SPACE = " \t\n\r"


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


_DECODER = json.JSONDecoder(parse_float=Decimal, parse_constant=_no_constants, strict=True)


def utf8(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def decode(value: bytes | None):
    """``(id, text, lang, reason)`` for one raw payload."""
    if value is None:
        return (None, None, None, "null_payload")
    s = utf8(value)
    start = len(s) - len(s.lstrip(_JSON_SPACE))
    try:
        obj, _ = _DECODER.raw_decode(s, start)
    except (ValueError, _Reject):
        return (None, None, None, "malformed")
    if not isinstance(obj, dict):
        return (None, None, None, "malformed")
    if "id" not in obj:
        return (None, None, None, "missing_id")
    if "text" not in obj:
        return (None, None, None, "missing_text")
    if not isinstance(obj["text"], str):
        return (None, None, None, "non_string_text")
    raw = obj["id"]
    if isinstance(raw, bool) or not isinstance(raw, (int, Decimal)):
        pid = 0
    else:
        if not LONG_MIN - 1 < raw < LONG_MAX + 1:
            return (None, None, None, "id_out_of_range")
        pid = int(raw) if abs(raw) >= 1 else 0
    lang = obj.get("lang")
    return (pid, obj["text"], lang if isinstance(lang, str) else None, None)


_NOT_KEPT = re.compile(r"[^a-zA-Z \t\n\x0b\f\r]")


def clean(text: str) -> str:
    return _NOT_KEPT.sub("", text).strip(" \t\n\x0b\f\r").lower()


def split_words(s: str | None) -> list[str]:
    """Java ``Pattern.split`` on a single space: trailing empty tokens dropped."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
