"""Time expressions: epoch-aligned interval and window ends in epoch seconds.

Window ends are reported as epoch seconds (``bigint``) so results never depend
on a session time zone.  Intervals are ``[start, end)``; a record at ``t``
epoch seconds (fractional) falls in the one-second interval ending at
``floor(t) + 1`` and, for windows of ``length`` sliding by ``slide``, in the
windows ending at ``slide * (floor(t / slide) + k)`` for ``k = 1 ..
length / slide``.  A record without a timestamp carries
1969-12-31 23:59:59.999 and so lands in the interval ending at 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def as_instant(ts: Column) -> Column:
    """``ts`` as a ``TIMESTAMP``; a ``TIMESTAMP_NTZ`` column is read in the session time zone."""
    return ts.cast("timestamp")


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(as_instant(ts))


def interval_end(ts: Column, seconds: int = 1) -> Column:
    """End, in epoch seconds, of the ``seconds``-long interval holding ``ts``."""
    # unix_seconds floors (it is -1 for 1969-12-31 23:59:59.999)
    whole = F.unix_seconds(as_instant(ts))
    if seconds == 1:
        return whole + F.lit(1).cast("bigint")
    return (F.floor(whole / F.lit(seconds)) + 1) * F.lit(seconds).cast("bigint")


def pane_end(ts: Column, slide_seconds: int) -> Column:
    """End of the slide-long pane holding ``ts``; windows are unions of panes."""
    return interval_end(ts, slide_seconds).cast("bigint")


def window_end_seconds(window: Column) -> Column:
    """Epoch seconds of a ``window`` struct's end."""
    return F.unix_seconds(window.getField("end"))


def parse_seconds(duration: str | int) -> int:
    """``"100 seconds"``, ``"2 minutes"``, ``"1 second"`` or an int, in whole seconds."""
    if isinstance(duration, int):
        return duration
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s")
    scale = {"second": 1, "sec": 1, "minute": 60, "min": 60, "hour": 3600, "day": 86400, "": 1}
    if unit not in scale:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(amount) * scale[unit]
