"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that is ever broadcast.  Rows joined this way are
#: narrow (a few ids and offsets), so the bound keeps a broadcast well
#: under the default 8 GB hard limit and near a few tens of MB.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(frame: DataFrame, max_rows: int) -> bool:
    """True when ``frame`` has at most ``max_rows`` rows.

    Runs a small job that stops reading after ``max_rows + 1`` rows.
    """
    return frame.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(frame: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``frame`` for broadcast only when its row count is proven small.

    Otherwise the frame is returned unchanged and Spark plans a shuffle join
    (with adaptive skew handling), which is correct at any size.
    """
    if has_at_most(frame, max_rows):
        return F.broadcast(frame)
    return frame
