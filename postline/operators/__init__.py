"""Table and stream transforms: every operator takes and returns a DataFrame."""

from postline.operators.counts import (
    count_messages,
    count_words,
    count_words_per_interval,
    count_words_sliding,
    drop_rare_words,
    spread_panes,
    top_words,
)
from postline.operators.decode import (
    accepted,
    decode_posts,
    drop_malformed,
    filter_language,
    rejected,
    require_fields,
)
from postline.operators.joins import broadcast_if_small, has_at_most
from postline.operators.layout import spread
from postline.operators.offsets import (
    advance_commits,
    consumer_backlog,
    consumer_time_lag,
    kafka_starting_offsets,
    latest_commits,
    log_end_offsets,
    offset_continuity,
    unread_records,
)
from postline.operators.text import normalize_text, render_records, tokenize

__all__ = [
    "accepted",
    "advance_commits",
    "broadcast_if_small",
    "consumer_backlog",
    "consumer_time_lag",
    "count_messages",
    "count_words",
    "count_words_per_interval",
    "count_words_sliding",
    "decode_posts",
    "drop_malformed",
    "drop_rare_words",
    "filter_language",
    "has_at_most",
    "kafka_starting_offsets",
    "latest_commits",
    "log_end_offsets",
    "normalize_text",
    "offset_continuity",
    "rejected",
    "render_records",
    "require_fields",
    "spread",
    "spread_panes",
    "tokenize",
    "top_words",
    "unread_records",
]
