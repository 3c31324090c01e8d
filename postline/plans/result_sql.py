"""DuckDB SQL stating the result of every job that SQL can state exactly.

Each constant is a DuckDB query over the tables registered as views under
their names (``feed_records``, ``offset_commits``, ``topic_partitions``).  The
tests run them and compare with the Spark jobs of the same name.  Jobs that
parse JSON have no entry: their rules (strict syntax, last duplicate key
wins, trailing text ignored, 64-bit range) are checked against a brute-force
decoder in the tests instead.
"""

# Payload bytes as UTF-8 text.  A byte that can never occur in UTF-8 (0xFE,
# 0xFF) and a multi-byte sequence cut off by the end of the payload each
# become one U+FFFD.
_RECORDS = r"""
records AS (
  SELECT key, topic, "partition", "offset", "timestamp", timestampType,
    CASE WHEN value IS NULL THEN NULL ELSE coalesce(try(decode(value)),
      decode(unhex(replace(regexp_replace(replace(replace(
        regexp_replace(hex(value), '([0-9A-F]{2})', ' \1', 'g'),
        ' FF', ' EFBFBD'), ' FE', ' EFBFBD'),
        ' ([CD][0-9A-F]|E[0-9A-F]( [89AB][0-9A-F])?|F[0-4]( [89AB][0-9A-F]){0,2})$', ' EFBFBD'),
        ' ', '')))) END AS value
  FROM feed_records
)"""

# Tokens of the raw payload: split at U+0020, trailing empty tokens dropped.
_WORDS = r"""
split AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM records WHERE value IS NOT NULL
),
words AS (
  SELECT topic, "partition", "offset", "timestamp",
         unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos
  FROM split
)"""

# Sliding windows of 100 s every 10 s: each token counts in ten windows.
_SLIDING = r"""
sliding AS (
  SELECT (floor(epoch_us("timestamp") / 10000000)::BIGINT + k) * 10 AS window_end,
         word, count(*) AS n
  FROM words, range(1, 11) r(k)
  GROUP BY 1, 2
)"""

_MAX_TS = 'SELECT max(epoch_us("timestamp")) FROM feed_records'

MESSAGE_ENVELOPE_SQL = f"""
WITH {_RECORDS}
SELECT CASE WHEN key IS NULL THEN NULL ELSE coalesce(try(decode(key)), '?') END AS key,
       value, topic, "partition", "offset", "timestamp", timestampType
FROM records
"""

# The archive holds each position of the log once, under the start of its UTC hour.
LOG_ARCHIVE_SQL = f"""
WITH {_RECORDS}
SELECT DISTINCT topic, "partition", "offset", floor(epoch_us("timestamp") / 3600000000)::BIGINT * 3600 AS hour,
       CASE WHEN key IS NULL THEN NULL ELSE coalesce(try(decode(key)), '?') END AS key,
       value, "timestamp", timestampType
FROM records
"""

PAYLOADS_SQL = f"""
WITH {_RECORDS}
SELECT topic, "partition", "offset", "timestamp", value FROM records
"""

TOKENS_SQL = f"""
WITH {_RECORDS}, {_WORDS}
SELECT topic, "partition", "offset", pos::INTEGER AS pos, word FROM words
"""

WORD_COUNTS_SQL = f"""
WITH {_RECORDS}, {_WORDS}
SELECT word, count(*) AS n FROM words GROUP BY word
"""

WORD_COUNTS_PER_SECOND_SQL = f"""
WITH {_RECORDS}, {_WORDS}
SELECT floor(epoch_us("timestamp") / 1000000)::BIGINT + 1 AS window_end, word, count(*) AS n
FROM words GROUP BY 1, 2
"""

MESSAGE_COUNTS_PER_SECOND_SQL = """
SELECT floor(epoch_us("timestamp") / 1000000)::BIGINT + 1 AS window_end, count(*) AS n
FROM feed_records GROUP BY 1
"""

SLIDING_WORD_COUNTS_SQL = f"""
WITH {_RECORDS}, {_WORDS}, {_SLIDING}
SELECT window_end, word, n FROM sliding
"""

WINDOW_PREVIEW_SQL = f"""
WITH {_RECORDS}, {_WORDS}, {_SLIDING}
SELECT window_end, word, n,
       row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word)::INTEGER AS rank
FROM sliding
QUALIFY rank <= 10
"""

# Streamed windows in append mode with zero watermark delay: only windows
# whose end is at or before the greatest record timestamp are emitted.
CLOSED_SLIDING_WORD_COUNTS_SQL = f"""
WITH {_RECORDS}, {_WORDS}, {_SLIDING}
SELECT window_end, word, n FROM sliding
WHERE window_end * 1000000 <= ({_MAX_TS})
"""

CLOSED_WINDOW_PREVIEW_SQL = f"""
WITH {_RECORDS}, {_WORDS}, {_SLIDING}
SELECT window_end, word, n,
       row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word)::INTEGER AS rank
FROM sliding
WHERE window_end * 1000000 <= ({_MAX_TS})
QUALIFY rank <= 10
"""

CLOSED_WORD_COUNTS_PER_SECOND_SQL = f"""
WITH {_RECORDS}, {_WORDS}
SELECT * FROM (
  SELECT floor(epoch_us("timestamp") / 1000000)::BIGINT + 1 AS window_end, word, count(*) AS n
  FROM words GROUP BY 1, 2)
WHERE window_end * 1000000 <= ({_MAX_TS})
"""

CLOSED_MESSAGE_COUNTS_PER_SECOND_SQL = f"""
SELECT * FROM (
  SELECT floor(epoch_us("timestamp") / 1000000)::BIGINT + 1 AS window_end, count(*) AS n
  FROM feed_records GROUP BY 1)
WHERE window_end * 1000000 <= ({_MAX_TS})
"""

POSTS_TOPIC_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT CASE WHEN key IS NULL THEN NULL ELSE coalesce(try(decode(key)), '?') END AS key,
       value, topic, "partition", "offset", "timestamp", timestampType
FROM records WHERE topic IN ('posts')
"""

_LATEST = """
latest AS (
  SELECT group_id, topic, "partition", next_offset, commit_time FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY commit_time DESC, next_offset DESC) = 1
)"""

LATEST_COMMITTED_OFFSETS_SQL = f"""
WITH {_LATEST}
SELECT group_id, topic, "partition", next_offset, commit_time FROM latest
"""

CONSUMER_BACKLOG_SQL = f"""
WITH {_LATEST},
offsets AS (SELECT DISTINCT topic, "partition", "offset" FROM feed_records)
SELECT l.group_id, l.topic, l."partition", l.next_offset AS committed,
       count(o."offset") AS pending
FROM latest l LEFT JOIN offsets o
  ON o.topic = l.topic AND o."partition" = l."partition" AND o."offset" >= l.next_offset
GROUP BY 1, 2, 3, 4
"""

ADVANCE_COMMITTED_OFFSETS_SQL = f"""
WITH {_LATEST},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM feed_records GROUP BY 1, 2)
SELECT l.group_id, l.topic, l."partition", l.next_offset AS previous_offset, e.end_offset,
       CASE WHEN e.end_offset IS NULL THEN l.next_offset
            ELSE greatest(l.next_offset, e.end_offset) END AS next_offset,
       coalesce(e.end_offset > l.next_offset, false) AS advanced
FROM latest l LEFT JOIN ends e USING (topic, "partition")
"""

OFFSET_CONTINUITY_CHECK_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS copies FROM feed_records GROUP BY 1, 2, 3
)
SELECT p.topic, p."partition", min(p."offset") AS first_offset, max(p."offset") AS last_offset,
       count(*) AS records, (sum(p.copies) - count(*))::BIGINT AS repeated,
       (max(p."offset") - min(p."offset") + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (WHERE p."offset" < t.log_start_offset) AS before_log_start
FROM per_offset p LEFT JOIN topic_partitions t USING (topic, "partition")
GROUP BY 1, 2
"""

CONSUMER_LAG_SECONDS_SQL = f"""
WITH {_LATEST},
consumed AS (
  SELECT l.group_id, l.topic, l."partition", arg_max(r."timestamp", r."offset") AS t
  FROM latest l JOIN feed_records r
    ON r.topic = l.topic AND r."partition" = l."partition" AND r."offset" < l.next_offset
  GROUP BY 1, 2, 3
),
ends AS (
  SELECT topic, "partition", max("offset") AS last_offset, max("timestamp") AS newest_time
  FROM feed_records GROUP BY 1, 2
)
SELECT l.group_id, l.topic, l."partition", l.next_offset AS committed,
       c.t AS consumed_time, e.newest_time,
       CASE WHEN l.next_offset > e.last_offset THEN 0.0
            ELSE (epoch_us(e.newest_time) - epoch_us(c.t)) / 1000000.0 END AS lag_seconds
FROM latest l
LEFT JOIN consumed c ON c.group_id = l.group_id AND c.topic = l.topic AND c."partition" = l."partition"
LEFT JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
"""
