"""Laws of the text functions and the counts, on generated and real input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce
from postline.functions.text import clean_text, split_words
from postline.plans import batch
from postline.plans.tables import feed_records

# text with the characters the rules care about: the six ASCII whitespace
# characters, other spaces, letters in and out of ASCII, digits, punctuation
_ALPHABET = st.sampled_from(list(" \t\n\x0b\f\r\xa0​　aZqé İß1#@'-.😀"))
TEXTS = st.lists(st.text(_ALPHABET, max_size=30), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(TEXTS)
def test_cleaning_matches_rules_and_is_idempotent(spark, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    once = frame.select("i", clean_text(F.col("s")).alias("c"))
    twice = once.select("i", "c", clean_text(F.col("c")).alias("cc"))
    for row in twice.collect():
        assert row.c == bruteforce.clean(texts[row.i])
        assert row.cc == row.c


@SETTINGS
@given(TEXTS)
def test_tokens_rejoin_to_the_text(spark, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    for row in frame.select("i", split_words(F.col("s")).alias("w")).collect():
        text = texts[row.i]
        assert row.w == bruteforce.split_words(text)
        if not text.endswith(" "):
            assert " ".join(row.w) == text


def test_count_laws(spark, sf_small):
    tokens = batch.tokens(spark, sf_small).count()
    records = feed_records(spark, sf_small).count()

    def total(frame):
        return frame.agg(F.sum("n")).first()[0]

    assert total(batch.word_counts(spark, sf_small)) == tokens
    assert total(batch.word_counts_per_second(spark, sf_small)) == tokens
    assert total(batch.sliding_word_counts(spark, sf_small)) == 10 * tokens
    assert total(batch.message_counts_per_second(spark, sf_small)) == records
    preview = batch.window_preview(spark, sf_small)
    assert preview.groupBy("window_end").count().where("count > 10").count() == 0


# made-up JSON posts: id of every JSON type and size, text and lang of several
# types, duplicate keys, nested look-alike keys, whitespace and trailing junk
_NUMBERS = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.integers(min_value=-(2**63), max_value=2**63 - 1).map(str),
    st.decimals(min_value=-(10**20), max_value=10**20, places=3, allow_nan=False).map(str),
    st.sampled_from(["1e3", "-2.5E2", "1e19", "9.2e18", "-0.0", "0", "1E+2", "3e-2", "1e400"]),
)
_VALUES = st.one_of(
    _NUMBERS,
    st.sampled_from(['"12"', "null", "true", "false", "[1]", '{"id":1}', '"a\\u00e9\\/b"', '"x y"', '""']),
)
_KEYS = st.sampled_from(["id", "text", "lang", "ID", "Text", "user", "full_text"])


@st.composite
def _payloads(draw):
    pairs = draw(st.lists(st.tuples(_KEYS, _VALUES), max_size=6))
    body = ",".join(f'"{k}":{v}' for k, v in pairs)
    lead = draw(st.sampled_from(["", " ", "\n\t"]))
    tail = draw(st.sampled_from(["", " ", " junk", "{}", "]"]))
    return f"{lead}{{{body}}}{tail}"


@SETTINGS
@given(st.lists(_payloads(), min_size=1, max_size=60))
def test_decoding_matches_bruteforce_on_generated_posts(spark, payloads):
    from postline.operators import decode_posts
    from postline.sources import ENVELOPE_SCHEMA

    rows = [(None, bytearray(p.encode()), "posts", 0, i, None, 0) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r.offset: (r.id, r.text, r.lang, r.reason) for r in decode_posts(frame).collect()}
    for i, payload in enumerate(payloads):
        assert got[i] == bruteforce.decode(payload.encode()), payload


def _simulate_windows(batches, length=100, slide=10):
    """Append-mode sliding windows with zero delay, batch by batch, in plain Python."""
    counts: dict = {}
    emitted = []
    mark = None
    for rows in batches:
        before = mark
        for t_us, word in rows:
            for k in range(1, length // slide + 1):
                end = slide * (t_us // (slide * 1_000_000) + k)
                if before is None or end * 1_000_000 > before:
                    counts[(end, word)] = counts.get((end, word), 0) + 1
        if rows:
            newest = max(t for t, _ in rows)
            mark = newest if mark is None else max(mark, newest)
        emitted.append({
            key: n for key, n in counts.items()
            if mark is not None and key[0] * 1_000_000 <= mark
            and (before is None or key[0] * 1_000_000 > before)
        })
    return emitted


# made-up rows: seconds within a few minutes, a small vocabulary, random batches
_ROWS = st.lists(st.tuples(st.integers(0, 400_000_000), st.sampled_from(["a", "b", "", "c d"])),
                 max_size=12)
