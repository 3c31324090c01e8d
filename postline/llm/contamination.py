"""Benchmark decontamination with a distributed positional inverted index.

Each part of the corpus gets its own index: for every term the ascending
positions at which it stands.  The parts are stored once in the shared folder
and then answer any number of test items.  A phrase is looked up from its
rarest term: the positions of that term, moved to where the phrase would
start, are intersected with the moved positions of the next rarer term, and so
on, until none is left or all terms agree.  Allowing each term to stand a few
words off its place gives proximity matches by the same steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.spans import NOT_ALPHANUMERIC, byte_slices, hash_words, split_words
from postline.llm.tables import benchmark, documents, stored

WINDOW = 13
#: a text is contaminated when at least one word in so many is hit
HIT_SHARE = 20
#: text in one part of the index, about; indexing takes some thirty times as much memory
INDEX_BYTES = 2 << 20
#: words of test items that are looked up in one pass over the index
BLOCK_WORDS = 1 << 20


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positional index of ``docs`` (doc_id, text); other columns are ignored.

    A row is one part of the corpus: its texts (``doc_ids``, ``n_words``), its
    ``terms`` as ascending hashes, how many ``postings`` each has, and the
    ``gaps`` between their positions, term by term.  Between two texts one
    position stays free, so no phrase reaches from one into the next.  Null
    texts have no words.
    """
    rows = docs.select("doc_id", "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", INDEX_BYTES):
                words = split_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                hashes = hash_words(words).view(np.int64)
                order = np.argsort(hashes, kind="stable")
                positions = (np.arange(len(hashes)) + words.texts())[order]
                hashes = hashes[order]
                firsts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                terms, postings = hashes[firsts], np.diff(firsts, append=len(hashes))
                gaps = np.diff(positions, prepend=0)
                gaps[firsts] = positions[firsts]
                columns = [part.column("doc_id"), *map(pa.array, (np.diff(words.first), terms, postings, gaps.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), *(pa.ListArray.from_arrays([0, len(c)], c) for c in columns)],
                    ["part", "doc_ids", "n_words", "terms", "postings", "gaps"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"part string, doc_ids array<{kind}>, n_words array<long>, terms array<long>, "
        "postings array<long>, gaps array<int>"
    )
    return stored(rows.mapInArrow(index, schema), "postings", large_rows=True)


def item_windows(texts: list[str | None], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The term hashes of all windows, a row each, and the item of each window.

    An item of fewer than ``length`` words, but not none, is one window; zeros
    fill its row.
    """
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    hashes = hash_words(words)
    rows, items = [np.zeros((0, length), np.uint64)], []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if b - a >= length:
            rows.append(np.lib.stride_tricks.sliding_window_view(hashes[a:b], length))
        elif b > a:
            rows.append(np.pad(hashes[a:b], (0, length - (b - a)))[None])
        items += [i] * max(b - a - length + 1, int(b > a))
    return np.vstack(rows).view(np.int64), np.array(items, np.int64)


def distinct_windows(windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window once, with its items: those of window ``i`` are ``items[first[i]:first[i + 1]]``."""
    if not len(windows):
        return windows, np.zeros(1, np.int64), items
    distinct, number = np.unique(windows, axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([number.ravel(), items]), axis=0)
    return distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]


def find_windows(
    terms: np.ndarray, postings: np.ndarray, positions: np.ndarray, windows: np.ndarray, slop: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows occur in one part: window numbers, start positions, and which are exact.

    ``slop`` is how many words each term may stand away from its place, as seen
    from the window's rarest term.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    if not len(terms) or not len(windows):
        return none
    place = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    used = windows != 0
    count = np.where(terms[place] == windows, postings[place], 0)
    count = np.where(used, count, np.iinfo(np.int64).max)
    known = np.flatnonzero(count.min(1) > 0)
    if not len(known):
        return none
    by_rarity = np.argsort(count[known], axis=1, kind="stable")
    first = np.concatenate([[0], np.cumsum(postings)])
    span = int(positions.max()) + 2 * (slop + windows.shape[1]) + 2
    keys = np.repeat(np.arange(len(terms)), postings) * span + positions + slop + windows.shape[1]
    rarest = by_rarity[:, 0]
    term = place[known, rarest]
    n = postings[term]
    row = np.repeat(np.arange(len(known)), n)
    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    start = positions[first[term][row] + within] - rarest[row]
    exact = np.ones(len(row), bool)
    for k in range(1, windows.shape[1]):
        offset = by_rarity[row, k]
        checked = used[known[row], offset]
        wanted = place[known[row], offset] * span + start + offset + slop + windows.shape[1]
        near = keys[np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)]
        hit = ~checked | ((near >= wanted - slop) & (near <= wanted + slop))
        if slop:
            exact &= ~checked | (keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted)
        row, start, exact = row[hit], start[hit], exact[hit]
    return known[row], start, exact


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Test items in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "") // 5 + 1
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Occurrences of the windows of ``items`` (item_id, text) in the indexed texts.

    Returns ``part`` and ``place`` of the text in the index, ``doc_id``,
    ``item_id``, the covered words ``first_word`` to ``end_word`` (exclusive)
    and ``exact``, which is false for a proximity match.  Windows that follow
    each other directly make one row.  Items are looked up in blocks; each
    block reads the index once.
    """
    spark = index.sparkSession
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"part string, place long, doc_id {kind}, item_id {item_kind}, first_word long, end_word long, exact boolean"
    )
    found = None
    for ids, texts in _blocks(items):
        windows, first, owner = distinct_windows(*item_windows(texts, window))
        shared = spark.sparkContext.broadcast((windows, first, owner, ids))  # BLOCK_WORDS windows at most, or one item

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows, first, owner, ids = shared.value
            n_items = np.diff(first)
            lengths = (windows != 0).sum(1)
            for batch in batches:
                for i in range(len(batch)):
                    n_words, terms, postings, gaps = (
                        batch.column(name)[i].values.to_numpy() for name in ("n_words", "terms", "postings", "gaps")
                    )
                    running = np.cumsum(gaps, dtype=np.int64)
                    firsts = np.cumsum(postings) - postings
                    positions = running - np.repeat(running[firsts] - gaps[firsts], postings)
                    number, start, exact = find_windows(terms, postings, positions, windows, slop)
                    begin = np.cumsum(n_words + 1) - n_words - 1
                    place = np.searchsorted(begin, np.maximum(start, 0), "right") - 1
                    low = np.maximum(start - begin[place], 0) if len(start) else start
                    high = np.minimum(low + lengths[number], n_words[place]) if len(start) else start
                    # a window that several items share was looked up once
                    n = n_items[number]
                    match = np.repeat(np.arange(len(number)), n)
                    item = owner[np.repeat(first[number] - np.cumsum(n) + n, n) + np.arange(len(match))]
                    place, low, high, exact = (x[match] for x in (place, low, high, exact))
                    order = np.lexsort((low, exact, item, place))
                    place, item, low, high, exact = (x[order] for x in (place, item, low, high, exact))
                    new = np.ones(len(order), bool)
                    new[1:] = (np.diff(place) != 0) | (np.diff(item) != 0) | (exact[1:] != exact[:-1]) | (low[1:] > high[:-1])
                    at = np.flatnonzero(new)
                    last = np.append(at[1:], len(order))[: len(at)] - 1
                    docs = batch.column("doc_ids")[i].values
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch.column("part")[i].as_py()] * len(at), pa.string()),
                            pa.array(place[at]), docs.take(pa.array(place[at])),
                            pa.array([ids[k] for k in item[at]], batch_type), pa.array(low[at]), pa.array(high[last]),
                            pa.array(exact[at]),
                        ],
                        ["part", "place", "doc_id", "item_id", "first_word", "end_word", "exact"],
                    )

        batch_type = {"bigint": pa.int64(), "int": pa.int32()}.get(item_kind, pa.string())
        part = index.mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per text of ``docs``: which test items it repeats, and how much of it they cover.

    Columns: doc_id, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``items`` (sorted ids as strings) and ``contaminated``, true when at least
    one word in ``HIT_SHARE`` is hit.  Null and empty texts, and items without
    words, match nothing; rows that repeat an id are judged each for itself.
    """
    index = build_index(docs)
    texts = index.select("part", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "text")).select(
        "part", F.col("place").cast("long").alias("place"), F.col("text.doc_ids").alias("doc_id"), "text.n_words"
    )
    hits = (
        find_items(index, items, window)
        .groupBy("part", "place")
        .agg(
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
            F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias("spans"),
        )
    )
    union = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.end_word - F.greatest(s.first_word, a.end))).alias("n"),
            F.greatest(a.end, s.end_word).alias("end"),
        ),
        lambda a: a.n,
    )
    n_hit = F.coalesce(union, F.lit(0)).cast("long")
    return (
        texts.join(hits, ["part", "place"], "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats benchmark items, with a digest of their ids."""
    found = contamination(documents(spark, folder), benchmark(spark, folder))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
