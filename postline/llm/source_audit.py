"""Which sources of a language write unlike the others, and by which words.

Every word becomes a digest of 64 bits.  Counting moves digests only, from one
table of word counts in which each digest stands next to its word; Parquet
leaves the words unread until they are needed.  That is twice: the least and
the greatest word of every frequent digest tell whether words share it, in which
case they are counted apart, and the few words of the result get their text
back.

Two sources are compared by the triangular discrimination of their smoothed word
shares, in whole billionths, so results are exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.spans import Words, byte_slices, hash_words, split_words
from postline.llm.tables import documents, stored
from postline.operators.joins import broadcast_if_small

#: a word counts in a language when at least so many of its documents have it
MIN_DOCS = 10
TOP_TERMS = 10
#: added to every count
SMOOTHING = 2
#: digests that are broadcast, at most (tens of MB)
BROADCAST_TERMS = 1_000_000

_COUNT_BYTES = 16 << 20
_CELLS = 1 << 20
_NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class Language:
    """The sources of a language, how many counted words each holds, and how many different ones there are."""

    sources: list[str]
    sizes: np.ndarray
    n_terms: int


def _digests(terms: pa.Array, bits: int) -> np.ndarray:
    _, offsets, data = terms.buffers()
    at = np.frombuffer(offsets, np.int64)[terms.offset : terms.offset + len(terms) + 1]
    words = Words(np.frombuffer(data, np.uint8), at[:-1], at[1:], np.array([0, len(terms)]))
    return (hash_words(words) >> np.uint64(64 - bits)).view(np.int64)


def count_terms(docs: DataFrame, bits: int = 64) -> DataFrame:
    """Word counts of ``docs`` (lang, source, text), each summed over a slice of the table.

    Columns: lang, source, ``digest`` and ``term`` of the word, ``n`` and
    ``n_docs``.  Words are runs of letters and non-ASCII characters; A-Z count as
    a-z.  Nulls count as ''.  ``bits`` sets how wide digests are.
    """
    rows = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", _COUNT_BYTES):
                words = split_words(part.column("text"), _NOT_LETTERS, lower=True)
                if not len(words.starts):
                    continue
                ends = np.cumsum(np.concatenate([[0], words.ends - words.starts]))
                letters = words.data[~_NOT_LETTERS[words.data]]
                tokens = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
                coded = tokens.dictionary_encode()
                terms, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
                keys: dict[tuple[str, str], int] = {}
                origins = zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)
                group = np.array([keys.setdefault(origin, len(keys)) for origin in origins])
                shown = np.zeros(len(keys), np.int64)  # a row of each group
                shown[group] = np.arange(len(group))
                pairs, n = np.unique(words.texts() * len(terms) + codes, return_counts=True)
                places = group[pairs // len(terms)] * len(terms) + pairs % len(terms)
                order = np.argsort(places, kind="stable")
                found, first, n_docs = np.unique(places[order], return_index=True, return_counts=True)
                row, term = pa.array(shown[found // len(terms)]), found % len(terms)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang").take(row), part.column("source").take(row), pa.array(_digests(terms, bits)[term]),
                        terms.take(pa.array(term)).cast(pa.string()), pa.array(np.add.reduceat(n[order], first)), pa.array(n_docs),
                    ],
                    ["lang", "source", "digest", "term", "n", "n_docs"],
                )

    return rows.mapInArrow(count, "lang string, source string, digest long, term string, n long, n_docs long")


def frequent_terms(counts: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """The words that at least ``min_docs`` documents of a language have, and the text of their digests.

    The first table has a row per word: lang, ``digest``, ``own`` (null unless
    other words have the digest too) and ``sources``, its count in each source
    that has it.  The second one holds ``digest`` and ``term``.
    """
    seen = counts.groupBy("lang", "digest").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    seen = stored(seen.select("lang", "digest"), "frequent-digests")
    frequent = counts.join(broadcast_if_small(seen, BROADCAST_TERMS), ["lang", "digest"], "left_semi")
    texts = stored(frequent.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "digest-terms")
    shared = broadcast_if_small(texts.where("term < last").select("digest", F.lit(True).alias("shared")))
    own = F.when(F.col("shared"), F.col("term")).alias("own")
    by_source = (
        frequent.join(shared, "digest", "left").select("lang", "source", "digest", own, "n", "n_docs")
        .groupBy("lang", "source", "digest", "own").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )
    terms = by_source.groupBy("lang", "digest", "own").agg(
        F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept = stored(terms.where(F.col("n_docs") >= min_docs).drop("n_docs"), "frequent-terms")
    return kept, texts.select("digest", "term")


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``part / whole`` in billionths, rounded down, by long division in steps that fit 64 bits."""
    value, rest = np.divmod(part, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        value = value * 1000 + more
    return value


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(terms: DataFrame, languages: dict[str, Language], top: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, summed or picked within each task.

    A row with ``other`` is part of the difference between ``source`` and that
    one; a row without it is a word that ``source`` uses more than its language
    does, among the ``top`` of its batch.  Equal values all stay.
    """
    shared = terms.sparkSession.sparkContext.broadcast(languages)  # a name and a number for each source
    names = ["lang", "source", "other", "digest", "own", "value"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        numbers = {lang: {source: i for i, source in enumerate(x.sources)} for lang, x in known.items()}
        sums = {lang: np.zeros((len(x.sources), len(x.sources)), np.int64) for lang, x in known.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                size, rows = known[lang], np.flatnonzero(langs == lang)
                step = max(1, _CELLS // len(size.sources))
                for low in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[low : low + step]))
                    listed = part.column("sources")
                    counts = np.zeros((len(part), len(size.sources)), np.int64)
                    row = np.repeat(np.arange(len(part)), listed.value_lengths().to_numpy())
                    entries = listed.flatten()
                    column = [numbers[lang][source] for source in entries.field("source").to_pylist()]
                    counts[row, column] = entries.field("n").to_numpy()
                    p = 1 + share(counts + SMOOTHING, size.sizes + SMOOTHING * size.n_terms)
                    whole = 1 + share(counts.sum(1) + SMOOTHING, size.sizes.sum(keepdims=True) + SMOOTHING * size.n_terms)
                    for i in range(len(size.sources)):
                        sums[lang][i] += divergence(p[:, i : i + 1], p).sum(0)
                        more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > whole))
                        value = divergence(p[more, i], whole[more])
                        if len(more) > top:
                            high = value >= np.partition(value, len(value) - top)[len(value) - top]
                            more, value = more[high], value[high]
                        picked = part.take(pa.array(more))
                        none = pa.nulls(len(more), pa.string())
                        source = pa.array([size.sources[i]] * len(more), pa.string())
                        yield pa.RecordBatch.from_arrays(
                            [picked.column("lang"), source, none, picked.column("digest"), picked.column("own"), pa.array(value)], names
                        )
        for lang, total in sums.items():
            a, b = np.nonzero(total)
            sources, n = pa.array(known[lang].sources, pa.string()), len(a)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()), sources.take(pa.array(a)), sources.take(pa.array(b)),
                    pa.nulls(n, pa.int64()), pa.nulls(n, pa.string()), pa.array(total[a, b]),
                ],
                names,
            )

    return terms.mapInArrow(compare, "lang string, source string, other string, digest long, own string, value long")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, bits: int = 64) -> DataFrame:
    """How far the sources of each language in ``docs`` (text, lang, source) differ, and by which words.

    Only words in at least ``min_docs`` documents of the language count.  Rows of
    ``part`` 'pair' give each other source of the language as ``item`` and its
    difference as ``value``; those of part 'term' the ``top`` words that the
    source uses more than its language does.  ``rank`` counts from 1 for each
    source and part, greatest value first, then by item.  Null texts, languages
    and sources count as ''; each row is a document of its own.
    """
    counts = stored(count_terms(docs, bits), "term-counts")
    terms, texts = frequent_terms(counts, min_docs)
    sizes = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = stored(groups.join(sizes, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")), "sources")
    # the result has a row for every two sources of a language, so their list is short beside it
    n_terms = {r.lang: r["count"] for r in terms.groupBy("lang").count().collect()}
    rows = sorted(groups.collect())
    languages = {}
    for lang in n_terms:
        own = [r for r in rows if r.lang == lang]
        languages[lang] = Language([r.source for r in own], np.array([r.n for r in own], np.int64), n_terms[lang])
    found = stored(compare_sources(terms, languages, top), "source-differences")

    sums = found.where(F.col("other").isNotNull()).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("other"))
    pairs = (
        groups.select("lang", "source").join(others, "lang").where("source <> other")
        .join(sums, ["lang", "source", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    high = found.where(F.col("other").isNull()).withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    named = high.join(texts, "digest").select(
        "lang", "source", F.lit("term").alias("part"), F.coalesce("own", "term").alias("item"), "value"
    )
    in_part = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionAll(named).withColumn("rank", F.row_number().over(in_part))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ, by language."""
    return audit_sources(documents(spark, folder))
