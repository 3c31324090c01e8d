"""Removal of long word sequences that occur more than once in the corpus.

A long window can repeat only if its halves do.  So short windows are looked at
first, and only the ones that repeat are extended to twice their length, until
the asked length is reached or no candidate is left.  At the short lengths one
window stands for its neighbourhood: of all short windows inside a long one,
the one with the smallest hash is tested, which is the same one wherever the
long window occurs.

The corpus is held as parts of a few megabytes.  For each length, a part sends
the hashes of its windows, each once, to tasks that own a range of hashes, and
gets back those that occur anywhere else.  A passage that stands in very many
documents is therefore one number per part, not one row per occurrence.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.spans import (
    WHITESPACE, byte_slices, covered, hash_windows, hash_words, inside_texts, split_words, text_bytes,
)
from postline.llm.tables import documents, stored

WINDOW = 35
#: windows shorter than this repeat by chance too often to tell anything
SHORTEST = 16
#: words of the corpus for each task that owns a range of hashes
RANGE_WORDS = 1 << 22


def window_lengths(window: int) -> list[int]:
    """The lengths to test: each at most twice the one before, the last one ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of each ``width`` successive values."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def window_marks(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each long window the hash that stands for it, and the hashes of all windows of ``length``."""
    hashes = hash_windows(words, length, second=length == window)
    return _extreme(hashes, window - length + 1, np.minimum), hashes


def is_among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Marks the values that the ascending ones hold."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def candidates(first: np.ndarray, words: np.ndarray, length: int | None, window: int, repeated: np.ndarray) -> np.ndarray:
    """Marks the words at which a long window starts that may still repeat."""
    alive = inside_texts(first, window)[: max(len(words) - window + 1, 0)]
    if length and len(alive):
        marks, _ = window_marks(words, length, window)
        alive &= is_among(marks, repeated)
    return alive


def sent_hashes(alive: np.ndarray, words: np.ndarray, length: int, window: int) -> np.ndarray:
    """Hashes to compare with other parts, ascending; one that repeats within the part comes twice."""
    if not alive.any():
        return np.zeros(0, np.uint64)
    marks, hashes = window_marks(words, length, window)
    if length < window:  # the places whose hash stands for some window
        reach = window - length
        edge = np.zeros(reach, np.uint64)
        hashes = hashes[_extreme(np.concatenate([edge, np.where(alive, marks, 0), edge]), reach + 1, np.maximum) == hashes]
    else:
        hashes = hashes[alive]
    values, counts = np.unique(hashes, return_counts=True)
    return np.repeat(values, np.minimum(counts, 2))


def _parts(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                n_words = len(split_words(part.column("text"), WHITESPACE).starts)
                columns = [pa.ListArray.from_arrays([0, len(part)], c) for c in part.columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([secrets.randbits(63)]), *columns, pa.array([n_words])], ["part", "doc_ids", "texts", "n_words"]
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"part long, doc_ids array<{kind}>, texts array<string>, n_words long"
    return stored(rows.mapInArrow(gather, schema), "text-parts", large_rows=True)


def _known(batch: pa.RecordBatch, i: int) -> np.ndarray:
    blobs = batch.column("repeated")[i].as_py() or []
    return np.sort(np.frombuffer(b"".join(blobs), np.uint64))


def _elsewhere(group: pa.Table) -> pa.Table:
    """Of the hashes of one range, those that came more than once, by part."""
    blobs = [np.frombuffer(b, np.uint64) for b in group.column("hashes").to_pylist()]
    values, counts = np.unique(np.concatenate(blobs), return_counts=True)
    repeated = values[counts > 1]
    found = [np.unique(b[is_among(b, repeated)]).tobytes() for b in blobs]
    return pa.table({"part": group.column("part"), "hashes": pa.array(found, pa.binary())})


def _repeated(parts: DataFrame, length: int, shorter: int | None, window: int, ranges: int) -> DataFrame:
    """(part, repeated): for each part its hashes of windows of ``length`` that occur elsewhere too."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
        for batch in batches:
            for i in range(len(batch)):
                words = split_words(batch.column("texts")[i].values, WHITESPACE)
                hashes = hash_words(words)
                known = _known(batch, i) if shorter else np.zeros(0, np.uint64)
                alive = candidates(words.first, hashes, shorter, window, known)
                values = sent_hashes(alive, hashes, length, window)
                split = np.split(values, np.searchsorted(values, edges))
                rows = [(r, v.tobytes()) for r, v in enumerate(split) if len(v)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r for r, _ in rows], pa.int64()),
                        pa.array([batch.column("part")[i].as_py()] * len(rows), pa.int64()),
                        pa.array([v for _, v in rows], pa.binary()),
                    ],
                    ["range", "part", "hashes"],
                )

    return stored(
        parts.mapInArrow(send, "range long, part long, hashes binary")
        .groupBy("range").applyInArrow(_elsewhere, "part long, hashes binary")
        .where(F.length("hashes") > 0)
        .groupBy("part").agg(F.collect_list("hashes").alias("repeated")),
        "repeated-windows",
        large_rows=True,
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, kept ``text``, ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``window`` words that also starts
    anywhere else in ``docs``, in the same text or another.  Runs are judged on
    the texts as they come in: of equal texts, all lose their words.  Words are
    runs of other characters than ASCII white space; kept words are joined by
    one space.  Null and empty texts have no words and give an empty text.
    Runs are compared by 64-bit hashes at each length.
    """
    parts = _parts(docs)
    total = parts.agg(F.sum("n_words")).first()[0] or 0
    ranges = -(-total // RANGE_WORDS) or 1
    shorter, known = None, parts.withColumn("repeated", F.lit(None).cast("array<binary>"))
    for length in window_lengths(window):
        found = _repeated(known, length, shorter, window, ranges)
        shorter, known = length, parts.join(found, "part", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                texts = batch.column("texts")[i].values
                words = split_words(texts, WHITESPACE)
                repeated = _known(batch, i)
                gone = np.zeros(len(words.starts), bool)
                if len(repeated):
                    alive = candidates(words.first, hash_words(words), window, window, repeated)
                    gone = covered(len(gone), np.flatnonzero(alive), window)
                data, offsets = text_bytes(texts)
                kept = []
                for k in range(len(texts)):
                    found = data[offsets[k] : offsets[k + 1]].tobytes().split()
                    here = gone[words.first[k] : words.first[k + 1]]
                    kept.append(b" ".join(compress(found, ~here) if here.any() else found))
                sums = np.concatenate([[0], np.cumsum(gone)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[i].values, pa.array(kept, pa.binary()).cast(pa.string()),
                        pa.array(np.diff(words.first)), pa.array(np.diff(sums[words.first])),
                    ],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    kind = parts.schema["doc_ids"].dataType.elementType.simpleString()
    return known.select("doc_ids", "texts", "repeated").mapInArrow(
        cut, f"doc_id {kind}, text string, n_words long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a digest."""
    kept = remove_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
