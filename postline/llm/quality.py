"""Quality classifier: logistic regression on hashed word n-grams.

Features are runs of one and two words, and runs of one to three word shapes
(case, punctuation, whether the word repeats the one before), hashed into a
fixed number of weights.  Training follows the regularised leader (FTRL-
proximal): several groups of labelled rows are learned side by side and their
weights averaged.  A score is a sparse dot product followed by the logistic
function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postline.llm.spans import WHITESPACE, byte_slices, hash_words, mix, split_words
from postline.llm.tables import documents, labels

WEIGHTS = 1 << 18
#: labelled rows used for training, at most
FIT_ROWS = 20_000
FIT_GROUPS = 8
PASSES = 3
#: bytes of text whose n-grams a task holds at a time
PART_BYTES = 1 << 20
ACCEPT = 0.7

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams, and for text i its range first[i]:first[i+1]."""
    words = split_words(texts, WHITESPACE)
    n = len(words.starts)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    hashes = hash_words(words)
    head = np.zeros(n, bool)  # first words of texts have no word before them
    head[words.first[:-1][words.first[:-1] < n]] = True
    second = head.copy()
    second[1:] |= head[:-1]

    def count(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks[words.data], dtype=np.int64)])
        return sums[words.ends] - sums[words.starts]

    size, upper, letters = words.ends - words.starts, count(_UPPER), count(_LETTER)
    before = np.roll(hashes, 1)
    repeats = (hashes == before) & ~head
    shape = (
        np.minimum(upper, 2) * 48 + np.minimum(size - letters, 3) * 12 + np.minimum(letters, 2) * 4
        + np.minimum(size // 8, 1) * 2 + repeats
    ).astype(np.uint64)
    shape_before = np.where(head, 999, np.roll(shape, 1)).astype(np.uint64)
    shape_second = np.where(second, 999, np.roll(shape, 2)).astype(np.uint64)
    pair = mix(hashes ^ (np.where(head, 0, before) * np.uint64(3)))
    runs = (shape * np.uint64(1000) + shape_before) * np.uint64(1000)
    grams = np.stack([hashes, pair, mix(shape + np.uint64(1 << 40)), mix(runs), mix(runs + shape_second + np.uint64(1))], 1)
    return (grams.ravel() & np.uint64(WEIGHTS - 1)).astype(np.int64), words.first * grams.shape[1]


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in runs of about ``PART_BYTES``."""
    for part in byte_slices(pa.record_batch([texts], ["text"]), "text", PART_BYTES):
        yield part.column("text")


def margins(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The dot product of each text's features with the weights.

    Each n-gram counts once per place, divided by the square root of the
    text's number of n-grams, so that long texts don't drown the bias.
    """
    index, first = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[index])])
    total = sums[first[1:]] - sums[first[:-1]]
    return bias + total / np.sqrt(np.maximum(np.diff(first), 1))


def follow_leader(
    texts: pa.Array, target: np.ndarray, passes: int = PASSES,
    alpha: float = 0.1, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> np.ndarray:
    """Learn weights (the last one is the bias) by FTRL-proximal updates, one text at a time.

    The n-grams are counted for a few megabytes of text at a time, as they take many times the room of their text.
    """
    rows = []
    for part in text_slices(texts):
        index, first = features(part)
        for start, end in zip(first[:-1], first[1:], strict=True):
            ids, counts = np.unique(index[start:end], return_counts=True)
            values = counts / np.sqrt(max(end - start, 1))
            rows.append((np.append(ids, WEIGHTS).astype(np.int32), np.append(values, 1.0).astype(np.float32)))
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def leader(ids: np.ndarray) -> np.ndarray:
        part = z[ids]
        return np.where(np.abs(part) <= l1, 0.0, (np.sign(part) * l1 - part) / ((beta + np.sqrt(n[ids])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            ids, values = rows[i]
            w = leader(ids)
            p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
            slope = (p - target[i]) * values
            square = slope * slope
            z[ids] += slope - (np.sqrt(n[ids] + square) - np.sqrt(n[ids])) / alpha * w
            n[ids] += square
    return leader(np.arange(WEIGHTS + 1))


def fit_quality(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Weights learned from at most ``fit_rows`` of the ``labelled`` (doc_id, target) rows.

    Rows are picked by a hash of their id.  Rows with a null id or target take
    no part; without any row, all weights are zero and every score is 0.5.
    """
    picked = (
        labelled.where(F.col("doc_id").isNotNull() & F.col("target").isNotNull())
        .select("doc_id", F.col("target").cast("double").alias("target"), F.xxhash64("doc_id").alias("pick"))
        .orderBy("pick", "doc_id", "target")
        .limit(fit_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("text", "target", F.pmod("pick", F.lit(FIT_GROUPS)).alias("group"))
    )

    def learn(group: pa.Table) -> pa.Table:
        texts = group.column("text").combine_chunks()
        target = group.column("target").to_numpy()
        order = np.lexsort((target, hash_texts(texts)))  # rows arrive in any order
        weights = follow_leader(texts.take(pa.array(order)), target[order])
        return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()), "n": [len(target)]})

    parts = rows.groupBy("group").applyInArrow(learn, "weights binary, n long").collect()  # one row per group
    if not parts:
        return np.zeros(WEIGHTS + 1)
    vectors = np.stack([np.frombuffer(p.weights, np.float32) for p in parts]).astype(float)
    return np.average(vectors, axis=0, weights=[p.n for p in parts])


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A number for each text that depends on its words alone."""
    found = [np.zeros(0, np.uint64)]
    for part in text_slices(texts):
        words = split_words(part, WHITESPACE)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hash_words(words), dtype=np.uint64)])
        found.append(sums[words.first[1:]] - sums[words.first[:-1]])
    return np.concatenate(found)


def score_quality(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with a last column ``name``: how likely a text is of good quality, 0 to 1.

    Null and empty texts get the score of the bias alone.  A column of
    ``docs`` with that name is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights)  # of fixed size
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for part in byte_slices(batch, "text", PART_BYTES):
                m = margins(part.column("text"), w[:-1], w[-1])
                scores = pa.array(1 / (1 + np.exp(-np.clip(m, -35, 35))))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    schema = StructType([*docs.schema, StructField(name, DoubleType())])
    return docs.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Marks the quarter of the documents whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_weights(spark: SparkSession, folder: str, docs: DataFrame) -> np.ndarray:
    known = labels(spark, folder).where(~held_out()).select("doc_id", F.col("quality").alias("target"))
    return fit_quality(docs, known)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out quarter are never learned from."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = score_quality(docs, quality_weights(spark, folder, docs))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
