"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and
brought to length one.  The texts of each language are clustered into a few
centroids, because one language is written in several registers.  A text gets
the language of the centroid with the largest cosine; when even that centroid
is farther than texts of its language usually are, the answer is marked as
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.spans import LOWER, text_bytes
from postline.llm.tables import documents
from postline.operators.joins import broadcast_if_small

DIMENSIONS = 1 << 12
CENTROIDS = 4
#: texts of each language that are clustered, at most
FIT_ROWS = 1_000
#: share of a language's own texts that lie farther than the rejection distance
REJECTED_SHARE = 0.002
UNDETERMINED = "und"
#: how many times as many texts as needed are ranked, so that enough of them have a small hash
_SPARE = 4

_GRAM_BYTES = 1 << 20
_LETTERS = np.where([b >= 128 or chr(b).isalpha() for b in range(256)], LOWER, 32).astype(np.uint8)


@dataclass
class LanguageModel:
    """idf by dimension; a row of ``centroids`` belongs to ``langs`` and reaches to ``reach`` (cosine)."""

    idf: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    reach: np.ndarray


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed runs of two and three letter bytes, a row per text."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i in range(len(texts)):
        for start in range(offsets[i], offsets[i + 1], _GRAM_BYTES):  # long texts in parts that share two bytes
            b = _LETTERS[data[start : min(start + _GRAM_BYTES + 2, offsets[i + 1])]].astype(np.uint32)
            if start == offsets[i]:
                b = np.concatenate([np.array([32], np.uint32), b])
            if len(b) < 2:
                continue
            two = b[:-1] * 256 + b[1:]
            three = two[:-1] * 256 + b[2:]
            for grams in (two[two != 0x2020], three[(three & 0xFFFF) != 0x2020]):
                code = grams * np.uint32(2654435761) >> np.uint32(20)
                out[i] += np.bincount(code, minlength=DIMENSIONS)
    return out


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one (zero where a text has no n-gram)."""
    out = np.log1p(counts) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def in_slices(batch: pa.Array, rows: int = 512) -> Iterator[pa.Array]:
    for i in range(0, len(batch), rows):
        yield batch.slice(i, rows)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: up to ``k`` centroids of length one, and each point's cosine to its own."""
    centroids = points[:1]
    while len(centroids) < min(k, len(points)):  # start from points far from the ones already taken
        centroids = np.vstack([centroids, points[np.argmin((points @ centroids.T).max(1))]])
    for _ in range(rounds):
        owner = np.argmax(points @ centroids.T, 1)
        kept = [points[owner == j].sum(0) for j in range(len(centroids)) if (owner == j).any()]
        centroids = np.stack([c / max(np.linalg.norm(c), 1e-12) for c in kept])
    return centroids, (points @ centroids.T).max(1)


def fit_languages(known: DataFrame, fit_rows: int = FIT_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``known`` (doc_id, text, lang).

    Document frequencies cover all its rows.  Centroids come from at most
    ``fit_rows`` texts of each language, picked by a hash of the id.  Rows
    without text or language take no part.
    """
    known = known.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for texts in in_slices(batch.column(0)):
                seen += (gram_counts(texts) > 0).sum(0)
                n += len(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(DIMENSIONS + 1)), pa.array(np.append(seen, n))], ["gram", "texts"]
        )

    rows = known.select("text").mapInArrow(frequencies, "gram long, texts long").groupBy("gram").sum("texts").collect()
    found = np.zeros(DIMENSIONS + 1)
    for gram, texts in rows:
        found[gram] = texts
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1

    # the smallest hashes are picked; a first cut by size spares all but a few texts of a common language the ranking
    order = F.xxhash64("doc_id")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    low = known.select("doc_id", "lang").join(broadcast_if_small(sizes), "lang").where(
        order.cast("double") <= F.lit(-(2.0**63)) + F.lit(2.0**64) * (_SPARE * fit_rows / F.col("n"))
    )
    picked = (
        low.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
        .where(F.col("rank") <= fit_rows).select("doc_id", "lang").distinct()
    )
    sample = known.join(F.broadcast(picked), ["doc_id", "lang"])  # fit_rows ids of each language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                grams = pa.array([row.tobytes() for row in gram_counts(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("lang"), grams], ["lang", "grams"])

    def learn(group: pa.Table) -> pa.Table:
        grams = sorted(group.column("grams").to_pylist())
        points = vectors(np.frombuffer(b"".join(grams), np.float32).reshape(len(grams), DIMENSIONS), idf)
        middle, cosine = cluster(points, centroids)
        return pa.table({
            "lang": [group.column("lang")[0].as_py()] * len(middle),
            "centroid": pa.array([c.astype(np.float32).tobytes() for c in middle], pa.binary()),
            "reach": [float(np.quantile(cosine, REJECTED_SHARE))] * len(middle),
        })

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, grams binary")  # of one size, however long the text
    parts = counted.groupBy("lang").applyInArrow(learn, "lang string, centroid binary, reach double").collect()
    parts.sort(key=lambda p: (p.lang, bytes(p.centroid)))
    middle = np.stack([np.frombuffer(p.centroid, np.float32) for p in parts]) if parts else np.zeros((0, DIMENSIONS))
    return LanguageModel(idf, middle, [p.lang for p in parts], np.array([p.reach for p in parts]))


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether a text has any letter of any script."""
    return np.array([any(map(str.isalpha, text)) for text in texts.fill_null("").to_pylist()], bool)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per text of ``docs``: doc_id, lang_pred, score (cosine, 0 to 1), rejected.

    Texts that are null or have no letter get ``und``, score 0, and count as
    rejected, as do all texts when no language was learned.
    """
    rows = docs.select("doc_id", "text")
    shared = rows.sparkSession.sparkContext.broadcast(model)  # a few centroids per language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.langs, UNDETERMINED], object)
        for batch in batches:
            best, cosine = [], []
            for texts in in_slices(batch.column(1)):
                near = np.zeros((len(texts), 1)) - 1
                if m.langs:
                    near = vectors(gram_counts(texts), m.idf) @ m.centroids.T
                known = has_letter(texts) & bool(m.langs)
                best.append(np.where(known, near.argmax(1), len(m.langs)))
                cosine.append(np.where(known, np.clip(near.max(1), 0, 1), 0.0))
            place, score = np.concatenate(best), np.concatenate(cosine)
            far = score < np.append(m.reach, np.inf)[place]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[place], pa.string()), pa.array(score, pa.float64()), pa.array(far)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is never learned from."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
