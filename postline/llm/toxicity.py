"""Toxicity by a factorization machine over hashed terms.

A term is a word or the first few letters of a longer one, so inflected forms
share what is learned.  Beside its weight every term has a short vector of
factors, and two terms of one text add the product of theirs.  So the model
knows pairs: an insult counts for more next to a mention of people, and words
that are harmless alone can be toxic together, which no sum of weights can say.

Spark counts the terms of the labelled rows; those most typical of toxic texts,
and the most common ones, get weights.  Groups of rows are then learned side by side, and
after every round their models are averaged and handed to all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postline.llm.spans import Words, byte_slices, hash_words, split_words
from postline.llm.tables import documents, labels, stored

#: labelled rows used for training, at most
FIT_ROWS = 20_000
#: rows learned by one task, about
GROUP_ROWS = 2_500
#: terms most typical of toxic texts, and most frequent terms, with weights
TELLING_TERMS, COMMON_TERMS = 4096, 16
#: chi-squared from which a term tells anything; what three toxic texts share does, if few texts are toxic
TELLING = 15
FACTORS = 4
ROUNDS, PASSES = 4, 6
#: bytes of the beginnings of words that count as terms
STEMS = (4, 5, 6)
#: size of the learning steps, rows to a step, and pull towards zero
STEP, STEP_ROWS, SHRINK = 0.1, 64, 0.001
ACCEPT = 0.7

_NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class FactorModel:
    """``terms`` (ascending hashes) with their ``weights`` and ``factors``, and the ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the text each one stands in; repeats included."""
    words = split_words(texts, _NOT_LETTERS, lower=True)
    owner, size = words.texts(), words.ends - words.starts
    hashes, owners = [hash_words(words)], [owner]
    for stem in STEMS:
        long = size > stem
        starts = words.starts[long]
        hashes.append(hash_words(Words(words.data, starts, starts + stem, words.first)))
        owners.append(owner[long])
    return np.concatenate(hashes), np.concatenate(owners)


def known_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ascending ``terms`` each text has, as pairs (text, place in ``terms``) without repeats."""
    hashes, owner = text_terms(texts)
    if not len(terms) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = np.zeros(1 << 16, bool)
    marks[terms & np.uint64(0xFFFF)] = True
    likely = marks[hashes & np.uint64(0xFFFF)]  # leaves few for the search
    hashes, owner = hashes[likely], owner[likely]
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    same = terms[place] == hashes
    return np.divmod(np.unique(owner[same] * len(terms) + place[same]), len(terms))


def margins(n: int, owner: np.ndarray, term: np.ndarray, weights: np.ndarray, factors: np.ndarray, bias: float) -> np.ndarray:
    """For each of ``n`` texts the bias, the weights of its terms and the products of each two of their factors."""
    total = bias + np.bincount(owner, weights[term], n)
    for factor in factors.T:
        x = factor[term]
        total += (np.bincount(owner, x, n) ** 2 - np.bincount(owner, x * x, n)) / 2
    return total


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def learn(model: FactorModel, rows: list[np.ndarray], target: np.ndarray, weight: np.ndarray) -> FactorModel:
    """The model after ``PASSES`` over texts, given by the places of their terms.

    Steps shrink with the gradients seen so far (AdaGrad); ``SHRINK`` pulls
    weights that little speaks for back to zero.
    """
    w, v, bias = model.weights.copy(), model.factors.copy(), model.bias
    seen_w, seen_v, seen_bias = np.full(len(w), STEP), np.full(v.shape, STEP), STEP
    order = np.random.default_rng(3)
    for _ in range(PASSES):
        shuffled = order.permutation(len(rows))
        for i in range(0, len(rows), STEP_ROWS):
            batch = shuffled[i : i + STEP_ROWS]
            n = len(batch)
            owner = np.repeat(np.arange(n), [len(rows[j]) for j in batch])
            terms, at = np.unique(np.concatenate([rows[j] for j in batch]), return_inverse=True)
            x = v[terms][at]
            sums = np.stack([np.bincount(owner, column, n) for column in x.T], 1)
            error = (chance(margins(n, owner, at, w[terms], v[terms], bias)) - target[batch]) * weight[batch]
            slope = np.bincount(at, error[owner], len(terms))
            pull = (error[:, None] * sums)[owner] - error[owner, None] * x
            slope_v = np.stack([np.bincount(at, column, len(terms)) for column in pull.T], 1) + SHRINK * v[terms]
            seen_w[terms] += slope**2
            step = STEP / np.sqrt(seen_w[terms])
            moved = w[terms] - step * slope
            w[terms] = np.sign(moved) * np.maximum(np.abs(moved) - step * SHRINK, 0)
            seen_v[terms] += slope_v**2
            v[terms] -= STEP / np.sqrt(seen_v[terms]) * slope_v
            seen_bias += error.sum() ** 2
            bias -= STEP / np.sqrt(seen_bias) * error.sum()
    return FactorModel(model.terms, w, v, bias)


def learner(model: FactorModel, balance: float) -> Callable[[pa.Table], pa.Table]:
    """What a group of rows makes of ``model``, as one row of numbers; toxic texts weigh ``balance``."""

    def improve(group: pa.Table) -> pa.Table:
        group = group.sort_by([("pick", "ascending"), ("target", "ascending")])
        target = group.column("target").to_numpy()
        texts = [listed.values.to_numpy() for listed in group.column("terms")]
        new = learn(model, texts, target, np.where(target > 0, balance, 1.0))
        numbers = np.concatenate([new.weights, new.factors.ravel(), [new.bias]])
        return pa.table({"model": [numbers.tolist()], "n": [len(target)]})

    return improve


def choose_terms(sample: DataFrame, n_docs: int, n_toxic: int) -> np.ndarray:
    """Ascending hashes of the terms in ``sample`` (text, target) that get weights."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                hashes, owner = text_terms(part.column("text"))
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)  # a term counts once a text
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                terms, first, n = np.unique(hashes[new], return_index=True, return_counts=True)
                toxic = np.concatenate([[0.0], np.cumsum(part.column("target").to_numpy()[owner[new]])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(n), pa.array(toxic[first + n] - toxic[first])], ["term", "n", "toxic"]
                )

    counted = sample.select("text", "target").mapInArrow(count, "term long, n long, toxic double")
    sums = stored(counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "term-counts")
    share = n_toxic / n_docs
    expected = F.col("n") * share
    spread = expected * (1 - share) * (1 - F.col("n") / (n_docs + 1)) + 1e-9
    telling = (F.col("toxic") - expected) ** 2 / spread  # chi-squared, by one degree of freedom
    found = sums.where((telling >= TELLING) & (F.col("toxic") > expected)).orderBy(telling.desc(), "term").limit(TELLING_TERMS).unionAll(sums.orderBy(F.desc("n"), "term").limit(COMMON_TERMS))
    return np.unique(np.array([r.term for r in found.select("term").collect()], np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> FactorModel:
    """Learn from at most ``fit_rows`` of the ``labelled`` (doc_id, target 0 or 1) rows, picked by a hash of their id.

    Toxic and clean rows weigh the same in total, however rare one kind is.
    Rows with a null id or target take no part; without any row nothing is
    learned, and every score is 0.5.
    """
    picked = (
        labelled.where(F.col("doc_id").isNotNull() & F.col("target").isNotNull())
        .select("doc_id", F.col("target").cast("double").alias("target"), F.xxhash64("doc_id").alias("pick"))
        .orderBy("pick", "doc_id", "target")
        .limit(fit_rows)
    )
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "target", "pick"), "labelled-texts")
    n_docs, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    if not n_docs:
        return FactorModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, FACTORS)), 0.0)
    terms = choose_terms(sample, n_docs, n_toxic)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                owner, place = known_terms(part.column("text"), terms)
                first = np.searchsorted(owner, np.arange(len(part) + 1))
                listed = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(place))
                yield pa.RecordBatch.from_arrays([part.column("target"), part.column("pick"), listed], ["target", "pick", "terms"])

    rows = stored(sample.mapInArrow(encode, "target double, pick long, terms array<long>"), "labelled-terms")
    groups = rows.withColumn("group", F.pmod("pick", F.lit(-(-n_docs // GROUP_ROWS))))
    balance = (n_docs - n_toxic) / n_toxic if n_toxic else 1.0
    model = FactorModel(terms, np.zeros(len(terms)), np.random.default_rng(7).normal(0, 0.01, (len(terms), FACTORS)), 0.0)
    for _ in range(ROUNDS):
        parts = groups.groupBy("group").applyInArrow(learner(model, balance), "model array<double>, n long").collect()  # one row per group
        parts.sort()
        mean = np.average([p.model for p in parts], axis=0, weights=[p.n for p in parts])
        model = FactorModel(terms, mean[: len(terms)], mean[len(terms) : -1].reshape(-1, FACTORS), float(mean[-1]))
    return model


def score_toxicity(docs: DataFrame, model: FactorModel) -> DataFrame:
    """``docs`` with a last column ``score``: how likely a text is toxic, 0 to 1.

    Null and empty texts get the score of the bias alone.  A column of
    ``docs`` named ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand terms

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for part in byte_slices(batch, "text"):
                owner, place = known_terms(part.column("text"), m.terms)
                scores = chance(margins(len(part), owner, place, m.weights, m.factors, m.bias))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Marks the third of the documents whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out third are never learned from."""
    docs = documents(spark, folder).select("doc_id", "text")
    known = labels(spark, folder).where(~held_out()).select("doc_id", F.col("toxic").alias("target"))
    scored = score_toxicity(docs, fit_toxicity(docs, known))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
