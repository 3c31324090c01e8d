"""Held-out accuracy of the learned operators, recall of the vector index, and the whole pipeline."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postline.llm import language, neighbours, quality

SCHEMA = "doc_id long, text string, score string, lang string"


def test_quality_on_held_out_labels(spark, sf_medium):
    found = quality.document_quality(spark, sf_medium)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labelled = found.join(spark.read.parquet(f"{sf_medium}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in labelled]) > 0.95
    assert np.mean([r.predicted == 0 for r in labelled if r.quality == 0]) > 0.8
    assert found.count() == spark.read.parquet(f"{sf_medium}/documents.parquet").count()


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x", None), (1, "", "x", None), (None, "good text " * 9000, "x", "en")], SCHEMA)
    nothing = spark.createDataFrame([(None, 1), (7, None)], "doc_id long, target int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, nothing))
    assert scored.columns == ["doc_id", "text", "lang", "score"]
    assert [r.score for r in scored.collect()] == [0.5] * 3


def test_training_holds_ngrams_of_few_texts_at_a_time():
    texts = pa.array([" ".join(f"w{i * k % 997}" for k in range(10_000)) for i in range(1, 101)])
    tracemalloc.start()
    try:
        quality.hash_texts(texts)
        quality.follow_leader(texts, np.arange(100) % 2, passes=1)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 25 * texts.nbytes


def test_language_on_held_out_documents(spark, sf_medium):
    found = language.document_languages(spark, sf_medium)
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    known = [(i, f"the river and the hill {i}", "", "en") for i in range(9)] + [(i, f"der Fluß und das Tal {i}", "", "de") for i in range(9)]
    model = language.fit_languages(spark.createDataFrame([*known, (1, None, "", "en"), (2, "x", "", None)], SCHEMA))
    odd = [(1, None), (2, ""), (3, "12 + 3 = 😀"), (4, "das Tal"), (4, "das Tal"), (5, "the hill " * 5000), (6, "漢字")]
    found = language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in found][:6] == ["und", "und", "und", "de", "de", "en"]
    assert [r.score for r in found][:3] == [0, 0, 0]
    assert found[6].lang_pred in ("de", "en") and found[6].rejected
    empty = language.fit_languages(spark.createDataFrame([], SCHEMA))
    assert [r.lang_pred for r in language.identify_languages(spark.createDataFrame(odd[3:4], "doc_id long, text string"), empty).collect()] == ["und"]


def test_language_is_that_of_the_nearest_centroid(spark):
    """Vectors and cosines computed anew, one n-gram at a time."""
    known = [(i, f"the river and the hill {i}", "", "en") for i in range(9)] + [(i, f"der Fluß und das Tal {i}", "", "de") for i in range(9)]
    model = language.fit_languages(spark.createDataFrame(known, SCHEMA), centroids=2)

    def vector(text):
        raw = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalpha() else 32 for b in text.encode())
        raw, out = b" " + raw, np.zeros(language.DIMENSIONS)
        for n in (2, 3):
            for gram in (raw[i : i + n] for i in range(len(raw) - n + 1)):
                if gram[-2:] != b"  ":
                    out[int.from_bytes(gram) * 2654435761 % 2**32 >> 20] += 1
        out = np.log1p(out) * model.idf
        return out / np.linalg.norm(out)

    texts = ["The hill", "das Tal, und", "river Fluß", "x", "und the der and"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in language.identify_languages(docs, model).collect():
        cosines = model.centroids @ vector(texts[r.doc_id])
        assert r.lang_pred == model.langs[int(np.argmax(cosines))]
        assert r.score == pytest.approx(max(cosines.max(), 0), abs=1e-5)


def test_quality_score_is_a_sum_of_weights(spark):
    """Each n-gram's weight added up by itself."""
    weights = np.random.default_rng(3).normal(size=quality.WEIGHTS + 1)
    texts = ["one", "Two words", "A a a longer, ODD text 123 " * 20, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.score_quality(docs, weights).collect():
        grams, _ = quality.features(pa.array([r.text]))
        assert len(grams) == 5 * len(r.text.split())
        total = sum(float(weights[g]) for g in grams) / max(len(grams), 1) ** 0.5 + float(weights[-1])
        assert r.score == pytest.approx(1 / (1 + np.exp(-total)))


def exact_neighbours(rows, k=10):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in good:
        if q % 100 == 0:
            near = sorted((float(np.sqrt(((good[i] - good[q]) ** 2).sum())), i) for i in good if i != q)
            out[q] = near[:k]
    return out


def test_recall_of_the_vector_index(spark, sf_medium):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_medium}/embeddings.parquet").collect()]
    exact = exact_neighbours(rows)
    found = neighbours.embedding_neighbours(spark, sf_medium).orderBy("query_id", "rank").collect()
    got = {q: [(r.score, r.vec_id) for r in found if r.query_id == q] for q in exact}
    assert sum(map(len, got.values())) == len(found) == sum(map(len, exact.values()))
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in exact[q]}) / len(exact[q]) for q in exact]) >= 0.9


def test_reading_all_cells_is_exact(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.0, 1.0, 2.0]) for _ in range(5)]) for i in range(400)]
    rows += [(500, None), (600, [0.0] * 5), (700, [1.0, None, 1.0, 1.0, 1.0]), (701, [float("nan")] * 5), (800, [float("inf")] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    index = neighbours.build_multi_index(frame, centroids=8)
    found = neighbours.search(index, frame.where("vec_id % 100 = 0"), share=1.0).orderBy("query_id", "rank").collect()
    exact = exact_neighbours(rows)
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(q, n, i) for q in sorted(exact) for n, (_, i) in enumerate(exact[q], 1)]
    assert [r.score for r in found] == pytest.approx([d for q in sorted(exact) for d, _ in exact[q]])
    assert neighbours.build_multi_index(frame.where("vec_id >= 500")) is None


def test_cells_are_visited_by_distance():
    rng = np.random.default_rng(0)
    left, right, sizes = rng.random(7), rng.random(9), rng.integers(0, 5, 63)
    order = np.argsort((left[:, None] + right).ravel())
    for wanted in (1, 20, 60, 10_000):
        n = int(np.searchsorted(np.cumsum(sizes[order]), wanted)) + 1
        assert set(np.flatnonzero(neighbours.nearest_cells(left, right, sizes, wanted))) == set(order[:n])


def test_pipeline(spark, sf_small):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf_small), "test-stage")
        assert docs.columns[: len(before.columns)] == before.columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    assert docs.where(F.col("restored")).count() == sizes[-1]
    assert corpus_pipeline.run(spark, sf_small).count() == sizes[-1]


def test_pipeline_on_odd_rows(spark, sf_small):
    """Made-up rows: null ids, repeated rows, null and empty texts."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    text = "One quiet morning the river ran past the old mill and nobody came to see it."
    rows = [(None, text, 1), (5, text, 1), (5, text, 1), (6, None, 1), (7, "", 1), (None, "Another text of a different kind altogether, with its own words.", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf_small).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in kept) == [(0, 2), (5, 1), (6, 1)]
    scored = docs.withColumn("score", F.lit("own"))
    assert corpus_pipeline.keep_good_texts(spark, scored, sf_small).schema == scored.schema
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf_small).count() == 0
        assert stage(spark, docs, sf_small).count() >= 0
