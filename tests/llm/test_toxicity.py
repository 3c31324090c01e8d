"""The toxicity scores against plain sums over pairs, learned pairs, and held-out labels."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postline.llm import toxicity


def test_scores_match_sums_over_pairs(spark):
    """Made-up texts and weights."""
    rng = np.random.default_rng(2)
    words = ["tea", "river", "gate", "GATE", "été", "rivers", "unheard"]
    texts = [" ".join(rng.choice(words, n)) for n in (0, 1, 3, 9, 30)] + [None, "", "tea tea", "tea,tea\ngate", "river " * 90_000]
    terms = np.unique(toxicity.text_terms(pa.array(["tea river gate été"]))[0])
    model = toxicity.FactorModel(terms, rng.normal(size=len(terms)), rng.normal(size=(len(terms), 4)), -0.3)

    def plain(text):
        have = {int(h) for h in toxicity.text_terms(pa.array([text or ""]))[0]}
        places = [i for i, h in enumerate(terms) if int(h) in have]
        pairs = sum(float(model.factors[i] @ model.factors[j]) for i, j in combinations(places, 2))
        return 1 / (1 + np.exp(0.3 - sum(model.weights[places]) - pairs))

    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    scored = toxicity.score_toxicity(frame, model)
    assert scored.columns == ["doc_id", "text", "score"]
    assert [r.score for r in scored.orderBy("doc_id").collect()] == pytest.approx([plain(t) for t in texts])


def test_pairs_of_harmless_words_are_learned(spark):
    """Made-up rule that no sum of weights can follow: either both words are mean together, or neither."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        a, b = rng.choice(["awful", "lovely"]), rng.choice(["folks", "weather"])
        other = rng.choices(["one", "two", "six", "ten"], k=3)
        rows.append((i, " ".join(rng.sample([a, b, *other], 5)), int((a == "awful") == (b == "folks"))))
    frame = spark.createDataFrame(rows, "doc_id long, text string, target int")
    model = toxicity.fit_toxicity(frame, frame.where("doc_id < 800").select("doc_id", "target"))
    scored = toxicity.score_toxicity(frame.where("doc_id >= 800"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.target for r in scored]) > 0.95


def test_toxicity_on_held_out_labels(spark, sf_medium):
    found = toxicity.document_toxicity(spark, sf_medium)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labelled = found.join(spark.read.parquet(f"{sf_medium}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in labelled]) > 0.92  # 34 toxic texts to learn from
    assert np.mean([r.predicted == 0 for r in labelled if r.toxic == 0]) > 0.97
    assert found.count() == spark.read.parquet(f"{sf_medium}/documents.parquet").count()


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, None), (1, "text"), (None, "")], "doc_id long, text string")
    for known in ([(None, 1), (7, None)], []):
        labelled = spark.createDataFrame(known, "doc_id long, target int")
        scored = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labelled))
        assert [r.score for r in scored.collect()] == [0.5] * 3
    clean = toxicity.fit_toxicity(frame, spark.createDataFrame([(1, 0)], "doc_id long, target int"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(frame, clean).collect())
    assert toxicity.score_toxicity(frame.limit(0), clean).collect() == []
