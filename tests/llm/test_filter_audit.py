"""The filter audit against direct counting on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from postline.llm import filter_audit


def plain_failures(rows):
    """For each (doc_id, text, lang), the filters it fails."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 100 else set()
        failed |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        failed |= {"E"} if i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows) else set()
        out.append(failed)
    return out


def plain_audit(rows, good, toxic):
    found, removals = {}, Counter()
    failures = plain_failures(rows)
    for part in {lang or "" for _, _, lang in rows}:
        members = [(i, f) for (i, _, lang), f in zip(rows, failures, strict=True) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                removals[part, name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in members) - len(gone), sum(f == {name} for _, f in members),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    return {(part, order, step, *counts, removals[part, order[step - 1]]) for (part, order, step), counts in found.items()}


def test_audit_matches_direct_counting(spark, tmp_path):
    """Made-up texts: copies, null and empty ones, repeated and missing ids, odd white space."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["LOUD", "BIG", "é", "a#b", "x\x0by", "50%"]
    texts = [rng.choice([" ", "\n", "  "]).join(rng.sample(words[: rng.choice([150, 206])], rng.choice([3, 99, 100, 140]))) for _ in range(25)]
    texts += ["Ab " * 120, "THE END " * 60, "x" * 200_000, None, "", "   "]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(120)]
    rows += [rows[7], (7, "other", "en"), (None, rows[3][1], "en"), (None, None, None), (1000, None, "only")]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 120, 2)] + [(None, 1, 1), (5000, 1, 1)]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit.document_filter_audit(spark, str(tmp_path))
    assert found.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    ]
    good, toxic = ({m[0] for m in marks if m[0] is not None and m[k] == 1} for k in (1, 2))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) == 4 * 600
    assert set(got) == plain_audit(rows, good, toxic)


def test_unions_and_empty_tables(spark):
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(0, 60, size)) for size in (0, 3, 40, 60)]
    for subset, union in enumerate(filter_audit.unions(lists)):
        assert union.tolist() == sorted({x for i, ids in enumerate(lists) if subset >> i & 1 for x in ids.tolist()})
    marks = spark.createDataFrame([], "doc_id long, part string, x boolean, y boolean")
    assert filter_audit.audit_filters(marks, ["x", "y"]).collect() == []
    marks = spark.createDataFrame([(2, "p", True, None), (1, "p", True, True)], marks.schema)
    got = {tuple(r) for r in filter_audit.audit_filters(marks, ["x", "y"]).collect()}
    assert got == {("p", "xy", 1, 0, 2, 0, 1, 3), ("p", "xy", 2, 0, 0, 1, 0, 1), ("p", "yx", 1, 1, 1, 0, 0, 1), ("p", "yx", 2, 0, 1, 1, 1, 3)}
