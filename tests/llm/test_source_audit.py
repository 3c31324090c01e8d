"""The source audit against exact fractions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from postline.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def plain_audit(rows, min_docs, top=10):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        groups[lang or "", source or ""] += words
        docs[lang or ""].update(set(words))
    out = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        counts = {s: c for (x, s), c in groups.items() if x == lang}
        whole = sum(counts.values(), Counter())

        def shares(c, kept=kept):
            n = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 2) // (n + 2 * len(kept)) for w in kept}

        p = {s: shares(c) for s, c in counts.items()}
        q = shares(whole)

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        for s, c in counts.items():
            pairs = [(-sum(gap(p[s][w], p[o][w]) for w in kept), o.encode(), o) for o in counts if o != s]
            terms = [(-gap(p[s][w], q[w]), w.encode(), w) for w in kept if c[w] > 0 and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("bits", [64, 5])
def test_audit_matches_exact_fractions(spark, bits):
    """Made-up texts; digests of five bits make nearly every word share one with others."""
    rng = random.Random(bits)
    words = ["Tea", "tea", "é", "É", "x1y", "noon", "a_b", "漢字", "gate", "don't"] + [f"w{c}{d}" for c in "abcdefgh" for d in "rstuvw"]
    rows = []
    for i in range(150):
        favourites = rng.choices(words, k=8) + words[i % 7 * 6 : i % 7 * 6 + 9]
        rows.append((" ".join(rng.choices(favourites, k=rng.choice([0, 3, 60]))), rng.choice(["en", "en", "de", None]), f"s{i % 7}" if i % 9 else None))
    rows += [(None, "en", "no text"), ("", "fr", "a"), ("rare words", "fr", "b"), ("tea " * 30_000, "en", "long"), rows[0], rows[0]]
    frame = spark.createDataFrame([(1, *row, "x") for row in rows], SCHEMA).repartition(5)
    found = source_audit.audit_sources(frame, min_docs=6, bits=bits)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit(rows, 6)


def test_shares_are_exact_beyond_doubles():
    part, whole = np.array([10**15 - 1, 0, 7]), np.array([10**15, 3, 10**15])
    assert source_audit.share(part, whole).tolist() == [10**9 * int(a) // int(b) for a, b in zip(part, whole, strict=True)]


def test_tables_without_words(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, None, None, None, ""), (2, "1 2", None, "b", ""), (2, "word", "en", "b", "")]
    got = {tuple(r) for r in source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("", "", "pair", "b", 0, 1), ("", "b", "pair", "", 0, 1)}
