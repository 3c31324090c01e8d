"""Fingerprints, near duplicates and contamination against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postline.llm import contamination, graph, simhash

SCHEMA = "doc_id long, text string, n_words int, bits string, part string"


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    root = list(range(len(values)))
    for _ in values:
        for i in range(len(values)):
            for j in range(i):
                if near(values[i], values[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def random_docs(seed, n=60):
    """Made-up texts: near copies, copies, empty and null texts, odd white space."""
    rng = random.Random(seed)
    vocabulary = ["Tea", "é", "river", "x1", "NOON", "of", "a", "gate", "ß", "hill"]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.5:
            words = (rng.choice(texts) or "").split(" ")
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(rng.choice([" ", "\t", "\n\x0b "]).join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 40, 200]))))
    return texts + [None, "", texts[3], texts[3], "\x00  "]


def test_near_duplicates_match_brute_force(spark):
    texts = random_docs(1)
    rows = [(100 - i, t, 1, "b", "p") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    rows.sort()
    prints = [plain_fingerprint(r[1]) for r in rows]
    root = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert got == {r[0]: (prints[i], rows[root[i]][0]) for i, r in enumerate(rows)}
    assert len({c for _, c in got.values()}) < len(rows) - 5


def test_near_duplicates_of_null_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "quite another text stands here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_planes_find_exactly_the_near_pairs(radius):
    rng = np.random.default_rng(radius)
    sizes = np.array([1, 3, 64, 65, 150])
    values = rng.integers(0, 2**63, sizes.sum()).astype(np.uint64)
    for i in range(1, len(values), 2):
        values[i] = values[i - 1] ^ sum({np.uint64(1) << np.uint64(b) for b in rng.integers(0, 64, rng.integers(0, 7))}, np.uint64(0))
    group = np.repeat(np.arange(len(sizes)), sizes)
    expected = {
        (i, j) for i in range(len(values)) for j in range(i)
        if group[i] == group[j] and (int(values[i]) ^ int(values[j])).bit_count() <= radius
    }
    assert set(zip(*map(np.ndarray.tolist, simhash.near_pairs(values, sizes, radius)), strict=True)) == expected


def test_large_groups_are_split_without_losing_links(spark):
    """A chain of fingerprints, each one bit from the next, all in the same groups."""
    chain, value = [], 0
    for i in range(300):
        value ^= 1 << (i * 7 % 10)
        chain.append(value + (i // 100 << 40) * 31)
    marks = spark.createDataFrame([(v,) for v in set(chain)], "bits long")
    roots = {r.node: r.root for r in graph.components(simhash.near_links(marks, 3, block=16)).collect()}
    values = sorted(set(chain))
    root = plain_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {v: roots.get(v, v) for v in values} == {v: values[root[i]] for i, v in enumerate(values)}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {k: 100 for k in range(101, 130)} | {200: 199}


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", low)


def plain_contamination(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        terms = words_of(item)
        length = min(13, len(terms))
        windows = {tuple(terms[i : i + length]) for i in range(len(terms) - length + 1)} if terms else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in windows:
                hit |= set(range(i, i + length))
                found.add(item_id)
    return len(words), len(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["tea", "É", "river", "x1", "Noon", "of", "a"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 2, 5, 12, 13, 14, 20, 30, 30, 0])]
    items += [(10, None), (2, "noon-noon!"), (11, items[7][1].upper())]
    texts = [None, "", "...", items[4][1], items[7][1] + " tea"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([3, 20, 300]))
        place = rng.randrange(len(words))
        copied = (rng.choice(items)[1] or "").split(" ")
        words[place:place] = copied[: rng.choice([5, 13, 30])]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    rows = [(i % 40, t, 1, "b", "p") for i, t in enumerate(texts)]
    found = contamination.contamination(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    )
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect())
    assert got == sorted((r[0], *plain_contamination(r[1], items)) for r in rows)
    assert any(r[4] for r in got) and not all(r[4] for r in got)


def test_a_repeated_word_is_looked_up_once():
    """A text of one word against an item of the same word: one match a place, not one for each pair of places."""
    windows, first, items = contamination.distinct_windows(*contamination.item_windows(["x " * 2000, "x " * 13, "a b"]))
    assert len(windows) == 2 and sorted(items[first[i] : first[i + 1]].tolist() for i in range(2)) == [[0, 1], [2]]
    term = windows[(windows != 0).all(1)][0][:1]
    number, start, _ = contamination.find_windows(term, np.array([40_000]), np.arange(40_000), windows)
    assert len(number) == 40_000 - 12 and start.max() == 40_000 - 13


def test_repeated_words_are_hit_for_every_item(spark):
    docs = spark.createDataFrame([(1, "x " * 40_000, 1, "b", "p"), (2, "x " * 12, 1, "b", "p")], SCHEMA)
    items = spark.createDataFrame([(1, "x " * 2000), (2, "x " * 13), (3, "x")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.contamination(docs, items).collect()}
    assert found == {1: (40_000, 40_000, ["1", "2", "3"]), 2: (12, 12, ["3"])}


def test_contamination_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(docs, items).collect() == []
    one = spark.createDataFrame([(1, "some words", 1, "b", "p")], SCHEMA)
    assert [(r.n_hit, r["items"]) for r in contamination.contamination(one, items).collect()] == [(0, [])]


def test_index_parts_hold_few_texts(spark):
    """What a task holds while indexing follows the size of a part: six megabytes of texts make several parts."""
    texts = spark.range(0, 600, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    parts = contamination.build_index(texts).select(F.size("doc_ids").alias("n")).collect()
    assert sum(p.n for p in parts) == 600 and max(p.n for p in parts) <= 210


def test_proximity_matches_allow_moved_words(spark):
    index = contamination.build_index(spark.createDataFrame(
        [(1, "say red green blue white black now"), (2, "say red and green blue white black now"), (3, "black white blue green red")],
        "doc_id long, text string",
    ))
    items = spark.createDataFrame([(9, "red green blue white black")], "item_id long, text string")
    find = lambda slop: sorted((r.doc_id, r.exact) for r in contamination.find_items(index, items, 5, slop).collect())
    assert find(0) == [(1, True)]
    assert find(1) == [(1, True), (2, False)]


def test_contamination_digest(spark, sf_small):
    found = contamination.document_contamination(spark, sf_small)
    assert found.where("n_items = 0").select("items_sha256").distinct().collect() == [(hashlib.sha256(b"").hexdigest(),)]
    assert found.where("contaminated").count() > 0
    assert found.count() == found.select("doc_id").distinct().count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert found.where(F.col("n_hit") > F.col("n_words")).count() == 0


@pytest.mark.parametrize("sizes", [[2], [64], [65], [2, 3]])
def test_near_pairs_of_few_groups(sizes):
    values = np.arange(sum(sizes), dtype=np.uint64)
    group = np.repeat(np.arange(len(sizes)), sizes)
    i, j = simhash.near_pairs(values, np.array(sizes), 1)
    want = {(a, b) for a in range(len(values)) for b in range(a) if group[a] == group[b] and (a ^ b).bit_count() <= 1}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == want
