"""Line deduplication and repeated-passage removal against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postline.llm import line_dedup, repeats


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        i = rng.randrange(len(line))
        line = rng.choice([line[:i] + line[i + 1 :], line[:i] + "é" + line[i:], line[:i] + "x" + line[i + 1 :]])
    return line


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_banded_distance_matches_full_table(spark, edits):
    rng = random.Random(edits)
    pairs = []
    for _ in range(300):
        a = "".join(rng.choices("abé", k=rng.randrange(edits + 1, 30)))
        b = edited(rng, a, rng.randrange(0, edits + 3))
        if len(b) > edits and abs(len(a) - len(b)) <= edits:
            pairs.append((a, b))
    frame = spark.createDataFrame(pairs, "a string, b string").select("a", "b", F.split("a", "").alias("x"), F.split("b", "").alias("y"))
    got = {(r.a, r.b): r.near for r in frame.select("a", "b", line_dedup.within_edits(F.col("x"), F.col("y"), edits).alias("near")).collect()}
    assert got == {(a, b): distance(a, b) <= edits for a, b in pairs}
    assert len(set(got.values())) == 2


def nearly_equal(a, b):
    """The stated rule: few words differ, or few characters if a line has few words."""
    x, y = a.split(" "), b.split(" ")
    words, chars = min(len(x), len(y)), min(len(a), len(b))
    by_word = words >= 10 and distance(x, y) <= min(words // 10, 4)
    return by_word or (max(len(x), len(y)) < 12 and distance(a, b) <= (2 if chars >= 20 else 1 if chars >= 10 else 0))


@pytest.mark.parametrize("crowd", [line_dedup.CROWD, 1])
def test_lines_match_brute_force(spark, monkeypatch, crowd):
    """Made-up lines, some of them edited copies of others."""
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcde rst", k=rng.randrange(8, 60))) for _ in range(25)]
    lines += ["".join(rng.choices("ab  ", k=rng.randrange(20, 110))) for _ in range(25)]  # many words
    lines += [edited(rng, rng.choice(lines), rng.randrange(1, 6)) for _ in range(60)] + ["", "  ", "ok", "no", "ok"]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randrange(0, 8))), i, "s") for i in range(40)]
    docs += [(None, lines[0] + "\n" + lines[1], 1, "s"), (50, None, 1, "s"), (3, docs[3][1], 3, "s"), (51, "new\r\nnew", 1, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, number int, place string")
    got = line_dedup.dedup_lines(frame)
    assert got.columns == frame.columns

    used = sorted({line for _, text, *_ in docs if text for line in text.split("\n") if line.strip()})
    root = {line: line for line in used}
    links = [(a, b) for a in used for b in used if a < b and nearly_equal(a, b)]
    for _ in used:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    first = {}
    for place, line in sorted(((d[0] is None, d[0] or 0, n), x) for d in docs if d[1] for n, x in enumerate(d[1].split("\n"))):
        if line.strip():
            first.setdefault(root[line], place)
    expected = Counter()
    for d in docs:
        kept = d[1] and "\n".join(
            x for n, x in enumerate(d[1].split("\n")) if not x.strip() or first[root[x]] == (d[0] is None, d[0] or 0, n)
        )
        expected[(d[0], kept, *d[2:])] += 1
    assert Counter(map(tuple, got.collect())) == expected


def test_long_lines_with_changed_words_are_copies(spark):
    """Made-up lines: copies with one word or a few changed, and one with too many changed."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(60)]
    def line(*changed):
        return " ".join("zzzzzz" if i in changed else w for i, w in enumerate(words))

    medium = " ".join(words[:12])
    texts = [line(), line(30), line(5, 20, 40, 55), line(*range(20, 32)), medium, medium.replace(words[6], "zzzzzz")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(map(tuple, line_dedup.dedup_lines(docs).collect()))
    assert got == {0: texts[0], 1: "", 2: "", 3: texts[3], 4: medium, 5: ""}


def test_short_lines_may_differ_by_one_edit(spark):
    texts = ["Share this page!", "Share this page", "Share that page", "page 1", "page 2", "a line of nineteen.", "a line of nineteen.."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [text for _, text in sorted(map(tuple, line_dedup.dedup_lines(docs).collect())) if text]
    assert kept == ["Share this page!", "Share that page", "page 1", "page 2", "a line of nineteen."]


def plain_repeats(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


@pytest.mark.parametrize("window", [3, 35, 70])
def test_repeats_match_brute_force(spark, window):
    rng = random.Random(window)
    vocabulary = ["tea", "É", "a", "of", "hill,", "x"] + [f"w{i}" for i in range(60)]
    passage = rng.choices(vocabulary, k=150)
    texts = [None, "", " \t", "one"]
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.choice([5, 40, 200]))
        a = rng.randrange(150)
        words[3:3] = passage[a : a + rng.choice([10, 34, 35, 36, 69, 70, 100])]
        texts.append(rng.choice([" ", "\n", " \x0b"]).join(words))
    texts += [texts[-1], texts[-1], "b " * 200, "c d " * 18 + "c"]
    docs = spark.createDataFrame([(i // 2, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = sorted(map(tuple, repeats.remove_repeats(docs.repartition(5), window).collect()))
    assert got == sorted((i // 2, *r) for i, r in enumerate(plain_repeats(texts, window)))


def test_many_ranges_give_the_same_result(spark, monkeypatch):
    texts = [" ".join(f"w{(i * k) % 97}" for i in range(300)) for k in range(1, 12)] + ["w1 w2 " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "RANGE_WORDS", 200)
    got = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    assert got == [(i, *r) for i, r in enumerate(plain_repeats(texts, 35))]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).collect() == []
    assert line_dedup.dedup_lines(docs).collect() == []


def test_long_lines_with_added_words_are_copies(spark):
    """Made-up lines: each allowed edit may be a word more."""
    for size, edits in ((20, 2), (30, 3), (40, 4)):
        line = [f"w{i}" for i in range(size)]
        longer = [*line[:5], *["new"] * edits, *line[5:]]
        docs = spark.createDataFrame([(1, " ".join(line)), (2, " ".join(longer))], "doc_id long, text string")
        kept = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
        assert kept == {1: " ".join(line), 2: ""}


def test_units_are_counted_by_their_value(spark):
    units = spark.range(1).select(F.array(*(F.lit(u).cast("long") for u in (0, 12, 5, -1, 24))).alias("units"))
    assert units.select(line_dedup.unit_counts(F.col("units"))).first()[0] == 3 + (1 << 25) + (1 << 55)


def test_variants_of_a_template_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up lines: one template with six other words in each of 150 variants, and a copy of one variant with a word changed."""
    rng = random.Random(7)
    template = [f"w{i}" for i in range(60)]
    texts = [" ".join(template)]
    for n in range(150):
        changed = set(rng.sample(range(60), 6))
        texts.append(" ".join(f"new{n}-{i}" if i in changed else w for i, w in enumerate(template)))
    near = texts[40].replace("w59", "other").replace("new39-59", "other")
    compared, verified = [], line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, lines: (compared.append(pairs.count()), verified(pairs, lines))[1])
    docs = spark.createDataFrame(list(enumerate([*texts, near])), "doc_id long, text string")
    got = dict(map(tuple, line_dedup.dedup_lines(docs).collect()))
    assert got == {**dict(enumerate(texts)), 151: ""}
    assert sum(compared) < 10 * len(texts)


def test_few_large_rows_are_held_in_writing(spark):
    import os
    from urllib.parse import urlparse

    import pyarrow.parquet as pq

    from postline.llm.tables import stored

    rows = spark.range(0, 12, 1, 1).select(F.expr("array_join(transform(sequence(1, 40000), i -> sha2(string(id * 40000 + i), 256)), '')").alias("text"))
    found = stored(rows, "large-rows", large_rows=True)
    files = [os.path.realpath(urlparse(f).path) for f in found.inputFiles()]
    assert found.count() == 12
    assert sum(pq.ParquetFile(f).metadata.num_row_groups for f in files) >= 4
