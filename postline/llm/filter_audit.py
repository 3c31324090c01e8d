"""How filters of a corpus overlap: what each removes alone, in any order, and in whose place.

For each part of the corpus (a language, say) and each filter, the documents
that fail it are kept as a sorted posting list, cut into ranges of ids.  All
questions about an order of filters come down to sizes of unions of these
lists: what a filter removes after others is how much it adds to their union.
Unions are merged list by list.  A merge gallops through the longer list: it
looks up the ids of the shorter one and skips the stretches between them.
Ranges are merged side by side and only sizes leave them, so the sums over all
ranges are small however large the lists are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.tables import documents, labels, stored
from postline.operators.joins import broadcast_if_small

#: a document with fewer words is too short
SHORT_WORDS = 100
#: of a hundred words, at least so many must differ
VARIED_WORDS = 80
#: of a hundred characters, at most so many may be capitals
MOST_CAPITALS = 10
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
#: too short, repetitive, shouting, with markup, copied
DOCUMENT_FILTERS = ("A", "B", "C", "D", "E")


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted lists without repeats."""
    long, short = (a, b) if len(a) >= len(b) else (b, a)
    if not len(short):
        return long
    place = np.searchsorted(long, short)
    new = long[np.minimum(place, len(long) - 1)] != short
    return np.insert(long, place[new], short[new])


def unions(lists: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The union of every subset of ``lists``; bit i of a subset's place stands for list i."""
    out = [np.zeros(0, np.int64)]
    for subset in range(1, 1 << len(lists)):
        last = subset.bit_length() - 1
        out.append(merge(out[subset ^ 1 << last], lists[last]))
    return out


def posting_lists(marks: DataFrame, filters: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Posting lists of ``marks``: one row per part and range of ids.

    ``marks`` has ``doc_id``, ``part``, a boolean column for each of ``filters``,
    true where a document fails it, and one for each of ``groups`` of documents
    whose loss is counted too.  Null counts as false.  ``failing`` has a sorted
    list for each filter and ``members`` one for each group; they number the
    ``n_docs`` documents of the range in the order of their ids, so rows with
    null or repeated ids count each for itself.
    """
    names = [*filters, *groups]
    rows = marks.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), *(F.coalesce(c, F.lit(False)).alias(c) for c in names))
    ordered = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.list_(pa.int64()))
        for batch in batches:
            parts = batch.column("part").to_numpy(zero_copy_only=False)
            flags = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
            edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if low == high:
                    continue
                lists = [np.flatnonzero(flag[low:high]) for flag in flags]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([parts[low]]), pa.array([high - low], pa.int64()),
                        pa.array([lists[: len(filters)]], kind), pa.array([lists[len(filters) :]], kind),
                    ],
                    ["part", "n_docs", "failing", "members"],
                )

    return ordered.mapInArrow(build, "part string, n_docs long, failing array<array<long>>, members array<array<long>>")


def union_sizes(postings: DataFrame, n_groups: int) -> DataFrame:
    """For each part and subset of filters, how many documents fail any of them.

    Columns: part, ``subset`` (bit i stands for filter i), ``n_docs`` of the
    part, ``n`` and ``n_0``, ``n_1``, ... for the documents of each group.
    """
    counts = [f"n_{g}" for g in range(n_groups)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, n_docs, failing, members in zip(*(c for c in batch.columns), strict=True):
                inside = np.zeros((n_groups, n_docs.as_py()), bool)
                for g, listed in enumerate(members.values if n_groups else ()):
                    inside[g, listed.values.to_numpy()] = True
                found = unions([listed.values.to_numpy() for listed in failing.values])
                sizes = [[len(u) for u in found], *([int(row[u].sum()) for u in found] for row in inside)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * len(found)), pa.array(range(len(found)), pa.int32()),
                        pa.array([n_docs.as_py()] * len(found), pa.int64()), *(pa.array(s, pa.int64()) for s in sizes),
                    ],
                    ["part", "subset", "n_docs", "n", *counts],
                )

    schema = "part string, subset int, n_docs long, n long" + "".join(f", {c} long" for c in counts)
    sums = (F.sum(c).alias(c) for c in ("n_docs", "n", *counts))
    return postings.mapInArrow(measure, schema).groupBy("part", "subset").agg(*sums)


def audit_filters(marks: DataFrame, filters: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each place of each order of ``filters``.

    ``marks`` is described at :func:`posting_lists`.  One row per part, order
    (``filter_order``, the names joined) and ``step`` from 1: how many documents
    of the part are ``kept`` after the step, are ``removed`` by it, fail its
    filter but were gone before (``redundant``), fail its filter alone
    (``unique_fails``), are removed from each group (``<group>_lost``), and
    ``shapley``, the filter's removals summed over all orders.  Null parts are
    the part ''; an empty table has no parts.
    """
    counts = [f"n_{g}" for g in range(len(groups))]
    sizes = union_sizes(posting_lists(marks, filters, groups), len(groups))
    entry = F.struct("subset", F.struct("n", *counts))
    parts = sizes.groupBy("part").agg(F.max("n_docs").alias("n_docs"), F.map_from_entries(F.collect_list(entry)).alias("sizes"))

    def size(subset: Column, name: str = "n") -> Column:
        return F.col("sizes")[subset.cast("int")][name]

    orders = F.lit([list(order) for order in permutations(range(len(filters)))])
    steps = (
        parts.withColumn("numbers", F.explode(orders))
        .select("*", F.posexplode("numbers").alias("before", "number"))
        .withColumn("bit", F.call_function("shiftleft", F.lit(1), F.col("number")))
        .withColumn("gone", F.aggregate(
            F.slice("numbers", F.lit(1), F.col("before")), F.lit(0), lambda s, f: s + F.call_function("shiftleft", F.lit(1), f)
        ))
    )
    after, every = F.col("gone") + F.col("bit"), F.lit((1 << len(filters)) - 1)
    removed = size(after) - size(F.col("gone"))
    names = F.lit(list(filters))
    return steps.select(
        "part",
        F.array_join(F.transform("numbers", lambda f: F.get(names, f)), "").alias("filter_order"),
        (F.col("before") + 1).cast("int").alias("step"),
        (F.col("n_docs") - size(after)).alias("kept"),
        removed.alias("removed"),
        (size(F.col("bit")) - removed).alias("redundant"),
        (size(every) - size(every - F.col("bit"))).alias("unique_fails"),
        *((size(after, n) - size(F.col("gone"), n)).alias(f"{g}_lost") for g, n in zip(groups, counts, strict=True)),
        F.sum(removed).over(Window.partitionBy("part", "number")).alias("shapley"),
    )


def text_failures(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether a text is too short, repetitive, shouting, or has markup."""
    data = text.encode()
    words = data.split()  # at ASCII white space
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (
        len(words) < SHORT_WORDS,
        100 * len(set(words)) < VARIED_WORDS * len(words),
        100 * capitals > MOST_CAPITALS * len(text),
        len(data.translate(None, MARKUP)) < len(data),
    )


def document_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, A to E) of every row of ``docs`` (doc_id, text, lang).

    A null text counts as empty.  A copy (E) has the text of a row with a
    smaller id anywhere in the table; texts are compared by their SHA-256.
    Rows with the same id aren't copies of each other, nor is a row without id.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            failures = np.array([text_failures(t) for t in texts], bool).reshape(-1, 4)
            digests = pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), digests, *(pa.array(column) for column in failures.T)],
                ["doc_id", "part", "digest", *DOCUMENT_FILTERS[:4]],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    flags = ", ".join(f"{name} boolean" for name in DOCUMENT_FILTERS[:4])
    judged = stored(rows.mapInArrow(judge, f"doc_id {kind}, part string, digest binary, {flags}"), "judged-documents")
    repeated = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = broadcast_if_small(stored(repeated.where("first < last").select("digest", "first"), "repeated-texts"))
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return judged.join(repeated, "digest", "left").select("doc_id", "part", *DOCUMENT_FILTERS[:4], copied.alias("E"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five text filters in every order, by language, with the good and toxic documents they cost."""
    known = labels(spark, folder).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marks = document_failures(documents(spark, folder)).join(known, "doc_id", "left")
    return audit_filters(stored(marks, "filter-marks"), DOCUMENT_FILTERS, ["good", "toxic"])
