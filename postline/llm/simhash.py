"""Near-duplicate documents by SimHash fingerprints, compared as bit planes.

Fingerprints within the radius agree in at least two of ``radius + 2`` parts, so
only fingerprints with two equal parts meet.  Where they meet they are stored
vertically: plane b holds bit b of 64 fingerprints in one machine word.  A
fingerprint is compared with 64 others at once; counters, themselves bit
planes, add up the differing bits with carries, and a block is left as soon as
all of its fingerprints are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.graph import components
from postline.llm.spans import byte_slices
from postline.llm.tables import documents, stored

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
#: fingerprints of one group that a task compares with as many others
GROUP_BLOCK = 1024
_ALL = np.uint64(2**64 - 1)
_PAIR_WORDS = 1 << 16
_LANE_WORDS = 1 << 13


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the hashes of the text's shingles."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _PAIR_WORDS):
        part = hashes[i : i + _PAIR_WORDS].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every row of ``docs``; texts without words have bits zero."""
    rows = docs.select("doc_id", "text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                bits = [fingerprint(text, shingle) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def near_pairs(values: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i > j) of values of one group that differ in at most ``radius`` bits.

    ``values`` (uint64) holds the groups one behind the other.
    """
    blocks = -(-sizes // 64)
    first_block = np.cumsum(blocks) - blocks
    first = np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = first_block[group] * 64 + np.arange(len(values)) - first[group]
    total = int(blocks.sum())
    lanes, source = np.zeros(total * 64, np.uint64), np.full(total * 64, -1)
    lanes[lane], source[lane] = values, np.arange(len(values))
    bits = np.unpackbits(lanes.view(np.uint8).reshape(total, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]
    unused = np.packbits((source < 0).reshape(total, 64), axis=1, bitorder="little").view(np.uint64)[:, 0]

    repeat = blocks[group]
    query = np.repeat(np.arange(len(values)), repeat)
    block = first_block[group][query] + np.arange(len(query)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    value, over = values[query], unused[block].copy()
    # counters start so high that they overflow at radius + 1
    width = max(radius, 1).bit_length()
    head = (1 << width) - 1 - radius
    counters = [np.full(len(query), _ALL if head >> k & 1 else 0, np.uint64) for k in range(width)]
    for bit in range(BITS):
        carry = planes[bit][block] ^ (np.uint64(0) - (value >> np.uint64(bit) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            alive = over != _ALL
            if alive.mean() < 0.7:
                query, block, value, over = query[alive], block[alive], value[alive], over[alive]
                counters = [c[alive] for c in counters]
    within = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, at = np.nonzero(within)
    i, j = query[pair], source[block[pair] * 64 + at]
    return i[i > j], j[i > j]


def group_links(values: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what near pairs connect: each value with the first one it reaches."""
    i, j = near_pairs(values, sizes, radius)
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[i], root[j])
        now = root.copy()
        np.minimum.at(now, i, low)
        np.minimum.at(now, j, low)
        now = now[now]
        if (now == root).all():
            break
        root = now
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def near_links(marks: DataFrame, radius: int = RADIUS, block: int = GROUP_BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` of ``marks`` within ``radius`` of each other.

    A group of fingerprints with two equal parts may be large when many texts
    are near copies.  Groups beyond ``block`` are split, and every two of their
    splits meet in a row of their own, so no task gets a whole large group and
    no pair is missed.
    """
    parts = radius + 2
    edges = [BITS * i // parts for i in range(parts + 1)]

    def part(i: int) -> F.Column:
        return F.shiftrightunsigned("bits", edges[i]).bitwiseAND(F.lit((1 << edges[i + 1] - edges[i]) - 1))

    keys = F.array(*(F.xxhash64(F.lit(i * parts + j), part(i), part(j)) for i, j in combinations(range(parts), 2)))
    keyed = marks.select("bits", F.explode(keys).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > block)
    splits = large.select("key", F.ceil(F.col("count") / block).cast("int").alias("splits"))
    dealt = keyed.join(splits, "key", "left").withColumn("splits", F.coalesce("splits", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), "splits").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("splits") - 1), lambda k: F.struct(F.least(k, own), F.greatest(k, own)))
    groups = (
        dealt.select("key", "bits", F.explode(meetings).alias("meeting"))
        .groupBy("key", "meeting").agg(F.collect_list("bits").alias("group"))
        .where(F.size("group") > 1).select("group")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sizes = column.value_lengths().to_numpy().astype(np.int64)
            values = column.flatten().to_numpy().view(np.uint64)
            first = np.concatenate([[0], np.cumsum(sizes)])
            blocks = -(-sizes // 64)
            cost = np.maximum(np.cumsum(sizes * blocks) / _PAIR_WORDS, np.cumsum(blocks) / _LANE_WORDS).astype(int)
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(cost)) + 1):
                a, b = group_links(values[first[rows[0]] : first[rows[-1] + 1]], sizes[rows], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``bits`` and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to.  Documents
    without words all have fingerprint zero and are linked like any other.  A
    null id never names a component; a component of null ids alone is null.
    """
    marks = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(distinct, radius))
    members = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marks.join(members.join(least, "root").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    found = near_duplicates(documents(spark, folder))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
