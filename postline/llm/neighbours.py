"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by a codebook of its
own.  A pair of centroids names a cell, so two small codebooks give a fine
partition.  A query visits cells by the sum of its squared distances to their
two centroids, taken from a heap, until the cells visited hold a set share of
all vectors.  Those vectors are ranked by their exact distance.

The share decides recall.  Clustered vectors need little; vectors spread evenly
in many dimensions have no near cells, and half of them must be read for a
recall of 0.95.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.tables import embeddings, stored

CENTROIDS = 64
#: vectors that the codebooks are fitted on, at most; all vectors are indexed
FIT_ROWS = 20_000
SHARE = 0.5
NEIGHBOURS = 10
#: queries that meet the index in one pass
QUERY_BLOCK = 2048


@dataclass
class MultiIndex:
    """``entries`` (vec_id, vector, cell), the codebooks of both halves, and the number of entries by cell."""

    entries: DataFrame
    books: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray


def quantise(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` centroids by Lloyd's rounds from evenly picked points."""
    points = points[np.lexsort(points.T)]
    book = np.unique(points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        owner = nearest(points, book)
        book = np.stack([points[owner == i].mean(0) if (owner == i).any() else c for i, c in enumerate(book)])
    return book


def squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] + (book**2).sum(1) - 2 * points @ book.T, 0)


def nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return squares(points, book).argmin(1)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, without null and zero vectors and those with null or non-finite parts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def build_multi_index(vectors: DataFrame, centroids: int = CENTROIDS, fit_rows: int = FIT_ROWS) -> MultiIndex | None:
    """Index all usable ``vectors`` (vec_id, embedding), which must have one length; None if there are none."""
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows)
    halves = sample.select(F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long"))).alias("half"), "vector")

    def fit(group: pa.Table) -> pa.Table:
        half = group.column("half")[0].as_py()
        points = matrix(group.column("vector").combine_chunks())
        middle = points.shape[1] // 2
        book = quantise(points[:, middle:] if half else points[:, :middle], centroids)
        return pa.table({"half": [half], "book": [book.ravel().tolist()], "size": [len(book)]})

    fitted = sorted(halves.groupBy("half").applyInArrow(fit, "half long, book array<double>, size long").collect())
    if not fitted:
        return None
    books = tuple(np.array(f.book).reshape(f.size, -1) for f in fitted)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"))
            middle = books[0].shape[1]
            cell = nearest(points[:, :middle], books[0]) * len(books[1]) + nearest(points[:, middle:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["vec_id", "vector", "cell"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    placed = rows.mapInArrow(assign, f"vec_id {kind}, vector array<double>, cell int")
    # a cell with very many vectors may span several partitions
    entries = stored(placed.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id"), "multi-index")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # at most centroids squared
        sizes[cell] = n
    return MultiIndex(entries, books, sizes)


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Marks the cells to visit, nearest first, until they hold ``wanted`` vectors.

    ``left`` and ``right`` are a query's squared distances to the centroids of
    the halves.  A pair enters the heap once both pairs before it were taken.
    """
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    x, y = left[a].tolist(), right[b].tolist()
    visited = np.zeros(len(sizes), bool)
    taken = [0] * (len(x) + 1)  # of each row of pairs, how many were taken
    heap, held = [(x[0] + y[0], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        taken[i] = j + 1
        cell = a[i] * len(y) + b[j]
        visited[cell] = True
        held += int(sizes[cell])
        if i + 1 < len(x) and taken[i + 1] == j:
            heapq.heappush(heap, (x[i + 1] + y[j], i + 1, j))
        if j + 1 < len(y) and (i == 0 or taken[i - 1] > j + 1):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
    return visited


def search(index: MultiIndex, queries: DataFrame, k: int = NEIGHBOURS, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest found entries of each usable query (vec_id, embedding) but the one with its own id.

    Returns query_id, ``rank`` from 1, vec_id and ``score``, the Euclidean
    distance; equally near ones go by vec_id.  Cells are visited until they hold
    ``share`` of all entries, and ``k`` at least.
    """
    spark, books, sizes = queries.sparkSession, index.books, index.sizes
    wanted = max(share * sizes.sum(), k + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle = books[0].shape[1]
        for batch in batches:
            points = matrix(batch.column("vector"))
            if not len(points):
                continue
            left, right = squares(points[:, :middle], books[0]), squares(points[:, middle:], books[1])
            cells = [np.packbits(nearest_cells(x, y, sizes, wanted)).tobytes() for x, y in zip(left, right, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.binary())], ["vec_id", "vector", "cells"])

    kind = index.entries.schema["vec_id"].dataType.simpleString()
    visits = stored(usable(queries).mapInArrow(visit, f"vec_id {kind}, vector array<double>, cells binary"), "queries")

    def compare(block: list) -> DataFrame:
        ids = np.array([r.vec_id for r in block])
        points = np.array([r.vector for r in block], float)
        cells = np.stack([np.frombuffer(r.cells, np.uint8) for r in block])
        shared = spark.sparkContext.broadcast((ids, points, cells))  # QUERY_BLOCK queries at most

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, points, cells = shared.value
            best: list = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
            for batch in batches:
                if not len(batch):
                    continue
                entry, vectors, cell = batch.column("vec_id").to_numpy(), matrix(batch.column("vector")), batch.column("cell").to_numpy()
                for q in range(len(ids)):
                    near = (cells[q][cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool) & (entry != ids[q])
                    if near.any():
                        gap = vectors[near] - points[q]
                        found = np.append(best[q][0], entry[near])
                        score = np.append(best[q][1], np.sqrt(np.einsum("ij,ij->i", gap, gap)))
                        if len(score) > k:
                            close = score <= np.partition(score, k - 1)[k - 1]
                            found, score = found[close], score[close]
                        order = np.lexsort((found, score))[:k]
                        best[q] = found[order], score[order]
            counts = [len(f) for f, _ in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, counts)), *(pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1))],
                ["query_id", "vec_id", "score"],
            )

        return index.entries.mapInArrow(rank, f"query_id {kind}, vec_id {kind}, score double")

    found, block = [], []
    for row in visits.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            found.append(stored(compare(block), "neighbours"))
            block = []
    if block:
        found.append(compare(block))
    if not found:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    every = found[0]
    for part in found[1:]:
        every = every.unionAll(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = embeddings(spark, folder)
    queries = vectors.where(F.col("vec_id") % 100 == 0)
    index = build_multi_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return search(index, queries)
