"""Nearest vectors by cosine through an inverted multi-index.

Unit vectors are split into two halves, and each half has its own centroids.
A pair of centroids is a cell; a row belongs to the cell of its two nearest
centroids.  A query visits cells in order of summed distance, which a heap
yields without looking at all pairs, until they hold the share of all rows
that a brute-force trial on a sample found necessary for the wanted recall,
and at least as many rows as are asked for.
Rows in visited cells are ranked by their exact cosine.

Queries go to the rows in blocks, and each task keeps its best few, so no
pairs of vectors are ever stored or shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart.sources.tables import materialize

#: Rows that the centroids and the trial are fitted on at most, and queries of the trial.
SAMPLE_ROWS, TRIAL_QUERIES = 20_000, 300
#: Centroids of each half.
CENTROIDS = 32
#: Queries that visit the rows together.
BLOCK_QUERIES = 4_096


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T + (vectors**2).sum(axis=1)[:, None]


def _centroids(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    found = vectors[rng.choice(len(vectors), min(CENTROIDS, len(vectors)), replace=False)].copy()
    for _ in range(12):
        nearest = _distances(vectors, found).argmin(axis=1)
        for k in np.unique(nearest):
            found[k] = vectors[nearest == k].mean(axis=0)
    return found


def visits(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of places in two lists of distances, by rising sum."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(rows[i]), int(columns[j])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[rows[a]] + second[columns[b]], a, b))


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, the share of rows in each cell, and the share of rows to visit."""

    halves: tuple[np.ndarray, np.ndarray]
    shares: np.ndarray
    visited_share: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cut = self.halves[0].shape[1]
        return _distances(unit[:, :cut], self.halves[0]), _distances(unit[:, cut:], self.halves[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.halves[1]) + second.argmin(axis=1)

    def path(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, float]]:
        """Cells by rising distance from a query, with the share of rows in the cells before them."""
        share = 0.0
        for i, j in visits(first, second):
            cell = i * len(self.halves[1]) + j
            yield cell, share
            share += self.shares[cell]


def fit(vectors: np.ndarray, neighbours: int, recall: float) -> MultiIndex:
    """Fit centroids on a sample and find how far queries must go to meet ``recall`` of their true neighbours."""
    rng = np.random.default_rng(11)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cut = unit.shape[1] // 2
    bare = MultiIndex((_centroids(unit[:, :cut], rng), _centroids(unit[:, cut:], rng)), np.zeros(0), 1.0)
    cells = bare.cells(vectors)
    index = MultiIndex(bare.halves, np.bincount(cells, minlength=len(bare.halves[0]) * len(bare.halves[1])) / len(cells), 1.0)
    trial = rng.choice(len(unit), min(TRIAL_QUERIES, len(unit)), replace=False)
    needed = []
    for query, first, second in zip(trial, *index.distances(vectors[trial]), strict=True):
        nearness = unit @ unit[query]
        nearness[query] = -np.inf
        before = dict(index.path(first, second))
        needed += [before[cells[k]] for k in np.argsort(-nearness)[: min(neighbours, len(unit) - 1)]]
    return MultiIndex(index.halves, index.shares, float(np.quantile(needed, recall)) if needed else 1.0)


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` in double precision, for vectors that have a direction and the usual length."""
    rows = rows.where("vec_id is not null and embedding is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Best:
    """The ``k`` nearest rows so far of each query of a block; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.norms, self.k = ids, vectors, np.linalg.norm(vectors, axis=1), k
        self.found: list[list[tuple[float, int]]] = [[] for _ in ids]

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some queries with rows, given by rising id."""
        norms = np.linalg.norm(vectors, axis=1)
        nearness = (self.vectors[queries] @ vectors.T) / (self.norms[queries, None] * norms)
        nearness[self.ids[queries, None] == ids] = -np.inf
        # Rounded, equal vectors tie wherever they stand in the product; the score itself is summed alike for all.
        order = np.argsort(-np.round(nearness, 12), axis=1, kind="stable")[:, : self.k]
        for q, row, near in zip(queries.tolist(), order, np.take_along_axis(nearness, order, axis=1), strict=True):
            row = row[near > -np.inf]
            scores = (vectors[row] * self.vectors[q]).sum(axis=1) / (norms[row] * self.norms[q])
            self.found[q] = sorted([*self.found[q], *zip((-scores).tolist(), ids[row].tolist(), strict=True)])[: self.k]


def nearest(rows: DataFrame, queries: DataFrame, neighbours: int = 5, recall: float = 0.97) -> DataFrame:
    """The nearest of ``rows(vec_id, embedding)`` for each of ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision.  Vectors that are null, zero, of an unusual length or
    hold null or non-finite components take no part.  Repeated ids are
    repeated rows.
    """
    rows = materialize(usable(rows), "vectors")
    total = rows.count()
    schema = "query_id long, vec_id long, score double"
    result = rows.sparkSession.createDataFrame([], schema)
    if total:
        sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / total))).limit(2 * SAMPLE_ROWS)
        sample = _matrix(sample.select("vector").toArrow()["vector"].combine_chunks())
        index = fit(sample if len(sample) else _matrix(rows.select("vector").limit(1).toArrow()["vector"].combine_chunks()), neighbours, recall)

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(index.cells(_matrix(batch.column("vector"))), pa.int64())], ["cell"])

        # One count for each cell; with them a query goes on until it has met enough rows, itself included.
        sizes = rows.select("vector").mapInArrow(placed, "cell long").groupBy("cell").count().toArrow()
        shares = np.zeros(len(index.shares))
        shares[sizes["cell"].to_numpy()] = sizes["count"].to_numpy() / total
        index = replace(index, shares=shares)
        least = (neighbours + 0.5) / total

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = [[cell for cell, before in index.path(*d) if before <= max(index.visited_share, least)] for d in zip(*index.distances(_matrix(batch.column("vector"))), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

        routed = queries.select("vec_id").distinct().join(rows, "vec_id").dropDuplicates(["vec_id"])
        routed = materialize(routed.mapInArrow(route, "vec_id long, vector array<double>, cells array<int>"), "routed-queries")
        block: list = []
        for query in routed.toLocalIterator():
            block.append(query)
            if len(block) == BLOCK_QUERIES:
                result = result.union(_visit(rows, index, block, neighbours, schema))
                block = []
        if block:
            result = result.union(_visit(rows, index, block, neighbours, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _visit(rows: DataFrame, index: MultiIndex, block: list, neighbours: int, schema: str) -> DataFrame:
    """Each task's nearest rows for a block of queries, looking only at the cells that a query visits."""
    ids, vectors = np.array([q.vec_id for q in block]), np.array([q.vector for q in block])
    visitors: dict[int, list[int]] = {}
    for k, query in enumerate(block):
        for cell in query.cells:
            visitors.setdefault(cell, []).append(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(ids, vectors, neighbours)
        for batch in batches:
            own_ids, own = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            cells = index.cells(own)
            order = np.lexsort((own_ids, cells))
            for part in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
                if len(part) and (queries := visitors.get(int(cells[part[0]]))):
                    for k in range(0, len(part), 1024):
                        best.offer(np.array(queries), own_ids[part[k : k + 1024]], own[part[k : k + 1024]])
        out = [(int(q), vec_id, -score) for q, found in zip(ids, best.found, strict=True) for score, vec_id in found]
        columns = zip(*out, strict=True) if out else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, schema)
