"""Whitening of embeddings: principal components with unit variance, in double precision.

The covariance is added up by Spark, one small matrix from each task.  Its
eigenvectors start as 32-bit ones and are corrected by matrix multiplications
in extended precision (Ogita and Aishima); each round doubles the number of
right digits.  Eigenvalues that are too close to be told apart yet form a
cluster, whose vectors are parted by a small eigenproblem of their own.

Vectors are whole numbers, a fixed-point form of the embeddings.  Sums over
them are exact, so means and distances don't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.sources.tables import materialize

#: Rounds after which the correction ends; three to five are usual.
MOST_ROUNDS = 20


def fixed_point(vector: Column, steps: int, zero: int) -> Column:
    """Entries as whole numbers, ``steps`` to a unit, with 0 at ``zero``; null if one is null or not finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(entries, lambda x: F.floor(x * steps) + zero))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    exact, one = matrix.astype(np.longdouble) / scale, np.eye(len(matrix), dtype=np.longdouble)
    found = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MOST_ROUNDS):
        skewed, turned = one - found.T @ found, found.T @ exact @ found
        values = np.diag(turned) / (1 - np.diag(skewed))
        order = np.argsort(-values)
        found, skewed, turned, values = found[:, order], skewed[np.ix_(order, order)], turned[np.ix_(order, order)], values[order]
        if max(np.abs(skewed).max(initial=0), np.abs(turned - np.diag(values)).max(initial=0)) < 4 * np.finfo(np.float64).eps:
            break
        unsure = 2 * (np.sqrt(((turned - np.diag(values)) ** 2).sum()) + np.sqrt((exact**2).sum() * (skewed**2).sum()))
        gaps = values - values[:, None]
        close = np.abs(gaps) <= unsure
        turn = np.where(close, 0, (turned + values * skewed) / np.where(close, 1, gaps) - skewed / 2)
        # A turn is antisymmetric; whatever rounding adds to that would cost orthogonality.
        found = found + found @ (skewed + turn - turn.T) / 2
        ends = [0, *(np.flatnonzero(-np.diff(values) > unsure) + 1), len(values)]
        for first, end in pairwise(ends):
            if end - first > 1:
                own = found[:, first:end]
                # Without the part that all share, what tells the cluster's values apart keeps its digits.
                inner = own.T @ (exact - values[first] * one) @ own
                size = np.abs(inner).max() or 1.0
                found[:, first:end] = own @ np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(np.float64))[1][:, ::-1]
    values = np.einsum("ik,ij,jk->k", found, exact, found) / (found**2).sum(axis=0)
    order = np.argsort(-values)
    return (values[order] * scale).astype(np.float64), (found / np.sqrt((found**2).sum(axis=0)))[:, order].astype(np.float64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def second_moments(rows: DataFrame, features: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of outer products of the ``size`` features of every row of ``rows(vector)``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = features(_matrix(batch.column("vector")))
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "entries"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column("line").to_pylist(), _matrix(batch.column("entries")), strict=True):
                lines[line] = lines.get(line, 0) + entries
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array(lines.values(), pa.list_(pa.float64()))], ["line", "entries"])

    schema = "line int, entries array<double>"
    found = rows.select("vector").mapInArrow(products, schema).repartition("line").mapInArrow(added, schema).orderBy("line").toArrow()
    return _matrix(found["entries"].combine_chunks())


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project ``vectors(vec_id, vector)``, arrays of whole numbers, on their first principal components.

    Returns a row for each vector and component, numbered from 1 by falling
    variance: ``whitened`` has mean 0 and variance 1 over all rows, and
    ``explained`` is the component's share of the whole variance.  ``n`` is
    the number of vectors, ``deviation`` the squared distance from their mean
    times ``n`` squared, exact, and null where 64 bits don't hold it.
    ``identity_error`` is the largest entry by which the measured covariance
    of the whitened columns departs from the identity.

    Null vectors and those of an unusual length are left out.  Repeated ids
    are repeated rows.  Without variance in a component, ``whitened`` is null.
    """
    rows = vectors.select("vec_id", "vector").where("vector is not null")
    schema = T.StructType([
        rows.schema["vec_id"], T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
        *(T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error")),
    ])
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not usual or not usual["size"]:
        return rows.sparkSession.createDataFrame([], schema)
    size, n = usual["size"], usual["count"]
    rows = materialize(rows.where(F.size("vector") == size), "fixed-point-vectors")
    sums = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").toArrow()["sum"].to_numpy()

    covariance = second_moments(rows, lambda own: (n * own - sums) / n, size) / n
    values, axes = eigenvectors(covariance)
    count = min(components, size)
    varied = values[:count] > size * np.finfo(np.float64).eps * max(values[0], 0)
    weights = axes[:, :count] / np.sqrt(np.where(varied, values[:count], np.nan))
    error = None
    if varied.any():
        measured = second_moments(rows, lambda own: (n * own - sums) / n @ weights[:, varied], int(varied.sum())) / n
        error = float(np.abs(measured - np.eye(len(measured))).max())
    explained = values[:count] / np.trace(covariance) if varied.any() else np.full(count, np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _matrix(batch.column("vector")) - sums
            whitened = (apart / n @ weights).ravel()
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            rows_of = np.repeat(np.arange(len(batch)), count)
            columns = [
                batch.column("vec_id").take(pa.array(rows_of)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(rows_of), n)),
                pa.array((apart**2).sum(axis=1)[rows_of], mask=~fits[rows_of]),
                pa.array(whitened, mask=np.isnan(whitened)),
                pa.array(np.tile(explained, len(batch)), from_pandas=True),
                pa.array([error] * len(rows_of), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(project, schema)
