"""Document quality as a generalised additive model with pairwise interactions.

Every text is described by a dozen shares of characters and lengths.  Shallow
trees, boosted in turn over one feature at a time, add up to one lookup table
for each feature; the pairs of features that explain most of what is left get
two-dimensional tables in the same way.  A score is a sum of table entries, so
each decision can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.llm.wordhash import slices, word_hashes

#: Labelled rows that a model is fitted on at most; they are drawn evenly by a hash of their text.
SAMPLE_ROWS = 20_000

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _STOP, _COMMA, _SHOUT, _BAR, _SYMBOL, _PUNCTUATION, _LETTER_START, _LETTER_REST, _CONTROL = range(14)
_KINDS = 14
_KIND = np.full(256, _CONTROL, np.uint8)
_KIND[0x21:0x7F] = _PUNCTUATION
_KIND[ord("a") : ord("z") + 1] = _LOWER
_KIND[ord("A") : ord("Z") + 1] = _UPPER
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[[ord(" "), ord("\t")]] = _SPACE
_KIND[[ord("\n"), ord("\r")]] = _LINE
_KIND[ord(".")] = _STOP
_KIND[ord(",")] = _COMMA
_KIND[[ord("!"), ord("?")]] = _SHOUT
_KIND[ord("|")] = _BAR
_KIND[[ord(c) for c in "#$%&*@<>=+^~"]] = _SYMBOL
_KIND[0x80:0xC0] = _LETTER_REST
_KIND[0xC0:] = _LETTER_START

FEATURES = (
    "log_length", "word_length", "line_length", "upper_share", "digit_share", "stops_per_word",
    "commas_per_word", "shouts_per_word", "bars_per_word", "symbols_per_word", "punctuation_per_word", "other_letter_share",
    "repeated_word_share",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null counts as empty."""
    rows = [np.zeros((0, len(FEATURES)))]
    for first, end, data, starts in slices(texts):
        n = end - first
        owner = np.repeat(np.arange(n, dtype=np.int64) * _KINDS, np.diff(starts))
        counts = np.bincount(owner + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS).astype(float)
        length = counts.sum(axis=1) - counts[:, _LETTER_REST]
        gaps = counts[:, _SPACE] + counts[:, _LINE]
        words = gaps + 1
        letters = np.maximum(counts[:, _LOWER] + counts[:, _UPPER] + counts[:, _LETTER_START], 1)
        shares = [np.log1p(length), (length - gaps) / words, words / (counts[:, _LINE] + 1), counts[:, _UPPER] / letters, counts[:, _DIGIT] / np.maximum(length, 1)]
        shares += [counts[:, kind] / words for kind in (_STOP, _COMMA, _SHOUT, _BAR, _SYMBOL, _PUNCTUATION)]
        hashes, first_word = word_hashes(data, starts)
        again = np.zeros(len(hashes) + 1, np.int64)
        np.cumsum(hashes[1:] == hashes[:-1], out=again[2:])
        second_word = np.minimum(first_word[:-1] + 1, first_word[1:])
        shares += [counts[:, _LETTER_START] / letters, (again[first_word[1:]] - again[second_word]) / np.maximum(np.diff(first_word), 1)]
        rows.append(np.column_stack(shares))
    return np.concatenate(rows)


@dataclass(frozen=True)
class AdditiveModel:
    """Tables of log-odds: one for each feature, and one for each chosen pair of features."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse_edges: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.start)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, k], "right")]
        for (a, b), table in self.pair_tables.items():
            total += table[np.searchsorted(self.coarse_edges[a], features[:, a], "right"), np.searchsorted(self.coarse_edges[b], features[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over ordered bins, as one value for each bin."""
    values = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    parts = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None, None)
        for low, high in parts:
            g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            if high - low < 2:
                continue
            gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                best = (gain[at], (low, high), low + at + 1)
        if best[1] is None:
            break
        (low, high), cut = best[1:]
        parts.remove((low, high))
        for a, b in ((low, cut), (cut, high)):
            parts.append((a, b))
            values[a:b] = _leaf(gradient[a:b].sum(), weight[a:b].sum())
    return values


def _pair_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-dimensional table into four quadrants: its gain, and a value for each cell."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    if min(g.shape) < 2:
        return 0.0, np.zeros_like(g)

    def quadrants(x: np.ndarray) -> list[np.ndarray]:
        low, left, top = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        return [low, left - low, top - low, x[-1, -1] - left - top + low]

    gain = sum(a**2 / (b + 1) for a, b in zip(quadrants(g), quadrants(w), strict=True))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaves = [_leaf(a[i, j], b[i, j]) for a, b in zip(quadrants(g), quadrants(w), strict=True)]
    values = np.empty_like(g)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaves
    return float(gain[i, j]), values


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15, bins: int = 48, coarse_bins: int = 10) -> AdditiveModel:
    """Boost the tables on labelled rows.  Without both labels, every score is the (smoothed) share of label 1."""
    labels = labels.astype(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start, width = float(np.log(share / (1 - share))), len(FEATURES)
    edges = [_edges(features[:, k], bins) for k in range(width)]
    coarse = [_edges(features[:, k], coarse_bins) for k in range(width)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    if labels.min(initial=1) == labels.max(initial=0):
        return AdditiveModel(start, edges, tables, coarse, {})
    binned = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(edges)]
    total = np.full(len(labels), start)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for table, at in zip(tables, binned, strict=True):
            g, w = residual()
            step = rate * _step(np.bincount(at, g, len(table)), np.bincount(at, w, len(table)))
            table += step
            total += step[at]

    cells = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(coarse)]
    shape = lambda pair: (len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1)
    flat = lambda pair: cells[pair[0]] * shape(pair)[1] + cells[pair[1]]
    grid = lambda pair, x: np.bincount(flat(pair), x, np.prod(shape(pair))).reshape(shape(pair))
    g, w = residual()
    ranked = sorted(combinations(range(width), 2), key=lambda pair: -_pair_step(grid(pair, g), grid(pair, w))[0])
    pair_tables = {pair: np.zeros(shape(pair)) for pair in ranked[:pairs]}
    for _ in range(rounds // 3):
        for pair, table in pair_tables.items():
            g, w = residual()
            step = rate * _pair_step(grid(pair, g), grid(pair, w))[1]
            table += step
            total += step[cells[pair[0]], cells[pair[1]]]
    return AdditiveModel(start, edges, tables, coarse, pair_tables)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model on ``documents(doc_id, text)`` joined with ``labels(doc_id, quality)``.

    Rows whose quality is neither 0 nor 1 or whose id is null teach nothing;
    a repeated label counts as often as it occurs.  At most ``sample_rows``
    labels are used, chosen by a hash of their id, so the chosen labels are
    small enough to broadcast and their features to fit in the driver.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(features), pa.list_(pa.float64())), batch.column("label").cast(pa.int32())], ["features", "label"])

    found = rows.mapInArrow(describe, "features array<double>, label int").toArrow()
    features = np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(features, found["label"].to_numpy())


def _scored(model: AdditiveModel) -> Callable[[str], Column]:
    """A function of a text column; only texts go to Python, rows stay in the JVM."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return F.arrow_udf(score, T.DoubleType())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; a null text scores as an empty one."""
    return documents.select("doc_id", _scored(model)("text").alias("score"))


def keep_quality(documents: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores at least ``threshold``."""
    return documents.where(_scored(model)("text") >= threshold)
