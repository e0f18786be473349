"""Language identification by prediction by partial matching over bytes.

For every language a tree of contexts of up to three bytes counts which byte
came next.  A byte that a context has not seen costs an escape to the next
shorter context, in which the bytes already ruled out no longer take part
(method C with exclusions), down to all bytes alike.  With the counts frozen
after training, each (context, byte) has one exact code length for each
language; a text belongs to the language that encodes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.llm.wordhash import slices

#: Labelled documents that teach a language at most, and all languages together.
DOCUMENTS_PER_LANGUAGE = 600
DOCUMENTS_IN_ALL = 60_000
#: Contexts of three bytes seen more rarely than this in every language count by their last two bytes.
RARE_CONTEXT = 3

UNDETERMINED = "und"
_ORDER = 3
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1]
_FOLDED[[ord(c) for c in "\t\n\r"]] = ord(" ")
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(ord("a"), ord("z") + 1)]] = True


def _context(symbols: np.ndarray, starts: np.ndarray, blank: int, back: int) -> np.ndarray:
    """The symbol ``back`` places before each one; before a text there are blanks."""
    before = np.empty_like(symbols)
    before[back:], before[:back] = symbols[:-back], blank
    for k in range(back):
        at = starts[:-1] + k
        before[at[at < starts[1:]]] = blank
    return before


@dataclass(frozen=True)
class ContextTrees:
    """The trees of all languages, unrolled into one table of log-probabilities."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; bytes that training never saw are symbol 0
    node: np.ndarray  # three symbols as one number -> the node of the longest known context
    log_probability: np.ndarray  # (node * symbols + symbol, language) -> natural logarithm

    def log_likelihoods(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text and language, the log-probability of the whole text."""
        total = np.zeros((len(starts) - 1, len(self.languages)))
        if not len(data):
            return total
        symbols, size = self.symbol[_FOLDED[data]], int(self.symbol.max()) + 1
        blank = int(self.symbol[ord(" ")])
        context = np.zeros(len(data), np.int64)
        for back in range(_ORDER, 0, -1):
            context = context * size + _context(symbols, starts, blank, back)
        found = self.log_probability[self.node[context].astype(np.int64) * size + symbols]
        filled = np.flatnonzero(np.diff(starts))
        total[filled] = np.add.reduceat(found, starts[filled], axis=0, dtype=np.float64)
        return total


def build_trees(languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Freeze counts of (language, four bytes as one number) into tables."""
    parts = np.stack([(grams >> shift) & 255 for shift in (24, 16, 8, 0)]).astype(np.int64)
    seen = np.unique(np.append(parts, ord(" ")))
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, parts = len(seen) + 1, symbol[parts]
    # Nodes: the empty context, then all contexts of one, two and three symbols that occur, each as (length, number).
    number = lambda order: sum((parts[_ORDER - back] * size ** (back - 1) for back in range(1, order + 1)), np.zeros(parts.shape[1], np.int64))
    contexts = []
    for order in range(_ORDER + 1):
        values, at = np.unique(number(order), return_inverse=True)
        often = np.zeros((len(values), len(languages)))
        np.add.at(often, (at, language), counts)
        contexts.append(values[(often >= RARE_CONTEXT).any(axis=1) | (order < _ORDER)] if len(values) else np.zeros(0, np.int64))
    node, offset = np.zeros(size**_ORDER, np.int32), 0
    every = np.arange(size**_ORDER)
    for order, values in enumerate(contexts):
        if order and len(values):
            at = np.searchsorted(values, every % size**order)
            known = values[np.minimum(at, len(values) - 1)] == every % size**order
            node[known] = offset + at[known]
        offset += max(len(values), 1) if order == 0 else len(values)
    table = np.empty((offset, size, len(languages)), np.float32)
    for k in range(len(languages)):
        own = language == k
        offset = 0
        for order, values in enumerate(contexts):
            values = values if order else np.zeros(1, np.int64)
            open_, left = np.ones((len(values), size), bool), np.ones((len(values), 1))
            probability = np.zeros((len(values), size))
            for shorter in range(order, -1, -1):
                keys = np.unique(values % size**shorter)
                level = np.zeros((len(keys), size))
                where = np.minimum(np.searchsorted(keys, number(shorter)[own]), len(keys) - 1)
                hit = keys[where] == number(shorter)[own]
                np.add.at(level, (where[hit], parts[_ORDER][own][hit]), counts[own][hit])
                level = level[np.searchsorted(keys, values % size**shorter)] * open_
                total, kinds = level.sum(1, keepdims=True), (level > 0).sum(1, keepdims=True)
                probability += left * level / np.maximum(total + kinds, 1)
                left = left * np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
                open_ &= level == 0
            # All bytes not seen so far share what is left; symbol 0 stands for any one byte outside the alphabet.
            probability += left * open_ / (open_[:, 1:].sum(1, keepdims=True) + 257 - size)
            table[offset : offset + len(values), :, k] = np.log(probability)
            offset += len(values)
    return ContextTrees(languages, symbol, node, table.reshape(offset * size, len(languages)))


def fit_languages(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ContextTrees:
    """Learn from ``documents(doc_id, text, lang)``; rows without text, id or language teach nothing.

    At most ``per_language`` documents, chosen by a hash of their id, teach
    each language; their whole texts are counted.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (
        documents.where("doc_id is not null and lang is not null").select("doc_id", "lang")
        .withColumn("place", place).where(F.col("place") <= per_language)
        .orderBy("place", "lang").limit(DOCUMENTS_IN_ALL).select("doc_id", "lang")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, end, data, starts in slices(batch.column("text")):
                owner = np.repeat(np.arange(end - first), np.diff(starts))
                folded = _FOLDED[data]
                grams = folded.astype(np.int64)
                if not len(grams):
                    continue
                for back in range(1, _ORDER + 1):
                    grams |= _context(folded, starts, ord(" "), back).astype(np.int64) << 8 * back
                for lang in sorted(set(names[first:end])):
                    found, times = np.unique(grams[(names[first:end] == lang)[owner]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(times)], ["lang", "gram", "times"])

    texts = documents.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    counted = texts.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow()
    languages = sorted(set(counted["lang"].to_pylist()))
    index = {lang: k for k, lang in enumerate(languages)}
    return build_trees(languages, counted["gram"].to_numpy(), np.array([index[x] for x in counted["lang"].to_pylist()], np.int64), counted["times"].to_numpy())


def identify(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row.

    ``score`` is the probability of the language, all being equally likely
    beforehand.  Texts that are null or hold no letter, and all texts when no
    language was learned, are ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names, scores = batch.column("text"), [], []
            for first, end, data, starts in slices(texts):
                letters = np.append(0, np.cumsum(_ASCII_LETTER[_FOLDED[data]]))
                lettered = letters[starts[1:]] > letters[starts[:-1]]
                for k in np.flatnonzero(~lettered):
                    lettered[k] = any(map(str.isalpha, texts[first + int(k)].as_py() or ""))
                if not trees.languages:
                    lettered[:] = False
                    names += [UNDETERMINED] * (end - first)
                    scores += [0.0] * (end - first)
                    continue
                found = trees.log_likelihoods(data, starts)
                odds = np.exp(found - found.max(axis=1, keepdims=True))
                best = found.argmax(axis=1)
                names += [trees.languages[b] if has else UNDETERMINED for b, has in zip(best, lettered, strict=True)]
                scores += np.where(lettered, 1 / odds.sum(axis=1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(predict, T.StructType([rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
