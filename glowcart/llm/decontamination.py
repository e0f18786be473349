"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages.  Passages and windows of documents are
weighed by TF-IDF over the words that the benchmark uses and projected to the
leading directions of a randomised singular value decomposition, so a window
that rewords or reorders an item still lies near it.  Windows with a high
cosine are candidates; the longest common subsequence of words and a look for
the item's closing words, its answer, decide.

The benchmark is taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from glowcart.llm.wordhash import slices, word_hashes
from glowcart.sources.tables import materialize

#: Benchmark items, and characters of them, that are searched for in one pass over the documents.
BLOCK_ITEMS, BLOCK_CHARACTERS = 4_000, 4_000_000
#: Latent directions.
DIRECTIONS = 96
#: Words of a window: the size nearest to a passage's length is used.  Windows start every ``STRIDE`` words.
WINDOWS, STRIDE = (16, 32, 48), 8
#: Longer items are cut into passages of about so many words; shorter ones than the least can't be told from chance.
PASSAGE, LEAST_WORDS = 48, 8
#: Closing words of an item that count as its answer.
ANSWER = 6


@dataclass(frozen=True)
class Passage:
    item: object
    words: np.ndarray
    answer: np.ndarray


def lowered(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column in lower case, accented letters included."""
    return slices(pc.utf8_lower(texts.cast(pa.large_string())))


def passages(items: list[tuple[object, str]]) -> list[Passage]:
    """Cut items into passages; each knows the closing words of its item, the last passage to check them."""
    found = []
    for _, _, data, starts in lowered(pa.array([text for _, text in items], pa.string())):
        hashes, first = word_hashes(data, starts)
        texts = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        for words in texts:
            item = items[len(found)][0]
            found.append([] if len(words) < LEAST_WORDS else [Passage(item, part, words[-ANSWER:] if last else part[:0]) for part, last in _parts(words)])
    return [passage for own in found for passage in own]


def _parts(words: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    count = max(1, round(len(words) / PASSAGE))
    for k, part in enumerate(np.array_split(words, count)):
        yield part, k == count - 1


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of its table at a time as the bits of one number."""
    places: dict[int, int] = {}
    for k, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(one)) - 1
    row = full
    for word in other.tolist():
        if here := row & places.get(word, 0):
            row = (row + here | row - here) & full
    return len(one) - row.bit_count()


class Vocabulary:
    """The words of a benchmark block, as places in a sorted list of hashes."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or the vocabulary's size for words that it lacks."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))


def _document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many of all documents each word occurs, and how many there are."""
    size = len(vocabulary.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for first, end, data, starts in lowered(batch.column("text")):
                hashes, first_word = word_hashes(data, starts)
                places = vocabulary.places(hashes)
                owner = np.repeat(np.arange(end - first), np.diff(first_word))
                seen = np.zeros((end - first, size + 1), bool)
                seen[owner, places] = True
                total += seen.sum(axis=0)
        total[size] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["place", "n"])

    counted = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size + 1, np.int64)
    found[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return found[:size], int(found[size])


def _cross_products(rows: np.ndarray, places: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``A' A basis`` for the sparse matrix whose entries are ``weights`` at (``rows``, ``places``); rows ascend."""
    product = np.zeros_like(basis)
    if not len(rows):
        return product
    # A few rows at a time, so that what is in work stays in the processor's cache.
    bounds = np.append(np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))[::32], len(rows))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        row, place, weight = rows[a:b], places[a:b], weights[a:b, None]
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        entries = np.repeat(np.add.reduceat(weight * basis[place], starts), np.diff(np.append(starts, len(row))), axis=0) * weight
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(place[order]) > 0))
        product[place[order][starts]] += np.add.reduceat(entries[order], starts)
    return product


def _corpus_products(texts: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``A' A basis`` for the TF-IDF matrix ``A`` of all passages of ``texts``, summed up between tasks."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        for batch in batches:
            for _, _, data, starts in lowered(batch.column("text")):
                hashes, first_word = word_hashes(data, starts)
                places = vocabulary.places(hashes)
                # Passages begin anew with each document, so they don't depend on how rows are dealt out.
                within = np.arange(len(places)) - np.repeat(first_word[:-1], np.diff(first_word))
                rows, known = np.cumsum(within % PASSAGE == 0), places < len(vocabulary.words)
                product += _cross_products(rows[known], places[known], idf[places[known]], basis)
        yield pa.RecordBatch.from_arrays([pa.array([product.tobytes()])], ["product"])

    products = texts.select("text").mapInArrow(multiply, "product binary").rdd.map(lambda row: np.frombuffer(row.product).reshape(basis.shape))
    return products.treeAggregate(np.zeros_like(basis), np.add, np.add)


def latent_directions(documents: DataFrame, vocabulary: Vocabulary, found: list[Passage], idf: np.ndarray) -> np.ndarray:
    """About the leading right singular vectors of the TF-IDF matrix of all documents' passages and the benchmark's own.

    Each pass over the rows multiplies the basis by ``A' A``.  The first
    passes lead from random directions to those of the benchmark's passages;
    the last one takes every document too.  Benchmark passages weigh as much
    as all others, so that their own words shape the space.
    """
    size = len(vocabulary.words)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(DIRECTIONS, size))))[0]
    own_rows = np.repeat(np.arange(len(found)), [len(p.words) for p in found])
    own_places = vocabulary.places(np.concatenate([p.words for p in found]))
    own_products = lambda basis: _cross_products(own_rows, own_places, idf[own_places], basis)
    for _ in range(2):
        basis = np.linalg.qr(own_products(basis))[0]
    corpus, own = _corpus_products(documents, vocabulary, idf, basis), own_products(basis)
    scale = np.linalg.norm(corpus) / max(np.linalg.norm(own), 1e-9)
    return np.linalg.qr(corpus + max(scale, 1.0) * own)[0]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    block, characters = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        characters += len(row.text)
        if len(block) >= BLOCK_ITEMS or characters >= BLOCK_CHARACTERS:
            yield block
            block, characters = [], 0
    if block:
        yield block


def leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.55, overlap: float = 0.7) -> DataFrame:
    """Benchmark passages found in ``documents(doc_id, text)``.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` of the
    searched stretch, ``cosine`` and ``overlap``, the share of the passage's
    words that occur there in order.  A document names an item once for each
    of its passages.  Null texts hold nothing; items of fewer than eight words
    are not searched for; repeated rows are searched each.
    """
    rows = documents.select("doc_id", "text")
    item_type = benchmark.schema["item_id"].dataType
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("item_id", item_type), T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
        T.StructField("cosine", T.DoubleType()), T.StructField("overlap", T.DoubleType()),
    ])
    result = documents.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        if found := passages(block):
            result = result.union(_search(rows, found, schema, cosine, overlap))
    return result


def _search(rows: DataFrame, found: list[Passage], schema: T.StructType, cosine: float, overlap: float) -> DataFrame:
    vocabulary = Vocabulary(np.concatenate([p.words for p in found]))
    frequency, documents = _document_frequencies(rows, vocabulary)
    idf = np.log((documents + 1) / (frequency + 1))
    directions = latent_directions(rows, vocabulary, found, idf)

    # One more row, of zeros, for words outside the vocabulary.
    latent = np.vstack([idf[:, None] * directions, np.zeros((1, directions.shape[1]))]).astype(np.float32)
    mass = np.append(idf**2, 0.0)
    own = np.array([latent[vocabulary.places(p.words)].sum(axis=0) for p in found])
    own_norm = np.maximum(np.linalg.norm(own, axis=1), 1e-6)
    own_mass = np.array([mass[vocabulary.places(p.words)].sum() for p in found])
    sized = np.array([min(WINDOWS, key=lambda size: abs(size - len(p.words))) for p in found])

    def near(places: np.ndarray, first_word: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Windows near a passage: document, first word, passage, cosine."""
        if not len(places):
            return
        # Windows are made of blocks of STRIDE words, so each word is projected once.
        blocks = np.concatenate([np.arange(a, b, STRIDE) for a, b in zip(first_word[:-1], first_word[1:], strict=True)])
        owner = np.searchsorted(first_word, blocks, "right") - 1
        last = np.searchsorted(blocks, first_word[owner + 1])
        stop, padded = first_word[owner + 1], np.append(places, np.full(STRIDE, len(mass) - 1))
        projected = sum(latent[np.where(blocks + k < stop, padded[blocks + k], len(mass) - 1)] for k in range(STRIDE))
        total = np.vstack([np.zeros((1, latent.shape[1])), np.cumsum(projected, axis=0, dtype=np.float64)])
        total_mass = np.append(0.0, np.cumsum(np.add.reduceat(mass[places], blocks)))
        for size in np.unique(sized):
            chosen = np.flatnonzero(sized == size)
            begin = np.arange(len(blocks))
            end = np.minimum(begin + size // STRIDE, last)
            rich = total_mass[end] - total_mass[begin] >= 0.4 * own_mass[chosen].min()
            begin, end = begin[rich], end[rich]
            window = total[end] - total[begin]
            # A window with less to say than the passage is no match, however well its few words fit.
            norm = np.maximum(np.linalg.norm(window, axis=1)[:, None], 0.5 * own_norm[chosen])
            score = window.astype(np.float32) @ own[chosen].T / (norm * own_norm[chosen])
            for w, p in np.argwhere(score >= cosine).tolist():
                yield int(owner[begin[w]]), int(blocks[begin[w]]), int(chosen[p]), float(score[w, p])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for first, _, data, starts in lowered(batch.column("text")):
                hashes, first_word = word_hashes(data, starts)
                confirmed = set()
                for document, start, p, score in near(vocabulary.places(hashes), first_word):
                    if (document, p) in confirmed:
                        continue
                    passage = found[p]
                    low = max(int(first_word[document]), start - len(passage.words))
                    high = min(int(first_word[document + 1]), start + sized[p] + len(passage.words))
                    stretch = hashes[low:high]
                    shared = common_words(passage.words, stretch) / len(passage.words)
                    if shared >= overlap and 2 * common_words(passage.answer, stretch) >= len(passage.answer):
                        confirmed.add((document, p))
                        base = int(first_word[document])
                        out.append((batch.column("doc_id")[first + document].as_py(), passage.item, low - base, high - base - 1, score, shared))
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    types = [to_arrow_type(schema["doc_id"].dataType), to_arrow_type(schema["item_id"].dataType), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return rows.mapInArrow(search, schema)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; all columns unchanged.  Rows without an id stay."""
    leaking = materialize(leaks(documents, benchmark).select("doc_id").distinct(), "leaking-documents")
    return documents.join(leaking, "doc_id", "left_anti").select(*documents.columns)
