"""Near-duplicate documents by 64-bit fingerprints and a binary trie that is joined with itself.

Each bit of a fingerprint is the majority of that bit over the hashes of all
word shingles, so similar texts differ in few bits.

Sorted fingerprints are a binary trie: a node is a run of them with a common
start.  Pairs of nodes are followed down together, counting the bits in which
they differ, and are given up as soon as there are too many.  Two fingerprints
that differ in up to ``budget`` bits agree on one of ``budget + 1`` bands of
bits, so Spark deals them by band, and every task joins the tries of its bands.

Only groups matter, not all their links: a task returns one link for each
fingerprint that it could join to others, and pairs of nodes that are in one
group already aren't followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from glowcart.llm.links import components
from glowcart.llm.tiles import tiled, whole_tiles
from glowcart.sources.tables import materialize

BITS = 64
#: Shingle hashes whose bits are counted at once.
COUNTED_HASHES = 1 << 15
#: Fingerprints of one band that are joined as one trie.
TRIE_SIZE = 1 << 16
#: Pairs of nodes followed at once, and fingerprint pairs of two nodes that are compared directly.
FRONTIER, SMALL_PAIR = 1 << 18, 32


def fingerprint(text: str | None, words: int, seed: int) -> int:
    """The majority of each bit over the XXH64 hashes of all runs of ``words`` words; 0 without words.

    Only ``A-Z`` are lower-cased.  A shorter text is one run as a whole; ties give 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    begins = np.append(0, ends[:-1])
    runs = max(len(found) - words + 1, 1)
    begins, ends = begins[:runs].tolist(), (ends[-runs:] - 1).tolist()
    counts = np.zeros(BITS, np.int64)
    for first in range(0, runs, COUNTED_HASHES):
        part = slice(first, first + COUNTED_HASHES)
        digests = b"".join([xxh64_digest(joined[a:b], seed) for a, b in zip(begins[part], ends[part], strict=True)])
        counts += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > runs).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed 64-bit number, of every row of ``documents(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words, seed) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


class Groups:
    """Groups of places in a list, each named by its smallest place."""

    def __init__(self, size: int):
        self.of = np.arange(size)
        self._changes = self.of

    def join(self, one: np.ndarray, other: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.of[one], self.of[other]), np.maximum(self.of[one], self.of[other])
            apart = low < high
            if not apart.any():
                break
            np.minimum.at(self.of, high[apart], low[apart])
            while not np.array_equal(self.of, self.of[self.of]):
                self.of = self.of[self.of]
        self._changes = np.append(0, np.cumsum(self.of[1:] != self.of[:-1]))

    def one(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Whether the places from ``a`` to ``a_end`` and from ``b`` to ``b_end`` are all in one group."""
        return (self.of[a] == self.of[b]) & (self._changes[a] == self._changes[a_end - 1]) & (self._changes[b] == self._changes[b_end - 1])


def join_tries(values: np.ndarray, pairs: np.ndarray, budget: int) -> np.ndarray:
    """Group fingerprints that differ in at most ``budget`` bits; returns the first place of each one's group.

    ``pairs`` has a line ``a, a_end, b, b_end`` for every two runs of
    ``values`` to compare; the runs are the same or don't overlap, and each
    one ascends.
    """
    groups, ones = Groups(len(values)), {}

    def ones_before(bit: int) -> np.ndarray:
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum(values >> np.uint64(BITS - 1 - bit) & np.uint64(1), dtype=np.int64))
        return ones[bit]

    def compare(a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray, limit: int) -> None:
        width = b_end - b
        count = (a_end - a) * width
        pair = np.repeat(np.arange(len(a)), count)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        one, other = a[pair] + within // width[pair], b[pair] + within % width[pair]
        near = (one != other) & (np.bitwise_count(values[one] ^ values[other]) <= limit)
        if near.any():
            groups.join(one[near], other[near])

    # Close fingerprints first: what they join needn't be followed again.
    for limit in sorted({min(1, budget), budget}):
        open_pairs = [(0, np.column_stack([pairs, np.zeros(len(pairs), np.int64)]))]
        while open_pairs:
            bit, nodes = open_pairs.pop()
            if len(nodes) > FRONTIER:
                open_pairs += [(bit, nodes[: len(nodes) // 2]), (bit, nodes[len(nodes) // 2 :])]
                continue
            a, a_end, b, b_end, differing = nodes.T
            follow = ~groups.one(a, a_end, b, b_end)
            small = (a_end - a) * (b_end - b) <= SMALL_PAIR
            compare(*(x[follow & small] for x in (a, a_end, b, b_end)), limit)
            a, a_end, b, b_end, differing = nodes[follow & ~small].T
            if not len(a):
                continue
            before = ones_before(bit)
            a_cut, b_cut = a_end - (before[a_end] - before[a]), b_end - (before[b_end] - before[b])
            below = [(a, a_cut, b, b_cut, differing), (a_cut, a_end, b_cut, b_end, differing), (a, a_cut, b_cut, b_end, differing + 1)]
            other = a != b  # a node and itself have one mixed pair
            below.append(tuple(x[other] for x in (a_cut, a_end, b, b_cut, differing + 1)))
            children = np.concatenate([np.column_stack(x) for x in below])
            filled = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= limit)
            open_pairs.append((bit + 1, children[filled]))
    return groups.of


def linked_fingerprints(distinct: DataFrame, budget: int = 4, trie_size: int = TRIE_SIZE) -> DataFrame:
    """Links ``a, b`` that lead from each of ``distinct(fingerprint)`` to all others within ``budget`` bits, directly or through others."""
    width = -(-BITS // (budget + 1))
    band = lambda k: F.concat_ws(":", F.lit(k), F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(F.lit((1 << min(width, BITS - k * width)) - 1)))
    bands = F.array(*(band(k) for k in range(budget + 1))) if budget else F.array(F.col("fingerprint").cast("string"))
    keyed = distinct.select(F.explode(bands).alias("key"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_tiles(batches):
            values, part = table["fingerprint"].to_numpy().view(np.uint64), table["part"].to_numpy()
            tile = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            order = np.lexsort((values, part, tile))
            values, part = values[order], part[order]
            cuts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (tile[1:] != tile[:-1])))
            ends = np.append(cuts[1:], len(values))
            # A tile of two parts has two runs, which are compared with each other; others have one.
            first = np.searchsorted(cuts, starts[:-1])
            last = np.append(first[1:], len(cuts)) - 1
            mixed = (table["low"].to_numpy() != table["high"].to_numpy())[starts[:-1]]
            use = ~mixed | (first != last)
            runs = np.column_stack([cuts[first], ends[first], cuts[last], ends[last]])[use]
            group = join_tries(values, runs, budget)
            linked = group != np.arange(len(group))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (values[linked], values[group[linked]])], ["a", "b"])

    return tiled(keyed, "fingerprint", trie_size).mapInArrow(run, "a long, b long")


def simhash_groups(documents: DataFrame, budget: int = 4, words: int = 4, seed: int = 42, trie_size: int = TRIE_SIZE) -> DataFrame:
    """Group ``documents(doc_id, text)`` whose fingerprints differ in at most ``budget`` bits, directly or through others.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    of the group, for every row.  Null and blank texts have fingerprint 0 and
    are linked like any other.  Rows without an id take no part and have no
    component; rows that share an id are grouped by their own texts.
    """
    rows = materialize(fingerprints(documents, words, seed), "fingerprints")
    distinct = materialize(rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = materialize(linked_fingerprints(distinct.select("fingerprint"), budget, trie_size), "fingerprint-links")
    groups = components(links).toDF("fingerprint", "group")
    found = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    firsts = found.groupBy("group").agg(F.min("first").alias("component_id"))
    found = found.select("fingerprint", "group").join(firsts, "group").drop("group")
    return rows.join(found, "fingerprint", "left").select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
