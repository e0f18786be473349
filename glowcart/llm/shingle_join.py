"""Exact self-join of documents whose sets of word shingles are similar, by partitioning the universe of shingles.

Two sets with a Jaccard similarity of at least ``t`` differ in at most
``H = (|r| + |s|)(1 - t) / (1 + t)`` elements.  Hashing every shingle to one
of ``m`` segments spreads these differences, so some segments hold (almost)
the same shingles in both sets:

* an *exact* segment must be equal; it weighs 1,
* a *one-deletion* segment may differ by one shingle; it weighs 2.  It is
  indexed with all subsets that lack one shingle.

With a total weight of more than ``H``, two similar sets share a signature.
Sets are grouped in bands of similar size; each band gets the allocation of
segments with the lowest cost (signatures written and chance matches).

An empty segment is shared by chance and yields no signature.  A set whose
empty segments weigh less than what the allocation has to spare is found all
the same.  The few others are also hashed by a second seed, then a third, and
what is still left after the last one is indexed with its empty segments, so
that no link is lost.  In the same way, a set does without signatures that
many sets share, such as those of a common passage, if it can spare them.

Sharing a signature makes a candidate; every candidate is verified on whole
sets.  Shingles and sets are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.llm.links import linked_groups
from glowcart.llm.wordhash import mix, slices, word_hashes
from glowcart.sources.tables import materialize

#: Seeds by which a set is hashed before its empty segments are indexed.
SEEDS = 3
#: What a match by chance costs, in written signatures.
CHANCE_MATCH_COST = 600
#: Bits of the filter that keeps texts without candidates out of the verification.
SIEVE_BITS = 1 << 22
#: A signature that more sets share is common.
COMMON_KEY = 10
#: Places of a set's parity, which tells most unlike sets apart without their elements.
PARITY_BITS = 1024
_SCALE = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words.

    A text with fewer words is one run as a whole; one without words has none.
    """
    for _, _, data, starts in slices(texts):
        hashes, first = word_hashes(data, starts)
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            runs = runs * _SCALE + hashes[k : len(hashes) - words + 1 + k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            else:
                whole = np.full(min(b - a, 1), b - a, np.uint64)
                for h in hashes[a:b]:
                    whole = whole * _SCALE + h
                yield mix(whole)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mix(np.add.reduce(mix(shingles ^ _SCALE), keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64)) if len(shingles) else 0


@dataclass(frozen=True)
class Band:
    """Sizes ``low`` to ``high`` of a pair's larger set, and how their segments are allocated."""

    low: int
    high: int
    exact: int
    one_deletion: int
    spare: int  # weight beyond the differences that similar sets can have


@lru_cache(maxsize=100_000)
def band(number: int, percent: int) -> Band:
    """The ``number``-th band for a similarity of ``percent`` / 100, with its cheapest allocation."""
    low = 1
    for _ in range(number):
        low = max(low + 1, low * 5 // 4)
    high = max(low + 1, low * 5 // 4) - 1
    differences = 2 * high * (100 - percent) // (100 + percent)
    best = None
    for spare in range(1, max(4, differences // 5)):
        weight = differences + spare
        for one_deletion in {*range(min(weight // 2, 12) + 1)}:
            exact = weight - 2 * one_deletion
            segments = exact + one_deletion
            size = low / segments
            empty, single = np.exp(-size), size * np.exp(-size)
            trivial = exact * empty + 2 * one_deletion * (empty + single)
            chance = trivial / spare  # at 1 and above, most sets would need another seed
            written = exact + one_deletion * (1 + size)
            cost = written * (1 + 2 * chance**2) + CHANCE_MATCH_COST * (exact * np.exp(-2 * size) + one_deletion * np.exp(-2 * size + 2))
            if best is None or cost < best[0]:
                best = (cost, exact, one_deletion, spare)
    return Band(low, high, *best[1:])


def bands_of(size: int, percent: int) -> Iterator[tuple[int, Band]]:
    """The bands in which a set of ``size`` can meet a similar one that is at least as large."""
    number = _first_band(size, percent)
    while (found := band(number, percent)).low * percent <= size * 100:
        yield number, found
        number += 1


@lru_cache(maxsize=100_000)
def _first_band(size: int, percent: int) -> int:
    number = 0
    while band(number, percent).high < size:
        number += 1
    return number


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a set, and a tag for each; similar sets that differ share at least one.

    A tag holds the band and seed, the weight of signatures that the set can
    do without there, and the signature's own weight.
    """
    found, tags = [], []

    def add(values: np.ndarray, weight: np.ndarray, salt: int, spare: int) -> None:
        found.append(mix(values))
        tags.append((salt << 32) + (spare << 2) + weight)

    for number, own in bands_of(len(shingles), percent):
        if own.high * 2 * (100 - percent) < 100 + percent:
            continue  # similar sets of this size are equal
        segments = own.exact + own.one_deletion
        for seed in range(SEEDS):
            salt = np.array([number * SEEDS + seed + 1], np.uint64)
            values = np.sort(mix(shingles ^ mix(salt)))
            segment = ((values >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            filled, sizes = segment[starts], np.diff(np.append(starts, len(segment)))
            values = mix(values)
            sums = np.add.reduceat(values, starts)
            name = mix(np.arange(segments, dtype=np.uint64) + (salt << np.uint64(32)))
            pairs = filled < own.one_deletion
            empty_exact = own.exact - int((~pairs).sum())
            nearly_empty = own.one_deletion - int((sizes[pairs] > 1).sum())
            spare = max(own.spare - empty_exact - 2 * nearly_empty, 0)
            add(sums + name[filled], 1 + pairs, int(salt[0]), spare)
            within = np.repeat(pairs & (sizes > 1), sizes)
            if within.any():
                add(np.repeat(sums, sizes)[within] - values[within] + name[segment[within]], np.full(int(within.sum()), 2), int(salt[0]), spare)
            if spare:
                break
        else:
            empty = np.setdiff1d(np.arange(segments), filled)
            single = filled[pairs & (sizes == 1)]
            empty = np.append(empty, single)
            add(name[empty], np.ones(len(empty), np.int64), int(salt[0]), 0)
    return (np.concatenate(found), np.concatenate(tags)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def without_common_keys(rows: DataFrame) -> DataFrame:
    """Drop common keys from the ``rows(key, member, tag)`` of members that can spare all of theirs.

    A similar pair shares keys of at least the weight that its better placed
    member can spare; if that member's common keys weigh less, the pair also
    shares one that isn't common.
    """
    band, spare, weight = F.shiftright("tag", 32), F.shiftright("tag", 2).bitwiseAND(F.lit((1 << 30) - 1)), F.col("tag").bitwiseAND(F.lit(3))
    rows = rows.withColumn("common", F.count("*").over(Window.partitionBy("key")) > COMMON_KEY).withColumn("band", band)
    needed = F.sum(F.when(F.col("common"), weight).otherwise(0)).over(Window.partitionBy("member", "band")) >= spare
    return rows.withColumn("needed", needed).where(~F.col("common") | F.col("needed"))


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's elements falls to each of ``PARITY_BITS`` places, as 64-bit numbers.

    Two sets differ in at least as many elements as their parities do in bits.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def described(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``parity`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s), parity(s)) for s in shingle_sets(batch.column("text"), words)]
            counts, ids, parities = zip(*found, strict=True) if found else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()), pa.array(parities, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "parity"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()), T.StructField("parity", T.ArrayType(T.LongType()))]))


def indexed(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Signatures as ``key``, set ids as ``member`` and the ``tag``, for all sets; a task writes those of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first in range(0, len(batch), 2000):
                keys, tags, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
                for shingles in shingle_sets(batch.column("text").slice(first, 2000), words):
                    own = set_id(shingles)
                    if len(shingles) and own not in seen:
                        seen.add(own)
                        for column, part in zip((keys, tags), signatures(shingles, percent), strict=True):
                            column.append(part)
                        owners.append((own, len(keys[-1])))
                ids, counts = np.array(owners, np.int64).reshape(-1, 2).T
                columns = np.concatenate(keys).view(np.int64), np.repeat(ids, counts), np.concatenate(tags)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "member", "tag"])

    return documents.select("text").mapInArrow(run, "key long, member long, tag long")


def sieve(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds the hashes of all ``ids(id)``; others are mostly absent."""
    bits = np.zeros(SIEVE_BITS, bool)
    bits[ids.select(F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS)).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    return np.packbits(bits)


def possible(one: Column, other: Column, percent: int) -> Column:
    """Whether two sets may be similar by ``n_shingles`` and ``parity``: their parities differ in no more bits than the sets may."""
    differing = sum(F.bit_count(one["parity"][k].bitwiseXOR(other["parity"][k])) for k in range(PARITY_BITS // 64))
    least = F.greatest(F.abs(one["n_shingles"] - other["n_shingles"]), differing)
    return least * (100 + percent) <= (one["n_shingles"] + other["n_shingles"]) * (100 - percent)


def verified(documents: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs(a, b)`` of set ids whose sets are similar enough, compared as whole sets.

    ``sets(set_id, doc_id)`` names one document for each set.
    """
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().join(sets, "set_id")
    bitmap = sieve(wanted.select(F.col("doc_id").alias("id")))
    rows = documents.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE_BITS)).cast("int").alias("bit"), "text").where("doc_id is not null")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = np.unpackbits(bitmap).astype(bool), set()
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch.column("bit").to_numpy()]))
            found = []
            for shingles in shingle_sets(batch.column("text"), words):
                own = set_id(shingles)
                if len(shingles) and own not in seen:
                    seen.add(own)
                    found.append((own, shingles.view(np.int64)))
            ids, contents = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(contents, pa.list_(pa.int64()))], ["set_id", "shingles"])

    contents = rows.mapInArrow(shingled, "set_id long, shingles array<long>").join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])
    contents = materialize(contents, "shingle-sets")
    both = (
        pairs.join(contents.select(F.col("set_id").alias("a"), F.col("shingles").alias("first")), "a")
        .join(contents.select(F.col("set_id").alias("b"), F.col("shingles").alias("second")), "b")
    )

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first, second in zip(batch.column("first"), batch.column("second"), strict=True):
                r, s = first.values.to_numpy(), second.values.to_numpy()
                common = len(np.intersect1d(r, s, assume_unique=True))
                keep.append(100 * common >= percent * (len(r) + len(s) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "first", "second").mapInArrow(similar, "a long, b long")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents(doc_id, text)`` by links between texts whose Jaccard similarity is ``percent`` / 100 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to, for every row.  Texts that are null or without words
    are linked with nothing.  Rows without an id take no part and have no
    component; rows that share an id are grouped by their own texts.

    Equal sets count as one set from the start.
    """
    rows = materialize(described(documents, words), "shingle-counts")
    sets = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"))
    sets = materialize(sets, "distinct-sets")
    sketches = sets.select(F.col("set_id").alias("member"), F.struct("n_shingles", "parity").alias("sketch"))
    groups = linked_groups(
        indexed(documents.where("doc_id is not null"), words, percent),
        lambda members: members.join(sketches, "member"),
        lambda one, other: possible(one, other, percent),
        lambda pairs: verified(documents, sets, pairs, words, percent),
        without_common_keys,
    ).toDF("set_id", "group")
    found = sets.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    found = found.select("set_id", "group").join(found.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").drop("group")
    return (
        rows.join(found, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("doc_id"))).alias("component_id"))
    )


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without the near copies: of each group only the smallest id stays, all columns unchanged.

    Rows without an id or without words stay.
    """
    dropped = similar_groups(documents, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
