"""Language-model scores from a weighted backoff automaton over words.

Words and pairs of words are counted over all training texts.  Each word is a
state; an arc for each word that follows it notably often carries the
discounted log-probability, and a failure arc carries the weight for going
back to the root, where every word has its smoothed overall probability.
Scoring walks a text once from left to right: follow the arc if there is one,
else pay the failure arc and read the word at the root.

The most frequent words and arcs, up to ``STATES`` of each, are sent to every
task.  All rarer ones stay in a table that grows with the corpus, and are
joined with the places that need them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.llm.wordhash import slices, word_hashes
from glowcart.sources.tables import materialize

#: Words, and pairs of them, that are sent to every task at most.
STATES = 1_000_000
#: What each seen pair gives up for unseen ones, and the count from which a pair can be an arc.
DISCOUNT, LEAST_PAIRS = 0.75, 3
#: Natural logarithm by which an arc must improve on the root over all its occurrences.
LEAST_GAIN = 4.0
#: The token after each text's last word.
END = np.int64(-1)
#: Distinct entries that a task counts before it hands them on.
HELD_ENTRIES = 500_000
#: Bits that tell most absent keys apart from present ones without a join; a power of two.
MARKS = 1 << 27


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, all word hashes with an end after each text, and where each text starts."""
    for first, end, data, starts in slices(texts):
        hashes, first_word = word_hashes(data, starts)
        yield first, np.insert(hashes.view(np.int64), first_word[1:], END), first_word + np.arange(end - first + 1)


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes."""
    own = before.view(np.uint64)
    return (own << np.uint64(21) | own >> np.uint64(43)).view(np.int64) ^ after


def counted(texts: DataFrame, columns_of: Callable[[np.ndarray], tuple[np.ndarray, ...]], names: tuple[str, ...]) -> DataFrame:
    """How often, ``n``, each word or pair in ``names`` occurs in ``texts(text)``; tasks add up before anything is shuffled."""

    def added_up(times: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
        keys = pair_keys(*columns) if len(columns) == 2 else columns[0]
        if not len(keys):
            return times, *columns
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return np.add.reduceat(times[order], starts), *(column[order[starts]] for column in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        merged = lambda: added_up(*(np.concatenate(x) for x in zip(*held, strict=True)))
        waiting = 0
        for batch in batches:
            for _, words, _ in tokens(batch.column("text")):
                columns = columns_of(words)
                held.append(added_up(np.ones(len(columns[0]), np.int64), *columns))
                waiting += len(held[-1][0])
                if waiting > HELD_ENTRIES:
                    held = [merged()]
                    waiting = len(held[0][0])
                    if waiting > HELD_ENTRIES // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["n", *names])
                        waiting = 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["n", *names])

    return texts.mapInArrow(run, ", ".join(f"{name} long" for name in ("n", *names))).groupBy(*names).agg(F.sum("n").alias("n"))


def marks(keys: DataFrame) -> np.ndarray:
    """``MARKS`` bits, 64 to a number, of which each ``key`` sets the one at its lowest digits."""
    at, bit = F.expr(f"shiftright(key & {MARKS - 1}L, 6)"), F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = keys.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(MARKS // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those that set ``bits``; false only if it is not."""
    return (bits[(keys & (MARKS - 1)) >> 6] >> (keys & 63)) & 1 == 1


def _least_sent(counts: DataFrame) -> int:
    """The smallest ``n`` that at most ``STATES`` rows reach."""
    found = counts.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    fitting = np.cumsum(found["count"].to_numpy()) <= STATES
    times = found["n"].to_numpy()
    return int(times[fitting][-1]) if fitting.any() else int(times.max(initial=0)) + 1


def _found(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in an ascending list, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


@dataclass(frozen=True)
class Automaton:
    """Frequent words in ascending order with their root weights and failure arcs, and frequent pairs.  Natural logarithms."""

    total: int  # training tokens
    distinct: int
    words: np.ndarray
    root: np.ndarray
    failure: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray  # what a pair's arc adds to failure arc and root weight; 0 if it has none
    rare_arcs: np.ndarray  # marks of the pairs whose arcs are only in the table

    def walk(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token what the traversal adds, as far as the automaton knows; its place among the frequent words; and its pair.

        Words without a place lack their root weight and failure arc.  A pair
        is the key of an arc to look up in the table, or 0.  A text starts in
        the state of the end before it.
        """
        own, pairs = _found(self.words, words), pair_keys(np.append(END, words[:-1]), words)
        before, known = np.append(_found(self.words, np.array([END])), own[:-1]), _found(self.pairs, pairs)
        added = np.zeros(len(words))
        for places, weights in ((own, self.root), (before, self.failure), (known, self.gains)):
            added[places >= 0] += weights[places[places >= 0]]
        return added, own, np.where((known < 0) & marked(self.rare_arcs, pairs), pairs, 0)


def fit(texts: DataFrame) -> tuple[Automaton, DataFrame]:
    """Count ``texts(text)`` and build the automaton.

    Also returns the table of all words and arcs: a word's ``key`` with its
    count ``n``, and with its failure arc as ``weight``; a pair's ``key`` with
    what its arc adds as ``weight``.
    """
    words = materialize(counted(texts, lambda found: (found,), ("key",)), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # A pair can't be seen more often than its words.
    able = words.where(F.col("n") >= LEAST_PAIRS)
    bits = marks(able)

    def pairs_of(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, own = np.append(END, found[:-1]), marked(bits, found)
        both = own & np.append(marked(bits, np.array([END])), own[:-1])
        return before[both], found[both]

    pairs = materialize(counted(texts, pairs_of, ("before", "after")).where(F.col("n") >= LEAST_PAIRS), "pair-counts")
    pairs = pairs.join(able.toDF("before", "n_before"), "before").join(able.toDF("after", "n_after"), "after")
    key = F.expr("(shiftleft(before, 21) | shiftrightunsigned(before, 43)) ^ after")
    weight, root = F.log((F.col("n") - DISCOUNT) / F.col("n_before")), F.log((F.col("n_after") + 1) / F.lit(float(total + distinct + 1)))
    pairs = pairs.select("before", key.alias("key"), "n", weight.alias("arc"), root.alias("root"))
    pairs = pairs.withColumn("useful", F.col("n") * (F.col("arc") - F.col("root")) >= LEAST_GAIN)
    # Frequent pairs are kept without an arc too, so that none of them is ever looked up.
    pairs = materialize(pairs.where(F.col("useful") | (F.col("n") * STATES >= total)), "arcs")

    # What the arcs of a state leave over is shared by all other words in proportion to their root weights.
    left = lambda taken: F.greatest(1 - F.sum(F.exp(taken)), F.lit(1e-12))
    failures = materialize(pairs.where("useful").groupBy("before").agg(F.log(left("arc") / left("root")).alias("weight")), "failure-arcs")
    gain = F.when(F.col("useful"), F.col("arc") - F.col("root") - F.col("weight")).otherwise(0.0)
    arcs = materialize(pairs.join(failures, "before", "left").select("key", (F.col("n") >= _least_sent(pairs)).alias("frequent"), gain.alias("weight")), "arc-gains")
    failures = failures.withColumnRenamed("before", "key")

    sent = words.where(F.col("n") >= _least_sent(words)).join(failures, "key", "left").select("key", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")).orderBy("key").toArrow()
    sent_arcs = arcs.where("frequent").orderBy("key").toArrow()
    rare = arcs.where("not frequent").select("key", "weight")
    automaton = Automaton(
        total, distinct, sent["key"].to_numpy(), np.log((sent["n"].to_numpy() + 1) / (total + distinct + 1)), sent["weight"].to_numpy(),
        sent_arcs["key"].to_numpy(), sent_arcs["weight"].to_numpy(), marks(rare),
    )
    return automaton, words.unionByName(failures.unionByName(rare), allowMissingColumns=True)


def score(documents: DataFrame, automaton: Automaton, table: DataFrame) -> DataFrame:
    """Log10-probabilities of ``documents(doc_id, text)``, one row for each.

    ``n_tokens`` counts words and the end, ``n_known`` those that training
    has seen; ``base_score`` uses overall word counts alone, ``score`` the
    automaton and, for what it lacks, the ``table`` that ``fit`` returns with
    it.  A null text counts as empty.
    """
    rows = documents.select("doc_id", "text")
    scale, unseen = np.log(10.0), -np.log(automaton.total + automaton.distinct + 1)
    fields = [T.StructField("row", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_frequent", T.LongType()), T.StructField("base", T.DoubleType()), T.StructField("walked", T.DoubleType())]
    schema = T.StructType([rows.schema["doc_id"], *fields, T.StructField("keys", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, found, starts in tokens(batch.column("text")):
                added, places, pairs = automaton.walk(found)
                # A word without a place is looked up once, for its root weight and for the failure arc to the next word.
                rare = places < 0
                base = np.full(len(found), unseen)
                base[~rare] = automaton.root[places[~rare]]
                added[rare] += unseen
                wanted = np.stack([rare, pairs != 0], axis=1)
                ends = np.append(0, np.cumsum(wanted.sum(axis=1)))[starts]
                n = len(starts) - 1
                columns = [batch.column("doc_id").slice(first, n), pa.array(np.arange(row, row + n)), pa.array(np.diff(starts))]
                columns += [pa.array(np.add.reduceat((~rare).astype(np.int64), starts[:-1]))]
                columns += [pa.array(np.add.reduceat(x, starts[:-1]) / scale) for x in (base, added)]
                keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.stack([found, pairs], axis=1)[wanted]))
                yield pa.RecordBatch.from_arrays([*columns, keys], schema.names)
                row += n

    walked = materialize(rows.mapInArrow(run, schema), "walked-texts")
    # Texts count words outside the automaton as unseen; what the table knows about them and their pairs comes on top.
    base = F.coalesce(F.log10(F.col("n") + 1), F.lit(0.0))
    more = base + F.coalesce(F.col("weight") / F.lit(float(scale)), F.lit(0.0))
    found = walked.select("row", F.explode("keys").alias("key")).join(table, "key")
    found = found.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(base).alias("more_base"), F.sum(more).alias("more"))
    total = lambda own, other: (F.col(own) + F.coalesce(other, F.lit(0))).alias(own)
    scored = walked.join(found, "row", "left").select("doc_id", "n_tokens", total("n_frequent", "rare_known"), total("base", "more_base"), total("walked", "more"))
    return scored.toDF("doc_id", "n_tokens", "n_known", "base_score", "score")
