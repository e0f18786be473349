"""Spelling variants: words that differ by one character, led back to their most frequent form.

Words that are one edit apart agree on their first or their last half.  Spark
deals them by these halves, and every task compares its words in dense tiles:
code points stand in a matrix, once aligned at the start and once at the end,
and a pair is one edit apart if common start and common end together reach the
longer word's length minus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcart.llm.tiles import tiled, whole_tiles
from glowcart.sources.tables import materialize

#: Latin letters with and without accents.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
#: Words with a common half that are compared as one tile.
TILE_SIZE = 4096
#: Code points that are compared at once.
COMPARED_CELLS = 1 << 22


def ascii_lower(text: Column) -> Column:
    """``text`` with ``A-Z`` in lower case and all other characters unchanged."""
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` for every maximal run of letters in ``documents(doc_id, text)``, in lower case."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    return runs.withColumn("run", ascii_lower(F.col("run")))


def _code_points(words: list[str], width: int) -> np.ndarray:
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), width)
    return points.astype(np.uint8) if points.max(initial=0) < 256 else points


def one_edit_pairs(words: list[str], ends: np.ndarray, part: np.ndarray, mixed: np.ndarray, by_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs that are one edit apart, among each word and those after it up to ``ends``.

    Where ``mixed`` is set, only words of different ``part`` count.  Where
    ``by_end`` is set the words share their last half, and pairs that share
    the first one too are left to the tile of that half.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    width = int(length.max(initial=1))
    starts, tails = _code_points([w.ljust(width, "\0") for w in words], width), _code_points([w.rjust(width, "\0") for w in words], width)
    count = ends - np.arange(len(words)) - 1
    before = np.append(0, np.cumsum(count))
    first = 0
    while first < len(words):
        end = max(first + 1, int(np.searchsorted(before, before[first] + COMPARED_CELLS // width, "right")) - 1)
        one = np.repeat(np.arange(first, end), count[first:end])
        other = one + 1 + np.arange(len(one)) - (before[one] - before[first])
        longer = np.maximum(length[one], length[other])
        # Two words that are both a character short of their tile's length meet in the tile of their own.
        differing = starts[one] != starts[other]
        prefix = differing.argmax(axis=1)
        suffix = (tails[one] != tails[other])[:, ::-1].argmax(axis=1)
        near = (prefix + suffix >= longer - 1) & (~mixed[one] | (part[one] != part[other])) & (~by_end[one] | (prefix < longer // 2))
        yield one[near], other[near]
        first = end


def near_words(words: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """For each of ``words(word, n)`` that has words one edit away: their number ``n_near``, and the most frequent one as ``best``.

    ``best`` holds ``less``, minus its count, and ``word``; of equally
    frequent ones it is the first in code-point order.
    """
    # A pair belongs to the length of its longer word; a shorter one joins it there.
    roles = F.explode(F.array(F.lit(0), F.lit(1)))
    placed = words.select("word", "n", roles.alias("short")).withColumn("length", F.length("word") + F.col("short"))
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(F.struct(F.lit(False).alias("by_end"), F.left("word", half).alias("half")), F.struct(F.lit(True).alias("by_end"), F.right("word", half).alias("half")))
    placed = placed.select("word", "n", "length", F.explode(halves).alias("at")).select("word", "n", "length", "at.by_end", F.concat_ws(":", "length", "at.by_end", "at.half").alias("key"))
    schema = "word string, n_near long, less long, near string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_tiles(batches):
            length = table["length"].to_numpy()
            # Tiles of one length are compared together, so that no long word widens the matrix of short ones.
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                yield compared(table.take(pa.array(own)), np.searchsorted(own, starts))

    def compared(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        words, n, part = table["word"].to_pylist(), table["n"].to_numpy(), table["part"].to_numpy()
        own_length = np.fromiter(map(len, words), np.int64, len(words)) == table["length"].to_numpy()
        ends = np.repeat(starts[1:], np.diff(starts))
        mixed = table["low"].to_numpy() != table["high"].to_numpy()
        found = [(one, other) for one, other in one_edit_pairs(words, ends, part, mixed, table["by_end"].to_numpy(zero_copy_only=False))]
        one, other = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        meant = own_length[one] | own_length[other]
        one, other = np.concatenate([one[meant], other[meant]]), np.concatenate([other[meant], one[meant]])
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((rank[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.append(True, one[1:] != one[:-1])[: len(one)])
        columns = [table["word"].take(pa.array(one[first])).combine_chunks(), pa.array(np.diff(np.append(first, len(one)))), pa.array(-n[other[first]]), table["word"].take(pa.array(other[first])).combine_chunks()]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "less", "near"])

    found = tiled(placed, "word", tile_size).mapInArrow(run, schema)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", F.col("near").alias("word"))).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """The last word that ``forms(word, form)`` lead to from each ``word``; forms must not run in circles.

    Every round doubles the steps that a word has taken.
    """
    found, moved = materialize(forms.select("word", F.col("form").alias("root")), "word-roots"), True
    while moved:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        found, moved = stepped.select("word", "root"), not stepped.where("moved").isEmpty()
    return found


def spelling_variants(runs: DataFrame, shortest: int = 5, least: int = 3, lead: int = 2, tile_size: int = TILE_SIZE) -> DataFrame:
    """Words of ``runs(run)`` and the forms they are variants of.

    Words are the distinct runs of at least ``shortest`` characters that
    occur at least ``least`` times.  Returns for each ``word`` its count
    ``n``, the number ``n_near`` of words one edit away, and the most frequent
    of these as ``form`` with its count ``form_n`` if that is at least
    ``lead`` times ``n``, else null.  ``root`` is the word that forms lead to
    in the end; without a form, the word itself.  Null runs are ignored.
    """
    if lead < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = runs.where(F.length("run") >= shortest).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    words = materialize(words, "word-counts")
    leads = -F.col("best.less") >= lead * F.col("n")
    found = words.join(near_words(words, tile_size), "word", "left")
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.word")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "spelling-forms")
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
