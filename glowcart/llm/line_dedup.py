"""Near-duplicate lines by a segment-partition edit join, in DataFrame functions only.

Two lines within ``distance`` edits of each other share at least one of
``distance + 1`` segments: cut the shorter line evenly, and one piece occurs
unchanged in the longer one, shifted by few characters.  So each line is
indexed by its own segments and probes with the substrings at which segments
of a line that is 0 to ``distance`` characters shorter can lie.  Lines that
share a key are candidates; a banded bit-parallel edit distance decides.

Equal lines count as one from the start.

Short lines repeat by chance, so they only count as part of a repeated passage:
when they equal an earlier line and no other text parts them from a longer line
that repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.llm.links import linked_groups
from glowcart.sources.tables import materialize

#: Shorter lines count only within repeated passages.
SHORTEST_LINE = 40
#: A line is frequent if it makes up more than this share of all lines; there are at most 1 / share such lines.
FREQUENT_SHARE = 0.001
#: Letters whose counts tell unlike candidates apart before their distance is computed.
COUNTED_LETTERS = "etaoinshrdlucmgfpbvwykqz .,|éèöüñó"


def edit_distance_within(one: Column, other: Column, limit: int) -> Column:
    """Whether two texts lie within ``limit`` edits of each other; both must be longer than ``limit``.

    The columns of the edit table differ from their neighbours by -1, 0 or 1.
    Only the ``2 * limit + 1`` cells around the diagonal matter; their
    differences are kept as bits of two numbers, and one step of additions
    and shifts moves all of them on by one character.
    """
    width = 2 * limit + 1
    full = (1 << width) - 1
    swap = F.length(one) < F.length(other)
    long, short = F.when(swap, other).otherwise(one), F.when(swap, one).otherwise(other)
    bits = lambda value: F.lit(value).cast("int")
    inverse = lambda value: value.bitwiseXOR(bits(full))
    is_set = lambda value, mask: F.when(value.bitwiseAND(mask) != 0, 1).otherwise(0)

    def matches(letters: Column) -> Column:
        """For each character of the short text, which of the long text's characters in the band equal it."""
        equal = lambda letter, at: [F.when(F.get(letters["long"], at + (k - limit)) == letter, bits(1 << k)).otherwise(bits(0)) for k in range(width)]
        return F.transform(letters["short"], lambda letter, at: reduce(Column.bitwiseOR, equal(letter, at)))

    def step(state: Column, match: Column) -> Column:
        carried = (match.bitwiseAND(state["up"]) + state["up"]).bitwiseAND(bits(full)).bitwiseXOR(state["up"])
        diagonal = carried.bitwiseOR(match).bitwiseOR(state["down"])

        def moved(same: Column) -> Column:
            right, left = state["down"].bitwiseOR(inverse(same.bitwiseOR(state["up"]))), same.bitwiseAND(state["up"])
            half = F.shiftright(same, 1)
            # Inside the table the cost follows the diagonal; at its lower edge it follows that row of cells.
            cost = F.when(state["edge"] == 0, 1 - is_set(same, bits(1 << (width - 1)))).otherwise(is_set(right, state["edge"]) - is_set(left, state["edge"]))
            edge = F.when(state["inside"] > 1, bits(0)).when(state["inside"] == 1, bits(1 << (width - 2))).otherwise(F.shiftright(state["edge"], 1))
            return F.struct(
                left.bitwiseOR(inverse(half.bitwiseOR(right))).alias("up"), half.bitwiseAND(right).alias("down"),
                (state["cost"] + cost).alias("cost"), edge.alias("edge"), (state["inside"] - 1).alias("inside"),
            )

        return F.get(F.transform(F.array(diagonal), moved), F.lit(0))

    start = F.struct(
        bits((full << limit) & full).alias("up"), bits(0).alias("down"), bits(limit).alias("cost"), bits(0).alias("edge"), (F.length(long) - limit).alias("inside"),
    )
    letters = F.array(F.struct(F.split(long, "").alias("long"), F.split(short, "").alias("short")))
    cost = F.aggregate(F.get(F.transform(letters, matches), F.lit(0)), start, step, lambda state: state["cost"])
    return F.when(F.abs(F.length(one) - F.length(other)) > limit, False).otherwise(cost <= limit)


def _lines(documents: DataFrame, shortest: int) -> DataFrame:
    """``doc_id``, ``line_number`` (from 0), ``line`` and its 64-bit hash ``line_id``, of lines that are long enough."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_number", "line"))
    return lines.where(F.length("line") >= shortest).withColumn("line_id", F.xxhash64("line"))


def segment_keys(line: Column, distance: int) -> Column:
    """Hashes of the substrings at which a segment of a line that is up to ``distance`` characters shorter can lie.

    Those for the line's own length at their own places are its segments.
    """
    parts, keys = distance + 1, []
    for shorter in range(distance + 1):
        length = F.length(line) - shorter
        for part in range(parts):
            # Even segments; the last ones are a character longer when the length doesn't divide.
            size = F.floor((length + part) / parts)
            start = sum((F.floor((length + k) / parts) for k in range(part)), F.lit(0))
            # Edits left of the segment shift it, edits right of it must make up for the rest.
            for shift in range(max(-part, shorter - (distance - part)), min(part, shorter + (distance - part)) + 1):
                text = line.substr((start + shift + 1).cast("int"), size.cast("int"))
                keys.append(F.xxhash64(text, length, F.lit(part)))
    return F.array(*keys)


def letter_counts(line: Column) -> Column:
    """How often each of ``COUNTED_LETTERS`` occurs."""
    return F.array(*(F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit(""))) for letter in COUNTED_LETTERS))


def repeated_lines(documents: DataFrame, distance: int = 2, shortest: int = SHORTEST_LINE) -> DataFrame:
    """Lines of ``documents(doc_id, text)`` that repeat an earlier one, up to ``distance`` edits.

    Returns ``doc_id``, ``line_number`` (from 0), ``first_doc_id`` and
    ``first_line_number``.  Links between lines carry on: a line belongs to
    the first line, by id and number, that links lead to.  Lines with fewer
    than ``shortest`` characters count if they equal an earlier one and only
    repeated or blank lines stand between them and a longer repeated line.  Rows without an id or text
    take no part; of rows that share an id, equal places count once.
    """
    if shortest < 3 * (distance + 1):
        raise ValueError("lines must be longer than three characters for each segment")
    lines = _lines(documents.where("doc_id is not null"), shortest)
    place = F.struct(F.col("doc_id").alias("first_doc_id"), F.col("line_number").alias("first_line_number"))
    places = materialize(lines.select("doc_id", "line_number", "line_id"), "line-places")
    known = materialize(places.groupBy("line_id").agg(F.count("*").alias("times"), F.min(place).alias("first")), "distinct-lines")

    # A frequent line would bring the same keys again and again, so only its first place brings them.
    frequent = known.where(F.col("times") > FREQUENT_SHARE * places.count()).select("line_id", "first")
    once = lines.join(F.broadcast(frequent), "line_id", "left").where(F.col("first").isNull() | (F.col("first") == place))
    keys = once.select(F.explode(segment_keys(F.col("line"), distance)).alias("key"), F.col("line_id").alias("member"))

    texts: list[DataFrame] = []

    def describe(members: DataFrame) -> DataFrame:
        wanted = members.withColumnRenamed("member", "line_id").join(known, "line_id").select("line_id", "first.*").toDF("line_id", "doc_id", "line_number")
        found = lines.join(wanted, ["line_id", "doc_id", "line_number"], "left_semi").dropDuplicates(["line_id"])
        texts.append(materialize(found.select(F.col("line_id").alias("member"), "line"), "candidate-lines"))
        return texts[0].select("member", letter_counts(F.col("line")).alias("sketch"))

    def possible(one: Column, other: Column) -> Column:
        """An edit changes at most two counts by one."""
        return sum(F.abs(one[k] - other[k]) for k in range(len(COUNTED_LETTERS))) <= 2 * distance

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts[0].toDF("a", "one"), "a").join(texts[0].toDF("b", "other"), "b")
        return both.where(edit_distance_within(F.col("one"), F.col("other"), distance)).select("a", "b")

    groups = linked_groups(keys, describe, possible, verify).toDF("line_id", "group")
    firsts = known.join(groups, "line_id", "left").withColumn("group", F.coalesce("group", "line_id"))
    first = firsts.groupBy("group").agg(F.min("first").alias("first"), F.sum("times").alias("times")).where("times > 1")
    first = materialize(firsts.select("line_id", "group").join(first, "group").select("line_id", "first.*"), "first-places")
    repeated = F.struct("doc_id", "line_number") > F.struct("first_doc_id", "first_line_number")
    found = places.join(first, "line_id").where(repeated).select("doc_id", "line_number", "first_doc_id", "first_line_number").distinct()
    found = materialize(found, "repeated-lines")
    return found.union(_short_lines_within(documents.where("doc_id is not null"), found, shortest))


def _short_lines_within(documents: DataFrame, repeated: DataFrame, shortest: int) -> DataFrame:
    """Short lines that equal an earlier one, in runs of repeated lines that hold one of ``repeated``."""
    lines = _lines(documents, 1).where(F.col("line").rlike(r"\S"))
    short = materialize(lines.where(F.length("line") < shortest).select("doc_id", "line_number", "line_id"), "short-lines")
    place = F.struct("doc_id", "line_number")
    firsts = short.groupBy("line_id").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("line_id", "first")
    again = short.join(firsts, "line_id").where(place > F.col("first")).select("doc_id", "line_number", "first.*", F.lit(False).alias("long")).distinct()
    marked = repeated.withColumn("long", F.lit(True)).union(again)
    own = lines.select("doc_id", "line_number").distinct().join(repeated.select("doc_id").distinct(), "doc_id", "left_semi")
    # Every line that doesn't repeat begins a new run.
    run = F.count_if(F.col("long").isNull()).over(Window.partitionBy("doc_id").orderBy("line_number"))
    runs = own.join(marked, ["doc_id", "line_number"], "left").withColumn("run", run).where("long is not null")
    within = runs.withColumn("passage", F.max("long").over(Window.partitionBy("doc_id", "run"))).where("passage and not long")
    return within.select(*repeated.columns)


def resembles(one: Column, other: Column, words: int = 5, percent: int = 80) -> Column:
    """Whether two texts share ``percent`` / 100 of all their runs of ``words`` words, in any case."""
    found = lambda text: F.regexp_extract_all(F.lower(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    # Going through an array of one, each step is computed once, not once for each element of the next.
    step = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    runs = lambda text: step(found(text), lambda own: F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(own) - words, F.lit(0))), lambda k: F.xxhash64(F.slice(own, k + 1, words)))))
    sizes = step(F.struct(runs(one).alias("one"), runs(other).alias("other")), lambda p: F.struct(F.size(F.array_intersect(p["one"], p["other"])).alias("common"), (F.size(p["one"]) + F.size(p["other"])).alias("both")))
    return step(sizes, lambda n: n["common"] * 100 >= (n["both"] - n["common"]) * percent)


def drop_repeated_lines(documents: DataFrame, distance: int = 2, shortest: int = SHORTEST_LINE) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one; other columns are unchanged.

    A document of which nothing but blank lines is left goes; one that had no
    text stays.  A document that resembles, as a whole, the one that most of
    its repeated lines come from goes too: what is left of a near copy is no
    text of its own.
    """
    repeated = repeated_lines(documents, distance, shortest)
    others = repeated.groupBy("doc_id", "first_doc_id").agg(F.collect_set("line_number").alias("numbers"))
    foreign = F.when(F.col("first_doc_id") != F.col("doc_id"), F.struct(F.size("numbers").alias("lines"), F.col("first_doc_id").alias("id")))
    repeats = others.groupBy("doc_id").agg(F.flatten(F.collect_list("numbers")).alias("gone"), F.max(foreign)["id"].alias("source"))

    # Set differences take time in proportion to the lines, however many of them repeat.
    parts = F.array(F.struct(F.split("row.text", "\n").alias("lines"), F.col("gone").alias("gone")))
    rest = lambda p: F.transform(F.array_except(F.sequence(F.lit(0), F.size(p["lines"]) - 1), p["gone"]), lambda k: F.get(p["lines"], k))
    rows = documents.select("doc_id", F.struct(*documents.columns).alias("row")).join(repeats, "doc_id")
    shortened = materialize(rows.select("doc_id", "row", "source", F.get(F.transform(parts, rest), F.lit(0)).alias("kept")), "shortened-documents")
    shortened = shortened.where(F.exists("kept", lambda line: line.rlike(r"\S")))

    pairs = shortened.where("source is not null").select("doc_id", "source", F.col("row.text").alias("copy"))
    sources = documents.select("doc_id", "text").join(pairs.select(F.col("source").alias("doc_id")).distinct(), "doc_id", "left_semi").toDF("source", "text")
    copies = pairs.join(sources, "source").where(resembles(F.col("copy"), F.col("text"))).select("doc_id").distinct()
    columns = [F.array_join("kept", "\n").alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns]
    unchanged = documents.join(repeats.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
    return unchanged.union(shortened.join(copies, "doc_id", "left_anti").select(*columns))
