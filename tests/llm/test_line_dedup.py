"""Repeated lines against a comparison of all pairs, on made-up lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from glowcart.llm.line_dedup import drop_repeated_lines, edit_distance_within, repeated_lines


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def edited(rng: random.Random, text: str, times: int) -> str:
    letters = list(text)
    for _ in range(times):
        at = rng.randrange(len(letters))
        letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
    return "".join(letters)


def test_distance_equals_the_edit_table(spark):
    rng = random.Random(1)
    for limit in (1, 2, 3):
        texts = ["".join(rng.choices("abé", k=rng.randint(2 * limit + 3, 14))) for _ in range(400)]
        pairs = [(a, edited(rng, a, rng.randint(0, limit + 1))) for a in texts]
        rows = [(a, b, edits(a, b) <= limit) for a, b in pairs if len(b) > limit]
        got = spark.createDataFrame(rows, "a string, b string, near boolean").where(edit_distance_within(F.col("a"), F.col("b"), limit) != F.col("near"))
        assert got.count() == 0


def short_lines_within(rows: list[tuple[int, str]], repeated: set[tuple[int, int]], shortest: int) -> set[tuple[int, int, int, int]]:
    """Short lines that equal an earlier one and reach a repeated longer line over repeated lines only."""
    first, again = {}, {}
    for k, text in rows:
        for n, line in enumerate(text.split("\n")):
            if line.strip() and len(line) < shortest and first.setdefault(line, (k, n)) != (k, n):
                again[k, n] = first[line]
    reached, grown = set(repeated), True
    while grown:
        more = {(k, n) for k, n in again if {(k, n - 1), (k, n + 1)} & reached} - reached
        reached, grown = reached | more, bool(more)
    return {(*place, *again[place]) for place in reached - repeated}


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    stems = ["".join(rng.choices("abc ", k=rng.randint(9, 24))) for _ in range(25)]
    rows = [(k, "\n".join(edited(rng, rng.choice(stems), rng.choice([0, 0, 1, 2, 4])) for _ in range(rng.randint(1, 5)))) for k in range(60)]
    places = sorted((k, n, line) for k, text in rows for n, line in enumerate(text.split("\n")) if len(line) >= 9)
    parent = list(range(len(places)))
    find = lambda k: k if parent[k] == k else find(parent[k])
    for i, (_, _, a) in enumerate(places):
        for j in range(i):
            if edits(a, places[j][2]) <= 2:
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    expected = {(*places[k][:2], *places[find(k)][:2]) for k in range(len(places)) if find(k) != k}
    expected |= short_lines_within(rows, {e[:2] for e in expected}, 9)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(documents, 2, 9).collect()} == expected
    gone = {e[:2] for e in expected}
    left = {k: "\n".join(line for n, line in enumerate(text.split("\n")) if (k, n) not in gone) for k, text in rows if any((k, n) not in gone for n in range(text.count("\n") + 1))}
    assert {r.doc_id: r.text for r in drop_repeated_lines(documents, 2, 9).collect()} == left


def test_copies_leave_no_short_lines(spark):
    long, other = "a line that is long enough to count as one, surely", "another long line, which nothing else in here repeats"
    passage = f"Title\n\n{long}\nshort one\n\nshort two"
    rows = [(1, passage), (2, passage), (3, f"{other}\nTitle"), (4, f"{long}\nits own\nTitle")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_repeated_lines(documents).collect()}
    assert kept == {1: passage, 3: f"{other}\nTitle", 4: "its own\nTitle"}


def test_odd_rows(spark):
    line, long = "a line that is long enough to count as one, surely", "x" * 100_000
    rows = [(1, line, 5), (1, line, 6), (2, None, 7), (3, "", 8), (None, line, 9), (4, f"own\n{line}!", 10), (5, long, 11), (6, long + "y", 12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, line_id int")
    kept = {(r.line_id, r.text) for r in drop_repeated_lines(documents).collect()}
    assert kept == {(5, line), (6, line), (7, None), (8, ""), (9, line), (10, "own"), (11, long)}
    assert drop_repeated_lines(documents.limit(0)).count() == 0
