"""Leaked benchmark items in made-up documents: whole, reworded, and absent."""

from __future__ import annotations

import random

import numpy as np

from glowcart.llm.decontamination import Vocabulary, common_words, drop_leaks, latent_directions, leaks, passages


def plain_common_words(a: list[int], b: list[int]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b, 1):
            row.append(above[j - 1] + 1 if x == y else max(above[j], row[-1]))
    return row[-1]


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(0, 90))] for _ in range(2))
        assert common_words(np.array(a, np.uint64), np.array(b, np.uint64)) == plain_common_words(a, b)


def made_up_tables(spark):
    """Invented items of 12 to 120 words; each document holds none, one, or a reworded one."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    common = [word() for _ in range(40)]
    text = lambda n: [rng.choice(common) if rng.random() < 0.5 else word() for _ in range(n)]
    items = {k: text(rng.choice([12, 20, 45, 120])) for k in range(20)}
    rows, planted = [], {}
    for k in range(200):
        words = text(rng.randint(20, 200))
        if k % 4 == 0:
            item = rng.randrange(20)
            copy = [w if k % 8 or rng.random() < 0.9 else word() for w in items[item]]
            at = rng.randrange(len(words))
            words[at:at], planted[k] = copy, item
        rows.append((k, " ".join(words).upper() if k % 12 == 0 else " ".join(words)))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(90, None), (91, ""), (92, "too short")], "item_id int, text string")
    return rows, planted, benchmark


def test_finds_leaks_and_nothing_else(spark):
    rows, planted, benchmark = made_up_tables(spark)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r.doc_id, r.item_id) for r in leaks(documents, benchmark).collect()}
    missed = planted.items() - found
    assert found <= planted.items() and len(missed) <= 3 and all(k % 8 == 0 for k, _ in missed)
    kept = {r.doc_id for r in drop_leaks(documents, benchmark).collect()}
    assert kept == {k for k, _ in rows} - {k for k, _ in found}


def test_every_document_shapes_the_directions(spark):
    rows, _, _ = made_up_tables(spark)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages([(0, " ".join(text for _, text in rows[:40]))])
    vocabulary = Vocabulary(np.concatenate([p.words for p in found]))
    weights, start = np.ones(len(vocabulary.words)), documents.where("doc_id < 20")
    fit = lambda texts: latent_directions(texts, vocabulary, found, weights)
    assert np.abs(fit(documents) - fit(start)).max() > 1e-6
    assert np.allclose(fit(documents), fit(documents.coalesce(1)))


def test_odd_rows(spark):
    rows, planted, benchmark = made_up_tables(spark)
    leaking = next(text for k, text in rows if k in planted and k % 8)
    odd = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, leaking, 7), (3, leaking, 8), (None, leaking, 9), (4, "word " * 300_000, 10)], "doc_id long, text string, item_id int")
    assert {r.doc_id for r in leaks(odd, benchmark).collect()} == {None, 3}
    assert {r.item_id for r in drop_leaks(odd, benchmark).collect()} == {5, 6, 9, 10}
    assert leaks(odd.limit(0), benchmark).count() == 0
    assert leaks(odd, benchmark.limit(0)).count() == 0
