"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from glowcart.llm.spelling import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :] and len(a) == len(b))


def plain_variants(counts: Counter) -> dict:
    words, found = [w for w, n in counts.items() if n >= 3 and len(w) >= 5], {}
    for word in words:
        near = sorted((-counts[w], w) for w in words if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 2 * counts[word] else None
        found[word] = (form, counts[word], len(near), counts[form] if form else None)
    return found


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.choice([4, 5, 6, 7, 9, 30]))) for _ in range(500)] + ["a" * 50_000, "a" * 49_999 + "b"]
    counts = Counter({w: rng.choice([2, 3, 4, 7, 15, 40]) for w in words})
    runs = spark.createDataFrame(list(counts.items()), "run string, n int").select("run", F.explode(F.sequence(F.lit(1), "n")))
    plain = plain_variants(counts)
    for size in (8, 4096):  # tiles of eight words, and all words with a common half in one
        got = {r.word: r for r in spelling_variants(runs, tile_size=size).collect()}
        assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == plain
        for word, row in got.items():
            while plain[word][0]:
                word = plain[word][0]
            assert row.root == word


def test_letter_runs_and_odd_rows(spark):
    rows = [(1, "Über-ÜBER x1y Straße\nstraße", 0), (1, None, 1), (None, "", 2), (2, "дом Tea", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, run int")
    assert sorted(r.run for r in letter_runs(documents).collect()) == sorted(["Über", "Über".replace("ber", "ber"), "x", "y", "straße", "straße", "tea"])
    empty = spark.createDataFrame([(None,)], "run string")
    assert spelling_variants(empty).count() == 0
