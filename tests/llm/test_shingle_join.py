"""The similarity self-join against a comparison of all pairs, on made-up texts of many sizes."""

from __future__ import annotations

import random
import re

from glowcart.llm.shingle_join import keep_one_of_each_group, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text: str | None, words: int = 5) -> set:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, min(len(found), 1)))}


def plain_components(rows: list[tuple]) -> dict:
    sets, parent = {k: plain_set(t) for k, t in rows if k is not None}, {}
    find = lambda k: k if parent.get(k, k) == k else find(parent[k])
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and common:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


def made_up_rows(seed: int):
    """Originals of 1 to 400 invented words, copies with a few words changed, and a passage that many share."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefg", k=3)) for _ in range(60)]
    passage, rows = rng.choices(vocabulary, k=30), []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 6, 9, 12, 20, 40, 90, 200, 400]))
        if rng.random() < 0.3:
            words = words[:20] + passage + words[20:]
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(copy) // 60))):
                copy[rng.choice([0, -1, rng.randrange(len(copy))])] = rng.choice(vocabulary)
            rows.append(" ".join(copy) if rng.random() < 0.9 else " ".join(copy).upper())
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_equals_comparison_of_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed) + [(900, None), (901, ""), (902, " \n"), (903, "é è"), (904, "É è")]
        got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_components(rows)


def test_odd_rows(spark):
    long = " ".join(str(k) for k in range(200_000))
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 2), (None, "a b c d e f", 3), (7, long, 4), (8, long + " end", 5), (9, None, 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in similar_groups(documents).collect())
    assert got == [(0, None), (1, 1), (1, 1), (7, 7), (8, 7), (9, 9)]
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and sorted(r.component_id for r in kept.collect()) == [1, 2, 3, 4, 6]
    assert similar_groups(documents.limit(0)).count() == 0
