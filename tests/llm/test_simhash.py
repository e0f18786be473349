"""Fingerprints and their groups against a plain computation and a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from glowcart.llm.simhash import fingerprint, join_tries, linked_fingerprints, simhash_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(len(words) - 3, min(len(words), 1)))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], budget: int) -> dict[int, int]:
    parent = {v: v for v in values}
    find = lambda v: v if parent[v] == v else find(parent[v])
    for a in parent:
        for b in parent:
            if a < b and (a ^ b).bit_count() <= budget:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {v: find(v) for v in parent}


def close_values(seed: int, count: int) -> list[int]:
    """Random numbers, and chains of others that differ from them in a few bits."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(count)]
    for _ in range(3 * count):
        values.append(rng.choice(values) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 7))}))
    return sorted(set(values))


def test_trie_join_equals_all_pairs():
    for budget in (0, 1, 4):
        values = close_values(budget, 150)
        found = join_tries(np.array(values, np.uint64), np.array([[0, len(values), 0, len(values)]]), budget)
        assert {v: values[k] for v, k in zip(values, found.tolist(), strict=True)} == plain_groups(values, budget)


def test_small_tries_meet(spark):
    values = close_values(9, 200)
    signed = [(v - (1 << 64) * (v >> 63),) for v in values]
    for size in (20, 1 << 16):
        # All fingerprints share a band here, so its trie is cut into parts.
        rows = spark.createDataFrame([(v & ~0x1FFF,) for (v,) in signed], "fingerprint long").distinct()
        own = [r.fingerprint % (1 << 64) for r in rows.collect()]
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in linked_fingerprints(rows, trie_size=size).collect()]
        assert all((a, b) != (b, a) for a, b in links)
        parent = {v: v for v in own}
        find = lambda v: v if parent[v] == v else find(parent[v])
        for a, b in links:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
        assert {v: find(v) for v in own} == plain_groups(own, 4)


def test_groups_of_texts(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=4)) for _ in range(300)]
    rows: list[tuple] = [(900, None, 1), (901, " \n", 2), (902, "", 3), (None, "A b c d e", 4), (903, "a b", 5), (903, "A\tB", 6)]
    for k in range(80):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 400, 40_000 if k == 7 else 200]))
        for copy in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "X" * copy or words[0]
            rows.append((3 * k + copy, " ".join(changed), k))
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    plain = [(k, plain_fingerprint(text)) for k, text, _ in rows]
    groups, first = plain_groups([v for k, v in plain if k is not None], 4), {}
    for k, v in plain:
        if k is not None:
            first[groups[v]] = min(first.get(groups[v], k), k)
    want = sorted((k or 0, v, None if k is None else first[groups[v]]) for k, v in plain)
    assert sorted((r.doc_id or 0, r.fingerprint % (1 << 64), r.component_id) for r in simhash_groups(documents.repartition(3)).collect()) == want
    assert simhash_groups(documents.limit(0)).count() == 0
    assert fingerprint("word " * 200_000, 4, 42) == fingerprint("word word word word", 4, 42)
