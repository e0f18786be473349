"""The backoff automaton: base scores by plain counting, a proper distribution, gains on held-out made-up text, odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from glowcart.llm.backoff_lm import fit, score, tokens


def made_up_texts(seed: int, n: int) -> list[str]:
    """Invented sentences in which each word tends to be followed by the same few, and rare words."""
    rng = random.Random(seed)
    words, texts = [f"w{k}" for k in range(30)], []
    for _ in range(n):
        at, text = 0, []
        for _ in range(rng.randint(0, 40)):
            at = (at * 7 + rng.choice([1, 1, 1, 2, rng.randrange(30)])) % 30
            text.append(words[at] if rng.random() < 0.95 else f"r{rng.randrange(1000)}")
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("states", [1_000_000, 50])
def test_scores(spark, monkeypatch, states):
    monkeypatch.setattr("glowcart.llm.backoff_lm.STATES", states)
    train, fresh = made_up_texts(1, 500), [*made_up_texts(2, 80), None, "", "W1\tnever-seen w2"]
    automaton, words = fit(spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    got = {r.doc_id: r for r in score(spark.createDataFrame(list(enumerate(fresh)), "doc_id long, text string"), automaton, words).collect()}
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for t in train for w in split(t))
    total = sum(counts.values())
    assert (automaton.total, automaton.distinct) == (total, len(counts))
    for k, text in enumerate(fresh):
        own = split(text)
        assert got[k].n_tokens == len(own) and got[k].n_known == sum(w in counts for w in own)
        assert math.isclose(got[k].base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values()) + 10
    if states > 50:  # after any word, the probabilities of all words and one unseen word add up to 1
        every = pa.array(sorted(w for w in counts if w))
        _, hashes, _ = next(tokens(every))
        choices = [*np.unique(hashes), 12345]
        before = next(tokens(pa.array(["w3"])))[1][0]
        unseen = -math.log(total + len(counts) + 1)
        added = [automaton.walk(np.array([before, w]))[0][1] + (unseen if w == 12345 else 0) for w in choices]
        assert math.isclose(sum(map(math.exp, added)), 1, rel_tol=1e-6)


def test_rare_words_and_pairs_score_as_frequent_ones(spark, monkeypatch):
    train = spark.createDataFrame([(t,) for t in made_up_texts(1, 500)], "text string").repartition(3)
    fresh = spark.createDataFrame(list(enumerate(made_up_texts(2, 80))), "doc_id long, text string")
    scores = []
    for states in (1_000_000, 50, 1):  # all, some and none of the words and pairs are sent to every task
        monkeypatch.setattr("glowcart.llm.backoff_lm.STATES", states)
        scores.append([r.score for r in score(fresh, *fit(train)).orderBy("doc_id").collect()])
    assert np.allclose(scores[0], scores[1], rtol=1e-9) and np.allclose(scores[0], scores[2], rtol=1e-9)


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, "a a", 2), (1, "a a", 3), (None, "b", 4), (2, "c " * 500_000, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int")
    automaton, words = fit(documents.select("text"))
    assert sorted(r.n_tokens for r in score(documents, automaton, words).collect()) == [1, 2, 3, 3, 500_001]
    assert score(documents.limit(0), automaton, words).count() == 0
    nothing, words = fit(documents.select("text").limit(0))
    assert {r.n_known for r in score(documents, nothing, words).collect()} == {0}
