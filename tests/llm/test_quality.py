"""The additive quality model: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

from glowcart.llm.quality import fit_quality, keep_quality, score_quality


def made_up_texts(n: int, seed: int):
    """Invented prose (label 1) and invented junk with symbols or repeats (label 0)."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeinrst", k=rng.randint(2, 7)))
    for k in range(n):
        words = [word() for _ in range(rng.randint(5, 60))]
        kind = k % 4
        text = " ".join(words) + "." if kind > 1 else "### ".join(words) if kind else " ".join(words[0] for _ in words)
        yield k, text, int(kind > 1)


def test_learns_to_tell_junk_from_prose(spark):
    train, test = list(made_up_texts(400, 1)), list(made_up_texts(200, 2))
    documents = spark.createDataFrame([(k, t) for k, t, _ in train], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in train] + [(1, None), (None, 1), (5, 7)], "doc_id long, quality int")
    model = fit_quality(documents, labels)
    scores = {r.doc_id: r.score for r in score_quality(spark.createDataFrame([(k, t) for k, t, _ in test], "doc_id long, text string"), model).collect()}
    right = sum((scores[k] >= 0.3) == bool(y) for k, _, y in test)
    assert right >= 195
    kept = keep_quality(spark.createDataFrame([(k, t, k) for k, t, _ in test], "doc_id long, text string, score long"), model)
    assert kept.columns == ["doc_id", "text", "score"]
    assert {r.doc_id for r in kept.collect()} == {k for k, s in scores.items() if s >= 0.3}


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, ""), (3, "x" * 3_000_000)], "doc_id long, text string")
    model = fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r.score for r in score_quality(documents, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert score_quality(documents.limit(0), model).count() == 0
