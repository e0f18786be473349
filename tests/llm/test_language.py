"""Language identification: exact code lengths against a plain recursion, accuracy on made-up tongues, odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from glowcart.llm.language import RARE_CONTEXT, fit_languages, identify
from glowcart.llm.wordhash import text_bytes




def made_up_text(rng: random.Random, letters: str, words: int) -> str:
    """Invented words over a few letters, a stand-in for a language."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def plain_log_probability(sample: list[str], text: str) -> float:
    """Prediction by partial matching, byte by byte, with dictionaries."""
    counts = defaultdict(Counter)
    fold = lambda t: b"   " + t.lower().replace("\n", " ").encode()
    for t in map(fold, sample):
        for k in range(3, len(t)):
            for order in range(4):
                counts[order, t[k - order : k]][t[k]] += 1
    total, t = 0.0, fold(text)
    for k in range(3, len(t)):
        left, ruled_out = 1.0, set()
        order = 3 if sum(counts[3, t[k - 3 : k]].values()) >= RARE_CONTEXT else 2
        for order in range(order, -1, -1):
            seen = {b: n for b, n in counts[order, t[k - order : k]].items() if b not in ruled_out}
            if not seen:
                continue
            size = sum(seen.values()) + len(seen)
            if t[k] in seen:
                total += math.log(left * seen[t[k]] / size)
                break
            left *= len(seen) / size
            ruled_out |= seen.keys()
        else:
            total += math.log(left / (256 - len(ruled_out)))
    return total


def test_code_lengths_and_accuracy(spark):
    rng = random.Random(4)
    tongues = {"xa": "aeinrst", "xb": "aeounrk", "xc": "éèaeiuy"}
    rows = [(k, made_up_text(rng, tongues[lang], 30), lang) for k, lang in enumerate(sorted(tongues) * 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = fit_languages(documents)
    assert trees.languages == sorted(tongues)
    probe = ["Aeinr STAE étienne zz 9", "x", rows[0][1]]
    found = trees.log_likelihoods(*text_bytes(pa.array(probe)))
    one = fit_languages(documents.where("lang = 'xa'"))
    expected = [plain_log_probability([t for _, t, lang in rows if lang == "xa"], text) for text in probe]
    assert np.allclose(one.log_likelihoods(*text_bytes(pa.array(probe)))[:, 0], expected, rtol=1e-4)
    assert found.shape == (3, 3)
    fresh = [(k, made_up_text(rng, tongues[lang], 8)) for k, lang in enumerate(sorted(tongues) * 30)]
    got = identify(spark.createDataFrame(fresh, "doc_id long, text string"), trees).collect()
    assert sum(r.lang_pred == sorted(tongues)[r.doc_id % 3] for r in got) >= 86


def test_odd_rows(spark):
    rows = [(1, None, "xa"), (2, "", None), (3, "123 !", "xa"), (None, "aaa", "xa"), (4, "é", "xb"), (5, "abab" * 500_000, "xa"), (5, "abab", "xa"), (6, "中文", "xb")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify(documents, fit_languages(documents)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3}
    nothing = fit_languages(documents.limit(0))
    assert {r.lang_pred for r in identify(documents, nothing).collect()} == {"und"}
