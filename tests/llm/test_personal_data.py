"""Personal data in made-up texts: patterns against plain regular expressions, and what the tagger adds.

All addresses, cards and numbers here are invented.
"""

from __future__ import annotations

import random
import re

import numpy as np

from glowcart.llm.personal_data import KINDS, find_personal_data, fit_tagger, matches, passes_luhn
from glowcart.llm.tagger import train

PLAIN = (
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def plain_matches(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            ok = kind == 0 or kind == 1 and all(int(p) <= 255 for p in match[0].split(".")) or kind == 2 and 13 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15
            if ok:
                found.append((kind, *match.span()))
    return found


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", ".", "-", "_", " ", "+", "(", ")", "1", "22", "4111", "192.0.2.1", "é", "999", "0", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert matches(text) == plain_matches(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_runs_take_linear_time():
    assert matches("1" * 1_000_000) == matches("a" * 1_000_000 + "@") == matches("1 ." * 300_000) == []
    assert len(matches("1." * 300_000)) == 75_000
    assert matches("0" * 5000 + "1.2.3.4") == [(1, 0, 5007)]


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    rows, tags = rng.integers(0, 97, (3, 6)), rng.integers(0, 3, (3, 6))
    tagger = train(rows, tags, 3, epochs=0)
    tagger.weights = {name: w.astype(np.float64) for name, w in tagger.weights.items()}
    _, gradients = tagger.gradients(rows, tags)
    for name, weight in tagger.weights.items():
        at = (rows[0, 2], 5) if name.startswith("in_") else tuple(0 for _ in weight.shape)
        sides = []
        for step in (1e-4, -2e-4):
            weight[at] += step
            sides.append(tagger.gradients(rows, tags)[0])
        weight[at] += 1e-4
        assert abs((sides[0] - sides[1]) / 2e-4 - gradients[name][at]) < 1e-4


def test_finds_other_spellings_and_odd_rows(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeinrst", k=5))
    find = lambda: rng.choice([f"{word()}.{word()}@mail.example.com", f"192.0.2.{rng.randrange(255)}", "4111 1111 1111 1111", f"+1 (555) 555-{rng.randrange(1000, 9999)}"])
    rows = [(k, " ".join([word() for _ in range(9)] + [find()] + [word() for _ in range(9)])) for k in range(500)]
    tagger = fit_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    odd = [(1, None), (2, ""), (None, "mail x@y.example"), (3, "words without any"), (4, f"{word()} 4111/1111/1111/1111 {word()} {word()}"), (5, "x" * 300_000 + " 192.0.2.7")]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(*r, 1) for r in odd], "doc_id long, text string, spans int"), tagger).collect()}
    assert [len(got[k].by_pattern) for k in (1, 2, None, 3, 4, 5)] == [0, 0, 1, 0, 0, 1]
    assert [(s.kind, s.end - s.start) for s in got[4].by_tagger] == [("card", 19)] and not got[3].by_tagger
    for at in ("(at)", "[at]", " (at) ", " [at] ", " at "):  # neither a digit nor an at sign anywhere
        texts = [(k, f"{' '.join(word() for _ in range(30))} {word()}.{word()}{at}mail.example.com {' '.join(word() for _ in range(30))}") for k in range(20)]
        spans = [r.by_tagger for r in find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), tagger).orderBy("doc_id").collect()]
        right = sum([(s.kind, text[s.start : s.end]) for s in own] == [("email", text.split(" ", 30)[30].split("example.com")[0] + "example.com")] for own, (_, text) in zip(spans, texts, strict=True))
        assert right >= 18, (at, right)
    assert set(KINDS) == {"email", "ip", "card", "phone"}
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert fit_tagger(nothing) is None and find_personal_data(nothing, None).count() == 0
