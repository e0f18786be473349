"""A plain-Python statement of the search semantics, for brute-force checks on small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]+(?:[.'][\p{L}\p{N}_]+)*")
K1, B = 1.2, 0.75


def osa_distance_py(a: str, b: str) -> int:
    """Optimal string alignment distance: insert, delete, substitute, swap neighbours."""
    la, lb = len(a), len(b)
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            best = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if (
                prev2 is not None
                and i > 1
                and j > 1
                and a[i - 1] == b[j - 2]
                and a[i - 2] == b[j - 1]
            ):
                best = min(best, prev2[j - 2] + 1)
            cur[j] = best
        prev2, prev = prev, cur
    return prev[lb]


def toks(text):
    return [] if text is None else TOKEN.findall(text.lower())


def lemma_dict(lexicon_rows):
    out = {}
    for form, lemma in lexicon_rows:
        out[form] = min(out.get(form, lemma), lemma)
    return out


def lemmatize(text, lex):
    return None if text is None else " ".join(lex.get(t, t) for t in toks(text))


def budget(n):
    return 0 if n <= 2 else (1 if n <= 5 else 2)


class Corpus:
    def __init__(self, docs):  # docs: {id: {field: text}}
        self.fields = sorted({f for d in docs.values() for f in d})
        self.tf = {f: {} for f in self.fields}
        self.dl = {f: {} for f in self.fields}
        self.df = {f: Counter() for f in self.fields}
        for i, d in docs.items():
            for f, text in d.items():
                t = toks(text)
                if t:
                    c = Counter(t)
                    self.tf[f][i] = c
                    self.dl[f][i] = len(t)
                    self.df[f].update(c.keys())
        self.n = {f: len(self.dl[f]) for f in self.fields}
        self.avgdl = {f: (sum(self.dl[f].values()) / self.n[f]) if self.n[f] else 0.0 for f in self.fields}

    def expansions(self, q, field, fuzzy=True):
        if not fuzzy:
            return [(q, 0, 1.0)] if q in self.df[field] else []
        bud = budget(len(q))
        found = []
        for v in self.df[field]:
            if abs(len(v) - len(q)) > bud:
                continue
            d = osa_distance_py(q, v)
            if d <= bud:
                boost = 1 - d / min(len(q), len(v))
                if boost > 0:
                    found.append((v, d, boost))
        found.sort(key=lambda x: (-x[2], x[0]))
        return found[:50]

    def scores(self, qterms, fuzzy=True):
        best = defaultdict(float)
        for f in self.fields:
            per_doc = defaultdict(float)
            for q in qterms:
                exp = self.expansions(q, f, fuzzy)
                if not exp:
                    continue
                dfmax = max(self.df[f][v] for v, _, _ in exp)
                idf = math.log(1 + (self.n[f] - dfmax + 0.5) / (dfmax + 0.5))
                for v, _, boost in exp:
                    for i, c in self.tf[f].items():
                        tf = c.get(v)
                        if tf:
                            dl = self.dl[f][i]
                            per_doc[i] += boost * idf * tf * (K1 + 1) / (
                                tf + K1 * (1 - B + B * dl / self.avgdl[f])
                            )
            for i, s in per_doc.items():
                best[i] = max(best[i], s)
        return {i: s for i, s in best.items() if s > 0}


def top10(scores):
    ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 4), kv[0]))[:10]
    return [(r + 1, i, s) for r, (i, s) in enumerate(ranked)]
