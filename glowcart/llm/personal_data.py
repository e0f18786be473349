"""Personal data in texts: patterns, and a character tagger that finds what is written in other ways.

Patterns find emails, IP addresses, card numbers and phone numbers.  Their
finds in a sample of the corpus, some rewritten with other separators, teach a
bidirectional LSTM with CRF transitions.  It tags overlapping windows of all
stretches that hold a digit, an at sign or a written "at" before a domain, as
every kind of find must; each character takes its tag from the window in whose
middle it lies.  A tagged
stretch is added if it passes the checks of its kind and overlaps no other
find.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.llm.tagger import PADDING, Tagger, symbols, train

KINDS = ("email", "ip", "card", "phone")
#: Labelled stretches that the tagger is trained on at most.
SAMPLE_STRETCHES = 1_000
#: Characters of a window; windows overlap by half.
WINDOW = 64
_HALF, _MARGIN = WINDOW // 2, WINDOW // 4

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts within another one: the digit before would have matched as well.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A part of a domain has 63 characters at most.
_TRIGGER = re.compile(r"[0-9@]|(?:\(at\)|\[at\]|\bat\b)(?= ?[A-Za-z0-9-]{1,63}\.[A-Za-z0-9-])")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: int, text: str) -> bool:
    if KINDS[kind] == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in _DIGITS.findall(text)))
    if KINDS[kind] == "card":
        return 13 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)
    return KINDS[kind] == "email" or 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            last = domain.end()
            yield 0, start, last
        at = text.find("@", max(at + 1, last))


def matches(text: str, checked: bool = True) -> list[Span]:
    """What the patterns find, by kind and place; ``checked`` drops numbers that fail the checks of their kind."""
    found = list(_emails(text))
    if _DIGITS.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text)] + [(2, *m.span()) for m in _CARD.finditer(text)]
        found += [(3, *m.span()) for m in _PHONE.finditer(text)] if "+" in text else []
    return [span for span in found if not checked or _valid(span[0], text[span[1] : span[2]])]


def _rewritten(rng: random.Random, kind: int, text: str) -> str:
    """The same find written another way."""
    if kind == 0:
        return text.replace("@", rng.choice(["(at)", "[at]", " (at) ", " [at] ", " @ ", " at "]))
    if kind == 1:
        return text.replace(".", rng.choice([" . ", "[.]", ","]))
    digits = _digits(text)
    if kind == 2:
        return rng.choice("./_").join(digits[k : k + 4] for k in range(0, len(digits), 4))
    return "00" + digits if rng.random() < 0.5 else "+" + rng.choice("/_").join([digits[:3], digits[3:6], digits[6:]])


def fit_tagger(documents: DataFrame) -> Tagger | None:
    """Train on finds in a sample of ``documents(doc_id, text)``, or return nothing if there are none.

    Up to ``SAMPLE_STRETCHES`` stretches of text are drawn by a hash, with the
    spans that patterns find in them.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                for kind, start, end in matches(text or "", checked=False)[:50]:
                    if end - start < _HALF and (kind != 2 or end - start >= 13):
                        out.append((text[max(start - WINDOW, 0) : start], text[start:end], text[end : end + WINDOW], kind))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.string()] * 3, pa.int32()), strict=True)], ["before", "find", "after", "kind"])

    found = documents.select("text").mapInArrow(stretches, "before string, find string, after string, kind int")
    sample = found.distinct().orderBy(F.xxhash64("find", "before"), "find", "before", "after", "kind").limit(SAMPLE_STRETCHES).collect()
    if not sample:
        return None
    rng, rows, tags = random.Random(5), [], []
    for before, find, after, kind in sample:
        find = _rewritten(rng, kind, find) if rng.random() < 0.4 else find
        before, after = (_TRIGGER.sub("", part) for part in (before, after))  # other finds nearby would be unlabelled
        shift = rng.randint(0, max(WINDOW - len(find), 0))
        text = (" " * WINDOW + before)[len(before) + WINDOW - shift :] + find + after + " " * WINDOW
        tag = np.zeros(len(text), np.int64)
        tag[shift : shift + len(find)] = kind + 1
        rows.append(symbols(text)[:WINDOW])
        tags.append(tag[:WINDOW])
    return train(np.array(rows), np.array(tags), len(KINDS) + 1, epochs=10)


def _tagged(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Stretches that the tagger marks in each text, windows reconciled."""
    cells = [sorted({c for m in _TRIGGER.finditer(text) for c in ((m.start() - _MARGIN) // _HALF, m.start() // _HALF, (m.start() + _MARGIN) // _HALF) if c >= 0 and c * _HALF < len(text)}) for text in texts]
    found: list[list[Span]] = [[] for _ in texts]
    waiting: list[tuple[int, int, np.ndarray]] = []
    marks: dict[int, dict[int, np.ndarray]] = {}

    def decode() -> None:
        for (k, cell, _), tags in zip(waiting, tagger.decode(np.array([w[2] for w in waiting])), strict=True):
            marks.setdefault(k, {})[cell] = tags[_MARGIN : _MARGIN + _HALF].astype(np.int8)
        waiting.clear()

    for k, text in enumerate(texts):
        for cell in cells[k]:
            low = cell * _HALF - _MARGIN
            own = symbols(text[max(low, 0) : low + WINDOW])
            window = np.full(WINDOW, PADDING)
            window[max(-low, 0) : max(-low, 0) + len(own)] = own
            waiting.append((k, cell, window))
            if len(waiting) == 2048:
                decode()
    if waiting:
        decode()
    for k, own in marks.items():
        places = np.concatenate([np.arange(cell * _HALF, cell * _HALF + _HALF) for cell in own])
        tags = np.concatenate(list(own.values()))
        places, tags = places[tags > 0], tags[tags > 0]
        for part in np.split(np.arange(len(tags)), np.flatnonzero((np.diff(places) != 1) | (np.diff(tags) != 0)) + 1):
            if len(part):
                found[k].append((int(tags[part[0]]) - 1, int(places[part[0]]), int(places[part[-1]]) + 1))
    return found


#: How a find that the tagger adds may be written.
_SHAPES = (
    re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]{1,3}(?:(?: ?\. ?|\[\.\]|,)[0-9]{1,3}){3}"),
    re.compile(r"[0-9]{2,}(?:[ ./_-]{1,2}[0-9]{2,})*"),
    re.compile(r"(?:\+|00)[0-9](?:[ ()./_-]{0,2}[0-9])+"),
)


def _added(text: str, marked: list[Span], known: list[Span]) -> Iterator[Span]:
    """Marked stretches, trimmed to the shape of their kind, that pass its checks and touch no known find."""
    taken = sorted((start, end) for _, start, end in known)
    for kind, start, end in marked:
        if not (shape := _SHAPES[kind].search(text, max(start - 2, 0), end + 2)):
            continue
        start, end = shape.span()
        alone = not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()
        if alone and _valid(kind, shape[0]) and all(end <= a or b <= start for a, b in taken):
            taken.append((start, end))
            yield kind, start, end


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Finds in ``documents(doc_id, text)``, one row for each document.

    ``by_pattern`` and ``by_tagger`` are arrays of ``kind``, ``start`` and
    ``end`` in characters, by kind as in ``KINDS``, then place.  Null texts
    hold nothing.
    """
    rows = documents.select("doc_id", "text")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([rows.schema["doc_id"], T.StructField("by_pattern", T.ArrayType(span)), T.StructField("by_tagger", T.ArrayType(span))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            known = [matches(text) for text in texts]
            marked = _tagged(tagger, texts) if tagger else [[] for _ in texts]
            added = [list(_added(*each)) for each in zip(texts, marked, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(map(named, spans), kind) for spans in (known, added))], schema.names)

    return rows.mapInArrow(run, schema)
