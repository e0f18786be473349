"""Packing: every token lies in exactly one piece, windows are gapless and full, ids equal the tokenizer's."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from glowcart.llm.packing import encoder, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers():
    whole, rng = Tokenizer.from_file(TOKENIZER), random.Random(5)
    texts = ["", " ", "a  b\n c   d ", "x <|endoftext|> y<|endoftext|>", "don't  stop\n\n\n now", "é  b  c", "a\n b", " 中文 12,5%"]
    texts += ["".join(rng.choices("ab'sé1,. \n\t<|", weights=[5] * 8 + [9, 1, 1, 1, 1], k=40)) for _ in range(500)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x300), rng.randrange(0x300, 0xD800), rng.randrange(0xE000, 0x20000)])) for _ in range(20)) for _ in range(2000)]
    for text in [*texts, "xq" * 50_000]:
        assert np.frombuffer(encoder(TOKENIZER)(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_round_trip(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "red", "fox", "jumps"], k=rng.choice([0, 3, 40, 300, 900]))) for _ in range(300)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(1000, None), (1001, "word " * 9000), (None, "null id"), (0, texts[0])]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), TOKENIZER).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    windows, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.length > 0
        windows[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for content in windows.values():
        content.sort(key=lambda p: p.offset)
        assert [p.offset for p in content] == np.cumsum([0, *(p.length for p in content)])[:-1].tolist()
        total = sum(p.length for p in content)
        assert total <= 2048 and total & (total - 1) == 0 and {p.sequence_tokens for p in content} == {total}
    for key, text in rows[1:-1]:
        own = sorted(documents[key], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1] and {p.doc_tokens for p in own} == {len(ids)}
    assert len(documents[0]) >= 2  # the repeated row is packed twice


def test_no_rows_and_bad_windows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, ids int")
    assert pack(empty, TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        pack(empty, TOKENIZER, window=1000)
