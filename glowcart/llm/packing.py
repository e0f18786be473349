"""Packing tokenised documents into training windows of several lengths.

Every document becomes token ids and ends with an end id.  What fills whole
windows is cut off first; the rest is routed to the shortest context tier
(256, 512, ... up to the window) that holds it.  Each tier is packed from its
longest piece down, gaps in long windows are filled with pieces of shorter
tiers, and the last gap with a cut from one of them, so that windows are full.
Windows of one tier are dealt to training steps so that every step carries
about the same attention cost.

Packing happens where the text is read: each task packs its own documents,
nothing is shuffled, and only the last few windows of a task can be short.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Where a byte-level vocabulary cuts a text before it merges bytes.
_PIECES = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token bytes of documents that a task packs together.
POOL_BYTES = 8 << 20


@lru_cache(maxsize=1)
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit numbers, by a byte-level BPE tokenizer file.

    The file's ids must rise in the order of its merges; then merging by
    lowest id, which is faster, equals merging by the list.  Special tokens
    that occur in a text count as such.  All tasks of a Python worker share
    one encoder.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in content["model"]["merges"]]
    if content["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("packing needs a byte-level vocabulary in the order of its merges")
    # Visible Latin characters stand for themselves, other bytes for characters from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[letter] for letter in word): k for word, k in ids.items() if word not in special}
    found = Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: found.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class TierPacker:
    """Packs pieces ``(length, document, start)`` into full windows of several lengths."""

    def __init__(self, window: int, shortest: int):
        self.window = window
        self.tiers = [shortest << k for k in range((window // shortest).bit_length())]
        self.pool: list[tuple[int, int, int]] = []

    def add(self, document: int, length: int) -> list[list[tuple[int, int, int]]]:
        """Take a document; return the windows that it fills by itself."""
        whole = length - length % self.window
        if length > whole:
            insort(self.pool, (length - whole, document, whole))
        return [[(self.window, document, start)] for start in range(0, whole, self.window)]

    def _cut(self, at: int, size: int) -> tuple[int, int, int]:
        length, document, start = self.pool.pop(at)
        if length > size:
            insort(self.pool, (length - size, document, start + size))
        return size, document, start

    def flush(self, last: bool) -> list[list[tuple[int, int, int]]]:
        """Pack the pool into full windows.

        What is too little to fill a window of its tier stays in the pool,
        or, at the ``last`` call, goes into ever shorter powers of two.
        """
        windows, left = [], sum(p[0] for p in self.pool)
        while self.pool:
            longest = self.pool[-1][0]
            gap = next(t for t in self.tiers if t >= longest)
            if gap > left:
                if not last:
                    break
                gap = 1 << left.bit_length() - 1
            left -= gap
            content = []
            while gap:
                at = bisect_right(self.pool, (gap, float("inf"), 0)) - 1  # the longest piece that fits, else a cut from the shortest
                piece = self.pool.pop(at) if at >= 0 else self._cut(0, gap)
                content.append(piece)
                gap -= piece[0]
            windows.append(content)
        return windows


def steps(windows: list[list[tuple[int, int, int]]], step_tokens: int) -> list[int]:
    """A step number for each window: windows of one length, dealt by falling attention cost back and forth."""
    step, first = [0] * len(windows), 0
    lengths = [sum(p[0] for p in w) for w in windows]
    for length in sorted(set(lengths)):
        own = sorted((k for k, n in enumerate(lengths) if n == length), key=lambda k: -sum(p[0] ** 2 for p in windows[k]))
        count = -(-len(own) * length // step_tokens)
        for turn, k in enumerate(own):
            lap, place = divmod(turn, count)
            step[k] = first + (place if lap % 2 == 0 else count - 1 - place)
        first += count
    return step


def pack(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, shortest_tier: int = 256, step_tokens: int = 1 << 17) -> DataFrame:
    """Pack ``documents(doc_id, text)`` and return one row for each piece of a document.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` the number of the document's ids before them,
    ``doc_tokens`` the document's ids with the end id; the piece lies at
    ``offset`` in window ``sequence_id`` of ``sequence_tokens`` ids, which
    belongs to training step ``step_id``.

    ``window`` and ``shortest_tier`` are powers of two.  A null text counts
    as empty and yields its end id alone; repeated rows are packed each.
    """
    if window & (window - 1) or shortest_tier & (shortest_tier - 1) or not 0 < shortest_tier <= window:
        raise ValueError("window and shortest_tier must be powers of two")
    rows = documents.select("doc_id", "text")
    names = ["start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in names)])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_file), TierPacker(window, shortest_tier)
        task = TaskContext.get().partitionId() << 40
        made = stepped = 0
        ids: list[bytes] = []
        keys: list = []
        windows: list = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal made, stepped
            windows.extend(packer.flush(last))
            columns: list[list] = [[] for _ in schema]
            step = steps(windows, step_tokens)
            for number, (content, at) in enumerate(zip(windows, step, strict=True)):
                offset, total = 0, sum(p[0] for p in content)
                for length, k, start in content:
                    row = (keys[k], ids[k][4 * start : 4 * (start + length)], start, length, len(ids[k]) // 4, task + made + number, offset, total, task + stepped + at)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
            made, stepped = made + len(windows), stepped + max(step, default=-1) + 1
            types = [key_type, pa.binary(), *[pa.int64()] * len(names)]
            stay = {k: new for new, k in enumerate(dict.fromkeys(p[1] for p in packer.pool))}
            ids[:], keys[:] = [ids[k] for k in stay], [keys[k] for k in stay]
            packer.pool = sorted((length, stay[k], start) for length, k, start in packer.pool)
            windows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        key_type, size = pa.int64(), 0
        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            for key, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                keys.append(key.as_py())
                ids.append(encode(text.as_py() or "") + end)
                windows += packer.add(len(ids) - 1, len(ids[-1]) // 4)
                size += len(ids[-1])
                if size > POOL_BYTES:
                    yield packed(last=False)
                    size = 0
        if ids:
            yield packed(last=True)

    return rows.mapInArrow(run, schema)
