"""Words of whole Arrow string columns, found and hashed with array operations.

A word is a run of bytes of one class (all but ASCII white space, or letters and
digits). Bytes of multi-byte characters are never separators, so working on UTF-8
bytes finds the same words as a pattern on characters. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of a task apart from single longer texts.
SLICE_BYTES = 8 << 20
_PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
KEEP_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, 64-bit hashes, and where each text's words begin."""

    data: np.ndarray
    bounds: np.ndarray  # byte offset of every text, and the end
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of every text's first word, and the number of words

    def owner(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _powers(inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    steps = np.full(_PIECE + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of every text in them."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffer(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of marked positions; runs don't reach across ``bounds``."""
    cuts = bounds[(bounds > 0) & (bounds < len(mask))]
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    begins[cuts] = mask[cuts]
    ends[:-1] &= ~mask[1:]
    ends[cuts - 1] = mask[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges; long stretches go piece by piece through prefix sums."""
    out = np.zeros(len(start), dtype=np.uint64)
    up, down = _powers(False), _powers(True)
    at = 0
    while at < len(start):
        origin = int(start[at])
        to = int(np.searchsorted(end, origin + _PIECE, side="right"))
        if to <= at:  # one word longer than a piece
            value = 0
            for begin in range(origin, int(end[at]), _PIECE):
                part = fold[data[begin : min(begin + _PIECE, int(end[at]))]].astype(np.uint64) + np.uint64(1)
                value = (value * int(up[len(part)]) + int((part * up[: len(part)]).sum(dtype=np.uint64))) & _MASK
            out[at] = value
            at += 1
            continue
        part = fold[data[origin : int(end[to - 1])]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[: len(part)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        begin, stop = start[at:to] - origin, end[at:to] - origin
        out[at:to] = (sums[stop] - sums[begin]) * down[begin]
        at = to
    return mix(out + (end - start).astype(np.uint64))


def find_words(texts: pa.Array, kind: np.ndarray = NOT_SPACE, fold: np.ndarray = KEEP_CASE) -> Words:
    """All words of a string array. ``kind`` marks the bytes of words, ``fold`` maps them before hashing."""
    data, bounds = text_buffer(texts)
    start, end = runs(kind[data], bounds)
    return Words(data, bounds, start, end, _hash_ranges(data, start, end, fold), np.searchsorted(start, bounds))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for step in range(1, length):
        out *= np.uint64(_BASE)
        out += hashes[step : step + count]
    return mix(out)


def window_starts(words: Words, length: int) -> np.ndarray:
    """Indexes of the words at which a window of ``length`` words of one text begins."""
    room = np.maximum(np.diff(words.first) - length + 1, 0)
    return expand(words.first[:-1], room)


def expand(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The integers begin[i], begin[i] + 1, ... (count[i] of them) for every i, in a row."""
    total = int(count.sum())
    shift = np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])), count) if total else np.zeros(0, np.int64)
    return shift.astype(np.int64) + np.arange(total)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Mask of the positions inside any of the given ranges."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def without_words(texts: pa.Array, words: Words, drop: np.ndarray) -> pa.Array:
    """The texts with the marked words cut out, each with the separators behind it; others stay as they are."""
    if not drop.any():
        return texts
    owner = words.owner()[drop]
    following = np.minimum(np.append(words.start[1:], len(words.data))[drop], words.bounds[owner + 1])
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(change, words.start[drop], 1)
    np.add.at(change, following, -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    sizes = np.concatenate(([0], np.cumsum(kept)))
    cut = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(sizes[words.bounds].astype(np.int64)), pa.py_buffer(words.data[kept])
    )
    return pc.if_else(pa.array(np.isin(np.arange(len(texts)), owner)), cut.cast(texts.type), texts)
