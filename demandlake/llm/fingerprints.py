"""Similarity digests of texts from their statistically improbable byte windows.

The entropy of every byte window of a text is ranked by how rare it is in the corpus. Within
each run of neighbouring windows the rarest wins; windows that win often become features.
Their hashes fill Bloom filters, chained one behind the other, and two digests are compared
by the share of bits in common beyond what chance gives.

Null texts are empty and have an empty digest, like each other. Texts too short for such a
choice, below two windows, take every run of a few bytes. Equal texts have equal digests under the same ranks. An empty table gives no
rows. Further columns are kept.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from demandlake.llm.words import expand, mix, text_buffer

#: Bytes of a window, which is also the number of neighbours that compete.
WINDOW = 32
#: Wins that make a window a feature.
WINS = 8
#: Bytes of the features of short texts.
SHORT = 6
_BINS = 256
_FILTER_BITS, _FILTER_FEATURES, _HASHES = 2048, 160, 5
_STEP = 4 << 20
_COUNTS = np.arange(WINDOW + 1)
_GAIN = np.diff(np.round(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int64))
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)


def entropy_bins(data: np.ndarray) -> np.ndarray:
    """Entropy of the window that begins at every byte, from 0 (one byte only) to 255 (all differ)."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        same = data[step:] == data[:-step]
        before[step:] += same
        after[:-step] += same
    total = np.cumsum(_GAIN[before])[WINDOW - 1 :]
    total[1:] -= np.cumsum(_GAIN[after])[: -WINDOW]
    return _BINS - 1 - total * (_BINS - 1) // int(_GAIN.sum())


def _valid(bounds: np.ndarray, size: int) -> np.ndarray:
    """Mask of the windows that lie in one text."""
    valid = np.ones(max(size - WINDOW + 1, 0), bool)
    for back in range(1, WINDOW):
        edges = bounds[1:-1] - back
        valid[edges[(edges >= 0) & (edges < len(valid))]] = False
    return valid


def _groups(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = text_buffer(batch.column(text))
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _STEP, side="right")) - 1)
        yield at, to, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def rarity_ranks(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of every entropy over all windows of all texts, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BINS, np.int64)
        for batch in batches:
            for _, _, data, bounds in _groups(batch, "text"):
                total += np.bincount(entropy_bins(data)[_valid(bounds, len(data))], minlength=_BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BINS)), pa.array(total)], ["bin", "n"])

    chosen = documents.select(F.col(text).alias("text"))
    counts = np.zeros(_BINS, np.int64)
    for row in chosen.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        counts[row["bin"]] = row["n"]
    ranks = np.empty(_BINS, np.int64)
    ranks[np.lexsort((np.arange(_BINS), counts))] = np.arange(_BINS)
    return ranks


def _features(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """First bytes of the chosen windows."""
    valid = _valid(bounds, len(data))
    if not valid.any():
        return np.zeros(0, np.int64)
    never = np.int64(1) << 62
    key = np.where(valid, (ranks[entropy_bins(data)] << 40) + np.arange(len(valid)), never)
    key = np.concatenate((np.full(WINDOW - 1, never), key, np.full(WINDOW - 1, never)))
    done = 1
    while done < WINDOW:
        key = np.minimum(key[:-done], key[done:])
        done *= 2
    wins = np.bincount(key[key < never] & ((1 << 40) - 1), minlength=len(valid))
    return np.flatnonzero(wins >= WINS)


def digests(batch: pa.RecordBatch, text: str, ranks: np.ndarray) -> list[np.ndarray]:
    """Bloom filters of every text, one row of 256 bytes for each."""
    out = []
    for _, _, data, bounds in _groups(batch, text):
        at = _features(data, bounds, ranks)
        owner = np.searchsorted(bounds, at, side="right") - 1
        value = np.zeros(len(at), np.uint64)
        for step in range(WINDOW):
            value += (data[at + step].astype(np.uint64) + np.uint64(1)) * _POWERS[step]
        sizes = np.diff(bounds)
        usual = sizes[owner] >= 2 * WINDOW
        small = np.flatnonzero((sizes < 2 * WINDOW) & (sizes > 0))
        runs = np.maximum(sizes[small] - SHORT + 1, 1)
        begin, holder = expand(bounds[small], runs), np.repeat(small, runs)
        grams = np.zeros(len(begin), np.uint64)
        for step in range(SHORT):
            inside = begin + step < bounds[holder + 1]
            grams[inside] += (data[begin[inside] + step].astype(np.uint64) + np.uint64(1)) * _POWERS[step]
        owner = np.concatenate((owner[usual], holder))
        value = mix(np.concatenate((value[usual], grams)))
        _, first = np.unique(np.stack((owner.astype(np.uint64), value), 1), axis=0, return_index=True)
        first = first[np.lexsort((first, owner[first]))]  # once each, in text order
        owner, value = owner[first], value[first]
        begin = np.searchsorted(owner, np.arange(len(bounds)))
        filters = -(-np.diff(begin) // _FILTER_FEATURES)
        base = np.concatenate(([0], np.cumsum(filters)))
        place = base[owner] + (np.arange(len(owner)) - begin[owner]) // _FILTER_FEATURES
        bits = np.zeros((int(base[-1]), _FILTER_BITS), np.uint8)
        for number in range(_HASHES):
            bits[place, ((value >> np.uint64(11 * number)) % np.uint64(_FILTER_BITS)).astype(np.int64)] = 1
        packed = np.packbits(bits, axis=1)
        out += [packed[a:b] for a, b in zip(base[:-1], base[1:], strict=True)]
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of bits in common beyond chance, from 0 to 1: each filter of the shorter chain with its best match."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if (len(one), one.tobytes()) > (len(other), other.tobytes()):
        one, other = other, one
    sizes = np.bitwise_count(other).sum(1, dtype=np.int64)
    total = weight = 0.0
    for row in one:
        own = int(np.bitwise_count(row).sum(dtype=np.int64))
        common = np.bitwise_count(other & row).sum(1, dtype=np.int64)
        chance = own * sizes / _FILTER_BITS
        most = np.minimum(own, sizes)
        score = np.where(most > chance, (common - chance) / np.maximum(most - chance, 1e-9), common == most)
        total += own * float(np.clip(score, 0, 1).max())
        weight += own
    return total / weight


def compare_texts(documents: DataFrame, ranks: np.ndarray, text: str, others: list[str]) -> DataFrame:
    """Digest columns ``<name>_digest`` of a text column and of ``others``, in place of the texts, and
    ``<name>_likeness`` of each of these to the first."""
    names = [text, *others]
    kept = [field for field in documents.schema if field.name not in names]
    schema = StructType(
        kept + [StructField(f"{n}_digest", StringType()) for n in names] + [StructField(f"{n}_likeness", DoubleType()) for n in others]
    )
    columns = [field.name for field in kept]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains = [digests(batch, name, ranks) for name in names]
            texts = [pa.array([base64.b64encode(c).decode() for c in chain], pa.string()) for chain in chains]
            scores = [pa.array([likeness(a, b) for a, b in zip(chains[0], chain, strict=True)], pa.float64()) for chain in chains[1:]]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], *texts, *scores], schema.names)

    return documents.mapInArrow(compare, schema)
