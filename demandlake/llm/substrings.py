"""Exact removal of word passages that occur more than once in a corpus.

Repeated windows are found level by level. The first level looks at windows of about half
the wanted length (or less, for long passages); those found more than once are extended to
windows of up to twice that length, until the wanted length is reached. Nothing that stays
unique is extended. A level need not test every short window: it takes the one with the
smallest hash of all that lie in one long window. Copies of the long window share that
choice, so a repeated passage always keeps a repeated short window.

The exchange moves packed arrays. Within a slice of documents each hash is sent once, so a
passage shared by a third of the corpus never gathers in one task.

Windows never reach across documents. Null texts have no words; rows repeated in full count
as further copies, so all of them lose the shared passages; an empty table gives no rows.
Columns other than the named ones are ignored or, when cutting, kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from demandlake.llm.words import (
    Words, covered, expand, find_words, slices, window_hashes, window_starts, without_words,
)

#: Packed windows: texts (64-bit row keys) with the number of windows of each, then first words and hashes.
_PACKED = "part int, known boolean, texts binary, sizes binary, starts binary, hashes binary"

Windows = tuple[np.ndarray, np.ndarray, np.ndarray]  # text key, first word, hash


def lengths_up_to(length: int, seed: int = 16) -> list[int]:
    """Window lengths of the levels: each at most twice the one before, the last is ``length``."""
    levels = [length]
    while levels[0] > 2 * seed:
        levels.insert(0, -(-levels[0] // 2))
    return levels


def _pack(windows: Windows, part: np.ndarray, known: bool) -> list[tuple]:
    """One row for each part, its windows in the order given (all windows of a text together)."""
    texts, starts, hashes = windows
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    rows = []
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        chosen = order[begin:end]
        own = texts[chosen]
        heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        rows.append((
            int(part[chosen[0]]), known, own[heads].tobytes(),
            np.diff(heads, append=len(own)).astype(np.uint32).tobytes(),
            starts[chosen].astype(np.uint32).tobytes(),
            hashes[chosen].tobytes(),
        ))
    return rows


def _unpack(row: dict) -> Windows:
    texts = np.repeat(np.frombuffer(row["texts"], np.int64), np.frombuffer(row["sizes"], np.uint32))
    return texts, np.frombuffer(row["starts"], np.uint32).astype(np.int64), np.frombuffer(row["hashes"], np.uint64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["part", "known", "texts", "sizes", "starts", "hashes"]
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    columns = list(zip(*rows, strict=True)) if rows else [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _concatenate(parts: list[Windows]) -> Windows:
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _to_hash_parts(windows: Windows, parts: int) -> pa.RecordBatch:
    """Send each distinct hash to its part; hashes seen here more than once are already known to repeat."""
    texts, starts, hashes = windows
    distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = count[place] > 1
    part = ((hashes >> np.uint64(48)) % np.uint64(parts)).astype(np.int32)
    rows = _pack((texts[~again], starts[~again], hashes[~again]), part[~again], False)
    if again.any():
        spread = (texts[again].astype(np.uint64) % np.uint64(parts)).astype(np.int32)
        rows += _pack((texts[again], starts[again], hashes[again]), spread, True)
        told = np.repeat(distinct[count > 1], 2)  # twice, as a sign that it repeats
        nothing = np.zeros(len(told), np.int64)
        to = ((told >> np.uint64(48)) % np.uint64(parts)).astype(np.int32)
        rows += [(*row[:2], b"", b"", b"", row[5]) for row in _pack((nothing, nothing, told), to, False)]
    return _batch(rows)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def chosen_windows(hashes: np.ndarray, long: np.ndarray, width: int) -> np.ndarray:
    """Positions of the short windows with the smallest hash within any of the long windows.

    ``long`` marks the starts of the long windows; each holds ``width`` short ones.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = np.where(long[: len(hashes) - width + 1], _sliding(hashes, width, np.minimum), 0)
    around = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    return np.flatnonzero((_sliding(around, width, np.maximum) == hashes) & (hashes > 0))


def _ask(batches: Iterator[pa.RecordBatch], before: int, level: int, length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Send the chosen windows of ``level`` words out of all long windows that hold a survivor of ``before`` words."""
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"))
        long = np.zeros(len(words.hash), bool)
        long[window_starts(words, length)] = True
        if before:
            reach = length - before
            at = _repeats(batch, words)
            low = np.maximum(at - reach, words.first[:-1][words.owner()[at]])
            long &= covered(low, at + 1 - low, len(long))
        at = chosen_windows(window_hashes(words.hash, level), long, length - level + 1)
        owner = words.owner()[at]
        keys = batch.column("key").to_numpy()
        yield _to_hash_parts((keys[owner], at - words.first[owner], window_hashes(words.hash, level)[at]), parts)


def _repeated(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Of one hash part, the windows whose hash occurs more than once, sent on by text."""
    asked, hashes = [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["known"]:
                yield _by_text(_unpack(row), parts)
            elif row["texts"]:
                asked.append(_unpack(row))
            else:
                hashes.append(_unpack(row)[2])
    windows = _concatenate(asked)
    ordered = np.sort(np.concatenate((windows[2], *hashes)))
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        place = np.minimum(np.searchsorted(twice, windows[2]), len(twice) - 1)
        kept = twice[place] == windows[2]
        yield _by_text(tuple(column[kept] for column in windows), parts)


def _by_text(windows: Windows, parts: int) -> pa.RecordBatch:
    return _batch(_pack(windows, (windows[0].astype(np.uint64) % np.uint64(parts)).astype(np.int32), True))


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All surviving windows of one text part, each place once."""
    texts, starts, _ = _concatenate([_unpack(row) for batch in batches for row in batch.to_pylist()])
    order = np.lexsort((starts, texts))
    texts, starts = texts[order], starts[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (starts[1:] != starts[:-1])
    texts, starts = texts[new], starts[new]
    edges = np.flatnonzero(np.concatenate(([True], texts[1:] != texts[:-1], [True]))) if len(texts) else np.zeros(1, int)
    offsets = pa.array(edges.astype(np.int32))
    yield pa.RecordBatch.from_arrays(
        [pa.array(texts[edges[:-1]], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(starts.astype(np.int32)))],
        ["key", "starts"],
    )


def _with_repeats(documents: DataFrame, id_column: str, text: str, length: int) -> DataFrame:
    """``key``, ``text``, the ``others`` of the columns, and ``repeats``: the first words of repeated windows.

    The session's number of shuffle partitions is the number of parts of each exchange; a part's
    windows must fit into a worker's memory. All levels read the same shuffled texts.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = F.struct(*[name for name in documents.columns if name != text]).alias("others")
    keyed = documents.select(F.xxhash64(id_column, text).alias("key"), F.col(text).alias("text"), others)
    known, before = keyed, 0
    for level in lengths_up_to(length):
        asked = known.mapInArrow(lambda batches, b=before, n=level: _ask(batches, b, n, length, parts), _PACKED)
        found = asked.repartitionById(parts, "part").mapInArrow(lambda batches: _repeated(batches, parts), _PACKED)
        starts = found.repartitionById(parts, "part").mapInArrow(_starts, "key long, repeats array<int>")
        known, before = keyed.join(starts, "key", "left"), level
    return known


def _repeats(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Indexes of the words that begin the repeated windows of a batch."""
    repeats = batch.column("repeats")
    sizes = repeats.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return repeats.flatten().to_numpy().astype(np.int64) + np.repeat(words.first[:-1], sizes)


def _inside(batch: pa.RecordBatch, words: Words, length: int) -> np.ndarray:
    """Mask of the words inside repeated windows."""
    return covered(_repeats(batch, words), length, len(words.hash))


def _digests(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"))
        drop = _inside(batch, words, length)
        removed = np.diff(np.concatenate(([0], np.cumsum(drop)))[words.first])
        content, spaced = words.data, np.flatnonzero(~drop)
        sizes = words.end[spaced] - words.start[spaced]
        joined = np.full(int((sizes + 1).sum()), 0x20, np.uint8)  # every kept word and one space
        to = np.concatenate(([0], np.cumsum(sizes + 1)))
        joined[expand(to[:-1], sizes)] = content[expand(words.start[spaced], sizes)]
        bounds = to[np.searchsorted(spaced, words.first)]
        digests = [
            hashlib.sha256(joined[begin : max(begin, end - 1)]).hexdigest()
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("others").field(0), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)],
            ["id", "n_words", "n_removed", "kept_sha256"],
        )


def repetition_report(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """Per document ``id``, ``n_words``, ``n_removed`` (words in repeated windows) and ``kept_sha256``,
    the digest of the other words joined by single spaces."""
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string"
    return _with_repeats(chosen, "id", "text", length).mapInArrow(lambda batches: _digests(batches, length), schema)


def cut_repetitions(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """The documents, with all columns, after every repeated passage is cut from their text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            kept = without_words(batch.column("text"), words, _inside(batch, words, length))
            yield pa.RecordBatch.from_arrays([kept, batch.column("others")], ["text", "others"])

    marked = _with_repeats(documents, id_column, text, length)
    schema = StructType([StructField("text", StringType()), marked.schema["others"]])
    names = [F.col("text").alias(text) if name == text else F.col("others")[name].alias(name) for name in documents.columns]
    return marked.mapInArrow(cut, schema).select(names)
