"""Benchmark passages inside training documents, found with an FM-index per training shard.

A shard is a bounded slice of documents. Its words become small integers (the position in
the benchmark's vocabulary; other words cannot be part of a match and separate the runs
between them). The runs that are long enough to hold a phrase are suffix-sorted, and their
Burrows-Wheeler transform is kept as a wavelet tree whose ranks drive a backward search of
all phrases at once. Occurrences are located by walking to sampled suffix positions, and
overlapping ones merge into removal spans.

Null and empty texts have no words; benchmark items without words are ignored; repeated
items are all reported; an empty benchmark or document table gives clean or no rows.
Columns other than the named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import (
    ALPHANUMERIC, LOWER_CASE, Words, covered, expand, find_words, runs, slices, without_words,
)

#: Benchmark text held by one pass over the documents; longer benchmarks take several passes.
PASS_BYTES = 32 << 20
_SAMPLE = 8
_SPANS = "array<struct<first: long, last: long>>"


@dataclass
class Phrases:
    """Windows of benchmark items as rows of vocabulary numbers (from 1), padded with 0 behind."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray  # item numbers, grouped by window
    first_holder: np.ndarray
    items: list[str]


class FmIndex:
    """Full-text index of runs of positive integers, each followed by the separator 0.

    Ranks come from a wavelet tree over the Burrows-Wheeler transform.
    """

    def __init__(self, text: np.ndarray, symbols: int):
        self.size = len(text)
        order = suffix_order(text)
        column = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.levels = max(1, int(symbols - 1).bit_length())
        self.column = column
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (column >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            column = np.concatenate((column[bit == 0], column[bit == 1]))
        sampled = (order % _SAMPLE == 0) | (self.column == 0)  # walks end at the start of a run
        self.sampled = sampled
        self.sample_rank = np.concatenate(([0], np.cumsum(sampled)))
        self.samples = order[sampled]

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        low = np.zeros_like(position)
        for level, ones, zeros in zip(reversed(range(self.levels)), self.ones, self.zeros, strict=True):
            bit = ((symbol >> level) & 1).astype(bool)
            position = np.where(bit, zeros + ones[position], position - ones[position])
            low = np.where(bit, zeros + ones[low], low - ones[low])
        return position - low

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every pattern, the range of sorted suffixes that begin with it."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size, np.int64)
        for step in reversed(range(windows.shape[1])):
            live = np.flatnonzero((step < lengths) & (low < high))
            symbol = windows[live, step]
            low[live], high[live] = (
                self.before[symbol] + self.rank(symbol, low[live]),
                self.before[symbol] + self.rank(symbol, high[live]),
            )
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes, by steps back to the nearest sampled one."""
        rows, steps, out = rows.copy(), 0, np.zeros(len(rows), np.int64)
        waiting = np.arange(len(rows))
        while len(waiting):
            there = self.sampled[rows[waiting]]
            out[waiting[there]] = self.samples[self.sample_rank[rows[waiting[there]]]] + steps
            waiting = waiting[~there]
            symbol = self.column[rows[waiting]]
            rows[waiting] = self.before[symbol] + self.rank(symbol, rows[waiting])
            steps += 1
        return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    size = len(text)
    rank, span = text.astype(np.int64) + 1, 1
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[: max(size - span, 0)] = rank[span:]
        key = rank * (max(size, int(rank.max(initial=0))) + 2) + ahead
        order = np.argsort(key, kind="stable")
        grown = np.concatenate(([1], 1 + np.cumsum(np.diff(key[order]) != 0)))[:size]
        rank[order] = grown
        if not size or grown[-1] == size:
            return order
        span *= 2


def phrases_of(items: list[tuple[str, str | None]], window: int) -> Phrases:
    """All windows of ``window`` words of the items; a shorter item is one window."""
    words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, LOWER_CASE)
    vocabulary, number = np.unique(words.hash, return_inverse=True)
    counts = np.diff(words.first)
    windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    begin = expand(words.first[:-1], windows)
    item = np.repeat(np.arange(len(items)), windows)
    length = np.minimum(window, counts[item])
    padded = np.concatenate((number + 1, np.zeros(window, np.int64)))
    rows = padded[begin[:, None] + np.arange(window)] * (np.arange(window) < length[:, None])
    distinct, holder = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack((holder.reshape(-1), item), 1), axis=0)
    first = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    return Phrases(vocabulary, distinct, (distinct > 0).sum(1), pairs[:, 1], first, [name for name, _ in items])


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Word index and window number of every place where a benchmark window occurs."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.windows) or not len(words.hash):
        return nothing
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    symbol = np.where(phrases.vocabulary[place] == words.hash, place + 1, 0)
    starts, stops = runs(symbol > 0, words.first)
    long = stops - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (stops - starts)[long]
    if not len(starts):
        return nothing
    origin = expand(starts, sizes + 1)  # every run keeps one place behind it for its separator
    text = np.append(symbol, 0)[origin]
    text[np.cumsum(sizes + 1) - 1] = 0
    index = FmIndex(text, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.windows, phrases.lengths)
    rows = expand(low, high - low)
    return origin[index.locate(rows)], np.repeat(np.arange(len(low)), high - low)


def hit_words(words: Words, at: np.ndarray, window: np.ndarray, phrases: Phrases) -> np.ndarray:
    """Mask of the words inside any occurrence."""
    return covered(at, phrases.lengths[window] if len(at) else 0, len(words.hash))


def _scan(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    names = np.array(phrases.items, dtype=object)
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), ALPHANUMERIC, LOWER_CASE)
        at, window = occurrences(words, phrases)
        owner = words.owner()
        spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for first, last in zip(*runs(hit_words(words, at, window, phrases), words.first), strict=True):
            origin = words.first[owner[first]]
            spans[owner[first]].append({"first": int(first - origin), "last": int(last - origin) - 1})
        held = phrases.first_holder[window + 1] - phrases.first_holder[window]
        pairs = np.unique(
            np.stack((np.repeat(owner[at], held), phrases.holders[expand(phrases.first_holder[window], held)]), 1), axis=0
        )
        items: list[list[str]] = [[] for _ in range(batch.num_rows)]
        for document, item in pairs:
            items[document].append(names[item])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                pa.array(items, pa.list_(pa.string())),
            ],
            ["id", "n_words", "spans", "items"],
        )


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark in blocks of bounded size, streamed through the driver."""
    block, size = [], 0
    chosen = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    for row in chosen.where(F.length("text") > 0).toLocalIterator():
        block.append((row["item"] or "", row["text"]))
        size += len(row["text"])
        if size >= PASS_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _shared_phrases(benchmark: DataFrame, item: str, text: str, window: int) -> list[Broadcast]:
    """The phrases of each pass; at least one, if only of no items."""
    context = benchmark.sparkSession.sparkContext
    passes = [context.broadcast(phrases_of(block, window)) for block in _passes(benchmark, item, text)]
    return passes or [context.broadcast(phrases_of([], window))]


def _scanned(texts: DataFrame, phrases: Broadcast) -> DataFrame:
    """``id``, ``n_words``, ``spans`` and ``items`` of one pass over ``id`` and ``text``."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, spans {_SPANS}, items array<string>"
    return texts.mapInArrow(lambda batches: _scan(batches, phrases.value), schema)


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def _found_in_texts(texts: DataFrame, passes: list[Broadcast]) -> DataFrame:
    """``digest``, ``spans`` (sorted) and ``items`` of every text in which any pass finds something.

    What is found depends on the text alone, so its digest tells rows apart that share an id or have none.
    """
    keyed = texts.select(_digest("text").alias("id"), "text")
    found = [_scanned(keyed, one).where("size(spans) > 0").withColumn("pass", F.lit(n)) for n, one in enumerate(passes)]
    every = reduce(DataFrame.unionByName, found).dropDuplicates(["id", "pass"])
    parts = every.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pass", "spans", "items"))).alias("parts"))
    return parts.select(
        F.col("id").alias("digest"), F.array_sort(F.flatten("parts.spans")).alias("spans"), F.flatten("parts.items").alias("items")
    )


def _merged(spans: str) -> Column:
    """Sorted spans with those that overlap or touch in one."""
    return F.aggregate(
        spans,
        F.array().cast(_SPANS),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["last"] + 1 >= span["first"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(
                    F.element_at(done, -1)["first"].alias("first"),
                    F.greatest(F.element_at(done, -1)["last"], span["last"]).alias("last"),
                )),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )


def contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = 10,
) -> DataFrame:
    """One row per document: ``id``, ``n_words``, merged ``spans`` of benchmark words (first and last
    word, counted from 0) and the distinct ``items`` found."""
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    passes = _shared_phrases(benchmark, item, item_text, window)
    if len(passes) == 1:
        return _scanned(chosen, passes[0])
    counted = chosen.select(F.struct("id", _digest("text").alias("digest")).alias("id"), "text")
    counted = _scanned(counted, chosen.sparkSession.sparkContext.broadcast(phrases_of([], window)))
    rows = counted.select("id.id", "id.digest", "n_words").join(_found_in_texts(chosen, passes), "digest", "left")
    return rows.select(
        "id", "n_words", F.coalesce(_merged("spans"), F.array().cast(_SPANS)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _cut(batches: Iterator[pa.RecordBatch], phrases: Phrases, text: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text):
        words = find_words(batch.column(text), ALPHANUMERIC, LOWER_CASE)
        hit = hit_words(words, *occurrences(words, phrases), phrases)
        place = batch.schema.get_field_index(text)
        cut = without_words(batch.column(text), words, hit)
        yield batch.set_column(place, batch.schema.field(place), cut)


def _cut_spans(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text):
        words = find_words(batch.column(text), ALPHANUMERIC, LOWER_CASE)
        spans = batch.column("_spans")
        origin = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy().astype(np.int64))
        first, last = (np.asarray(side, np.int64) for side in spans.flatten().flatten())
        hit = covered(first + origin, last - first + 1, len(words.hash))
        place = batch.schema.get_field_index(text)
        cut = without_words(batch.column(text), words, hit)
        yield batch.set_column(place, batch.schema.field(place), cut).drop_columns(["_spans"])


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = 10,
) -> DataFrame:
    """The documents, with all columns, after the benchmark passages are cut from their text.

    The passages of all passes are found in the whole text before any is cut; texts without one stay as they are.
    """
    passes = _shared_phrases(benchmark, item, item_text, window)
    if len(passes) == 1:
        return documents.mapInArrow(lambda batches: _cut(batches, passes[0].value, text), documents.schema)
    found = _found_in_texts(documents.select(F.col(text).alias("text")), passes)
    found = found.select(F.col("digest").alias("_digest"), F.col("spans").alias("_spans"))
    marked = documents.withColumn("_digest", _digest(text)).join(found, "_digest", "left").select(*documents.columns, "_spans")
    return marked.mapInArrow(lambda batches: _cut_spans(batches, text), documents.schema)
