"""Packing of tokenized documents into sequences of fixed length by a grouping genetic algorithm.

Pieces of documents are dealt at random into blocks of bounded size. On several islands a
block has a population of packings. A crossover puts well-filled sequences of one parent
whole into the other, removes the sequences that now hold a piece twice, and puts displaced
pieces where they fit best. After each epoch the islands of a block exchange their best
packings; the best of all is kept.

A null text is an empty one and still has its end token. Repeated documents are packed each
for itself. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.tokens import encode, encoder, vocabulary_path
from demandlake.session import cut_lineage

BLOCK_PIECES = 8192
ISLANDS, EPOCHS, POPULATION, CHILDREN = 3, 2, 6, 24

Packing = list[list[int]]  # pieces of every sequence


def tokenize(
    documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", capacity: int = 1024, end_token: int = 2,
    vocabulary: str | None = None,
) -> DataFrame:
    """The pieces to pack: ``id``, ``piece``, ``start``, ``length`` and the ``tokens`` (unsigned 32-bit
    numbers, little-endian). Only documents above ``capacity`` are cut; their first piece is the short one."""
    path = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(path)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(begin, 500)
                for name, content in zip(part.column("id"), part.column("text"), strict=True):
                    tokens = np.array([*encode(encoding, content.as_py() or "", special=True), end_token], "<u4")
                    edges = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    if len(tokens) <= capacity:
                        edges = [0, len(tokens)]
                    for piece, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        rows.append((name, piece, start, end - start, tokens[start:end].tobytes()))
                names = ["id", "piece", "start", "length", "tokens"]
                kinds = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    chosen = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(cut, f"id {kind}, piece int, start long, length long, tokens binary")


class Sequences:
    """Sequences found by their free room, for placing pieces where they fit best."""

    def __init__(self, sizes: list[int], capacity: int, kept: Packing):
        self.sizes, self.packing = sizes, kept
        self.rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open, self.capacity = 0, capacity
        for number, pieces in enumerate(kept):
            self._offer(number, capacity - sum([sizes[p] for p in pieces]))

    def _offer(self, number: int, room: int) -> None:
        self.rooms[room].append(number)
        self.open |= 1 << room

    def place(self, piece: int) -> None:
        size = self.sizes[piece]
        fitting = self.open >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = self.rooms[room].pop()
            if not self.rooms[room]:
                self.open &= ~(1 << room)
            self.packing[number] = [*self.packing[number], piece]
        else:
            room, number = self.capacity, len(self.packing)
            self.packing.append([piece])
        self._offer(number, room - size)


def fitness(packing: Packing, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then those filled most unevenly, which leave more room in one place."""
    return -len(packing), sum([sum([sizes[p] for p in pieces]) ** 2 for pieces in packing]) / capacity**2


def crossover(one: Packing, other: Packing, sizes: list[int], capacity: int, pick: random.Random) -> Packing:
    """A child of ``one`` with some of the fullest sequences of ``other``; every other child only mutates."""
    full = sorted(other, key=lambda pieces: -sum([sizes[p] for p in pieces]))[: max(1, len(other) // 2)]
    injected = pick.sample(full, -(-len(full) // 8) if pick.random() < 0.5 else 0)
    held = {piece for pieces in injected for piece in pieces}
    kept, displaced = list(injected), []
    for pieces in one:
        if held.isdisjoint(pieces):
            kept.append(pieces)
        else:
            displaced += [piece for piece in pieces if piece not in held]
    poorest = sorted(range(len(injected), len(kept)), key=lambda i: sum([sizes[p] for p in kept[i]]))[:3]
    gone = {*poorest, *pick.sample(range(len(injected), len(kept)), min(3, len(kept) - len(injected)))}
    displaced += [piece for i in gone for piece in kept[i]]  # the emptiest sequences and a few others are given up as well
    sequences = Sequences(sizes, capacity, [pieces for i, pieces in enumerate(kept) if i not in gone])
    spread = pick.choice((0, capacity))  # half of the children place the largest first, the others in any order
    for piece in sorted(displaced, key=lambda p: -sizes[p] + pick.random() * spread):
        sequences.place(piece)
    return sequences.packing


def evolve(sizes: list[int], capacity: int, known: list[Packing], seed: int) -> Packing:
    """The best packing of an island after one epoch, from the packings that came to it."""
    pick = random.Random(seed)
    population = list(known)
    least = -(-sum(sizes) // capacity)
    while len(population) < POPULATION:
        spread = 0.02 * capacity * len(population)
        sequences = Sequences(sizes, capacity, [])
        for piece in sorted(range(len(sizes)), key=lambda p: -sizes[p] + pick.random() * spread):
            sequences.place(piece)
        population.append(sequences.packing)

    def score(packing: Packing) -> tuple[int, float]:
        return fitness(packing, sizes, capacity)

    ranked = sorted(((score(p), i, p) for i, p in enumerate(population)), reverse=True)
    for child in range(CHILDREN):
        if len(ranked[0][2]) <= least:
            break
        one, other = pick.sample(ranked, 2)
        packing = crossover(one[2], other[2], sizes, capacity, pick)
        ranked = sorted([*ranked, (score(packing), POPULATION + child, packing)], reverse=True)[:POPULATION]
    return ranked[0][2]


def _numbers(packing: Packing, count: int) -> bytes:
    out = np.zeros(count, np.int32)
    for number, pieces in enumerate(packing):
        out[pieces] = number
    return out.tobytes()


def _packing(numbers: bytes) -> Packing:
    sequence = np.frombuffer(numbers, np.int32)
    order = np.argsort(sequence, kind="stable")
    return [p.tolist() for p in np.split(order, np.flatnonzero(np.diff(sequence[order])) + 1)] if len(order) else []


def _evolve_blocks(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            known = [_packing(numbers) for numbers in row["elites"] or []]
            own = known[row["island"] % len(known)] if known else None
            known = ([own] + [k for k in known if k is not own])[:POPULATION] if known else []
            packing = evolve(row["sizes"], capacity, known, hash((row["block"], row["island"], len(known))))
            yield pa.RecordBatch.from_pylist(
                [{"block": row["block"], "n": len(packing), "numbers": _numbers(packing, len(row["sizes"]))}],
                schema=pa.schema([("block", pa.int64()), ("n", pa.int32()), ("numbers", pa.binary())]),
            )


def pack(pieces: DataFrame, *, capacity: int = 1024) -> DataFrame:
    """The rows of ``pieces`` (``id``, ``piece``, ``length`` and more) with ``sequence_id`` and ``offset``."""
    pieces = cut_lineage(pieces)
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("id", "piece"), F.lit(blocks)))
    members = F.sort_array(F.collect_list(F.struct("length", *[c for c in pieces.columns if c != "length"])), asc=False)
    table = cut_lineage(dealt.groupBy("block").agg(members.alias("members")))
    open_sizes = F.transform(F.filter("members", lambda m: m["length"] < capacity), lambda m: m["length"].cast("int"))
    sizes = table.select("block", open_sizes.alias("sizes"))
    elites = sizes.select("block", F.lit(None).cast("array<binary>").alias("elites"))
    for _ in range(EPOCHS):
        islands = sizes.join(elites, "block").select(
            "block", "sizes", "elites", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
        )
        evolved = islands.repartition("block", "island").mapInArrow(
            lambda batches: _evolve_blocks(batches, capacity), "block long, n int, numbers binary"
        )
        evolved = cut_lineage(evolved)
        elites = evolved.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("n", "numbers"))).alias("all")).select(
            "block", F.transform("all", lambda e: e["numbers"]).alias("elites")
        )
    best = elites.select("block", F.col("elites")[0].alias("numbers"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full pieces come first in a block and have a sequence each; the others follow as packed."""
        for batch in batches:
            for block, length, numbers in zip(*[batch.column(c) for c in ("block", "lengths", "numbers")], strict=True):
                lengths = length.values.to_numpy()
                packed = np.frombuffer(numbers.as_buffer(), np.int32).astype(np.int64)
                full = len(lengths) - len(packed)
                sequence = np.concatenate((np.arange(full), packed + full))
                order = np.argsort(sequence, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                heads = np.flatnonzero(np.diff(sequence[order], prepend=-1))
                offset = np.empty(len(lengths), np.int64)
                offset[order] = before - np.repeat(before[heads], np.diff(heads, append=len(order)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block.as_py()], pa.int64()), pa.array([(sequence + (block.as_py() << 32)).tolist()], pa.list_(pa.int64())),
                        pa.array([offset.tolist()], pa.list_(pa.int64())),
                    ],
                    ["block", "sequence_id", "offset"],
                )

    lengths = table.select("block", F.transform("members", lambda m: m["length"]).alias("lengths"))
    places = lengths.join(best, "block").mapInArrow(number, "block long, sequence_id array<long>, offset array<long>")
    rows = table.join(places, "block").select(F.explode(F.arrays_zip("members", "sequence_id", "offset")).alias("row"))
    return rows.select(*[F.col("row.members")[c].alias(c) for c in pieces.columns], "row.sequence_id", "row.offset")


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` in place of their tokens."""
    return pieces.select("id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
