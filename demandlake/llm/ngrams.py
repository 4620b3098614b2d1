"""Log-probabilities of texts under an interpolated word model with modified Kneser-Ney smoothing.

Documents are read once, into blocks: distinct word hashes, and the text as numbers of words.
Each block asks for its distinct word pairs. A part of the hash space sorts what all blocks
ask into one hash array with counts, spooled to disk and memory-mapped, and answers every
block from it. The same exchange then gathers what is known about single words, and the
blocks score their texts. No table of the whole model is ever in one place, and a frequent
word or pair is sent once by each block.

Every text ends with an end token. Null texts are empty and consist of it. Documents that
repeat are scored and counted each. Without training documents all words are equally
likely. An empty table gives no rows. Columns other than the named ones are ignored.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import LOWER_CASE, find_words, mix, slices
from demandlake.session import cut_lineage

_END, _BEGIN = np.uint64(1), np.uint64(2)
_BLOCK_BYTES = 8 << 20
_ASKED = "part int, block long, keys binary, counts binary"
_ANSWERED = "part int, block long, counts binary, owned binary"


def _pack(values: np.ndarray) -> bytes:
    """Integers as eight compressed planes of bytes, of which the high ones are mostly 0; their number goes first."""
    planes = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * int.from_bytes(packed[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(-1)


def _spool(values: np.ndarray) -> np.ndarray:
    """The array as a memory map of a temporary file that has no name any more."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: ids, training marks, first tokens, distinct words and the texts as word numbers."""
    for number, batch in enumerate(slices(batches, "text", _BLOCK_BYTES)):
        words = find_words(batch.column("text"), fold=LOWER_CASE)
        hashes = np.insert(words.hash, words.first[1:], _END)
        vocabulary, stream, uses = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.argsort(-uses, kind="stable")  # frequent words get small numbers, which pack well
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        first = words.first + np.arange(len(words.first))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([(TaskContext.get().partitionId() << 32) + number]),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("training")),
                pa.array([first.tobytes()]), pa.array([_pack(np.diff(vocabulary[order].view(np.int64), prepend=0))]),
                pa.array([_pack(rank[stream])]),
            ],
            ["block", "ids", "training", "first", "vocabulary", "stream"],
        )


class Block:
    """A stored block with its distinct pairs, sorted by key."""

    def __init__(self, row: dict):
        self.row = row
        self.first = np.frombuffer(row["first"], np.int64)
        vocabulary = np.cumsum(_unpack(row["vocabulary"])).view(np.uint64)
        self.vocabulary = np.append(vocabulary, _BEGIN)
        self.word = _unpack(row["stream"])
        before = np.concatenate(([0], self.word[:-1]))
        before[self.first[:-1]] = len(vocabulary)
        self.training = np.repeat(np.array(row["training"], bool), np.diff(self.first))
        codes, self.pair = np.unique(before * len(self.vocabulary) + self.word, return_inverse=True)
        self.before, self.after = np.divmod(codes, len(self.vocabulary))
        keys = mix(self.vocabulary[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[self.after]) >> np.uint64(8)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order].astype(np.int64)

    def pair_totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Training counts of the distinct pairs, and which of them this block accounts for."""
        counts, owned = _join_parts(self.row["pairs"], 1)
        out, own = np.empty(len(counts), np.int64), np.empty(len(counts), bool)
        out[self.order], own[self.order] = counts[:, 0], owned
        return out, own


def _join_parts(parts: list[dict], columns: int) -> tuple[np.ndarray, np.ndarray]:
    parts = sorted(parts, key=lambda part: part["part"])
    counts = [_unpack(part["counts"]).reshape(columns, -1).T for part in parts]
    owned = [np.unpackbits(np.frombuffer(part["owned"], np.uint8), count=len(n)) for part, n in zip(parts, counts, strict=True)]
    return np.concatenate(counts), np.concatenate(owned).astype(bool)


def _ask(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sorted 56-bit keys with their counts (a column each), cut into equal ranges of keys."""
    edges = np.searchsorted(keys, [(part << 56) // parts for part in range(parts)] + [1 << 56])
    rows = [
        {"part": part, "block": block, "keys": _pack(np.diff(keys[a:b], prepend=0)), "counts": _pack(counts[a:b].T.reshape(-1))}
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a
    ]
    kinds = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    return pa.RecordBatch.from_pylist(rows, schema=kinds)


def _answer(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.RecordBatch]:
    """Totals of every key of one part, for each block in its own order; and under block -1 how often the
    totals of the last column are 1, 2, 3 and 4, how many keys have any, and the sums of all columns."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    asked = [np.cumsum(_unpack(row["keys"])) for row in rows]
    keys, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    totals = np.zeros((len(keys), columns), np.int64)
    counts = np.concatenate([_unpack(row["counts"]).reshape(columns, -1).T for row in rows])
    for column in range(columns):
        totals[:, column] = np.bincount(place, counts[:, column], len(keys))
    keys, totals = _spool(keys), _spool(totals)
    owner = np.zeros(len(place), bool)
    owner[first] = True
    at, kinds = 0, pa.schema([("part", pa.int32()), ("block", pa.int64()), ("counts", pa.binary()), ("owned", pa.binary())])
    for row, own in zip(rows, asked, strict=True):
        found = totals[np.searchsorted(keys, own)]
        answer = {"part": row["part"], "block": row["block"], "counts": _pack(found.T.reshape(-1)), "owned": np.packbits(owner[at : at + len(own)]).tobytes()}
        at += len(own)
        yield pa.RecordBatch.from_pylist([answer], schema=kinds)
    last = totals[:, -1]
    told = np.array([*[(last == n).sum() for n in (1, 2, 3, 4)], (last > 0).sum(), (totals[:, 0] > 0).sum(), *totals.sum(0)])
    yield pa.RecordBatch.from_pylist([{"part": rows[0]["part"], "block": -1, "counts": _pack(told), "owned": b""}], schema=kinds)


def discounts(once: int, twice: int, thrice: int, four: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, by how many counts are 1, 2, 3 and 4."""
    if not (once and twice and thrice):
        return np.array([0, 0.5, 0.75, 0.9])
    y = once / (once + 2 * twice)
    found = [0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _exchange(asked: DataFrame, columns: int, parts: int) -> tuple[DataFrame, np.ndarray]:
    answers = asked.repartitionById(parts, "part").mapInArrow(lambda batches: _answer(batches, columns), _ANSWERED)
    answers = cut_lineage(answers)
    told = [_unpack(row["counts"]) for row in answers.where("block < 0").select("counts").toLocalIterator()]
    grouped = answers.where("block >= 0").groupBy("block").agg(F.collect_list(F.struct("part", "counts", "owned")).alias("parts"))
    return grouped, np.sum(told, 0) if told else np.zeros(6 + columns, np.int64)


def score_texts(documents: DataFrame, training: Column, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (of the corpus), ``base_score`` (single words, 0.1 added to each count) and ``score``, the model's
    log10 probability. ``training`` tells which documents the model learns from.

    The session's number of shuffle partitions is the number of parts of the hash space.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    kind = chosen.schema["id"].dataType.simpleString()
    blocks = cut_lineage(chosen.mapInArrow(
        _encode, f"block long, ids array<{kind}>, training array<boolean>, first binary, vocabulary binary, stream binary"
    ))

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                counts = np.bincount(block.pair, block.training, len(block.order)).astype(np.int64)
                yield _ask(row["block"], block.keys, counts[block.order][:, None], parts)

    pairs, of_pairs = _exchange(blocks.mapInArrow(ask_pairs, _ASKED), 1, parts)
    known = blocks.join(pairs.withColumnRenamed("parts", "pairs"), "block")
    taken = discounts(*of_pairs[:4])

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each word: its count, pairs it begins by count (1, 2, more), their sum, and the words it follows."""
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                size = len(block.vocabulary)
                count, owned = block.pair_totals()
                mine = owned & (count > 0)
                begins, total = block.before[mine], count[mine]
                columns = [np.bincount(block.word, block.training, size)]
                columns += [np.bincount(begins[np.minimum(total, 3) == n], minlength=size) for n in (1, 2, 3)]
                columns += [np.bincount(begins, total, size), np.bincount(block.after[mine], minlength=size)]
                keys = (mix(block.vocabulary) >> np.uint64(8)).astype(np.int64)
                order = np.argsort(keys, kind="stable")
                yield _ask(row["block"], keys[order], np.stack(columns, 1).astype(np.int64)[order], parts)

    words, of_words = _exchange(known.mapInArrow(ask_words, _ASKED), 6, parts)
    less, distinct, tokens, follows = discounts(*of_words[:4]), int(of_words[5]), int(of_words[6]), int(of_words[11])
    followed = np.array([*of_words[:2], of_words[4] - of_words[0] - of_words[1]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                answered, _ = _join_parts(row["words"], 6)
                facts = np.empty_like(answered)
                facts[np.argsort(mix(block.vocabulary) >> np.uint64(8), kind="stable")] = answered
                count, behind = facts[:, 0], facts[:, 5]
                single = np.full(len(facts), 1 / (distinct + 1))
                if follows:
                    single = (np.maximum(behind - less[np.minimum(behind, 3)], 0) + less[1:] @ followed * single) / follows
                pair, _ = block.pair_totals()
                begun = facts[block.before, 4]
                rest = facts[block.before, 1:4] @ taken[1:]
                chance = np.where(
                    begun > 0,
                    (np.maximum(pair - taken[np.minimum(pair, 3)], 0) + rest * single[block.after]) / np.maximum(begun, 1),
                    single[block.after],
                )
                base = np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))[block.word]
                begin = block.first[:-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["ids"], batch.schema.field("ids").type.value_type), pa.array(row["training"]), pa.array(np.diff(block.first)),
                        pa.array(np.add.reduceat((count[block.word] > 0).astype(np.int64), begin)),
                        pa.array(np.full(len(begin), tokens)), pa.array(np.add.reduceat(base, begin)),
                        pa.array(np.add.reduceat(np.log10(chance)[block.pair], begin)),
                    ],
                    ["id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return known.join(words.withColumnRenamed("parts", "words"), "block").mapInArrow(
        judge,
        f"id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
