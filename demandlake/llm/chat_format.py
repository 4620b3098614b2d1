"""Conversations as training tokens, with the turns that several of them share written once.

Conversations that start with the same turns form a tree. It is written depth-first: after a
turn comes the branch that goes on in the longest conversation, and the other branches follow
once that one has ended, the deepest first. So each conversation adds one run of tokens, its
*branch*: the turns that no longer (or, at equal length, no smaller) conversation holds too.
Every turn states its position in its conversation, and the intervals of the tree's tokens
that precede it there, which are all that its tokens may attend to.

The template writes a turn as ``<turn>role\\ntext\\n</turn>\\n``. Where a text holds one of the
two marks, after any number of backslashes, one more backslash goes before the mark, and
reading takes it away again. In roles, backslashes and line breaks are written as ``\\\\`` and
``\\n``. The loss counts the tokens of assistant texts only, never those of the template.

Turns are taken in the order of their numbers, missing ones first, equal ones in the order of
a digest of their tokens. A null role or text counts as empty; turns without a conversation are left out;
repeated rows are repeated turns; no conversations give no rows. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.running import running, turn_block
from demandlake.llm.tokens import encoder, vocabulary_path
from demandlake.session import run_scoped_path

OPEN, CLOSE = "<turn>", "</turn>"
_MARKED = re.compile(r"(\\*)(</?turn>)")
_ESCAPED = re.compile(r"\\(\\*)(</?turn>)")
_ROLE_CODES = {"\\": "\\\\", "\n": "\\n"}
#: How a text with very long white space is cut, since the tokenizer's pattern searches such runs to great depth.
_SHORT_RUNS = re.compile(r"\s{1,1000}|\S+")


def written(role: str, text: str) -> tuple[str, str, str]:
    """The three parts of a turn in the template: before the text, the text, and after it."""
    name = re.sub(r"[\\\n]", lambda found: _ROLE_CODES[found[0]], role)
    return f"{OPEN}{name}\n", _MARKED.sub(r"\1\\\2", text), f"\n{CLOSE}\n"


def plain(text: str) -> str:
    """A text as it was before the template escaped its marks."""
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(f"\n{CLOSE}\n")[:-1]:
        name, text = turn.removeprefix(OPEN).split("\n", 1)
        role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], name)
        turns.append((role, plain(text)))
    return turns


def _tokens(encoding, text: str) -> list[int]:
    if not re.search(r"\s{1000}", text):
        return encoding.encode_ordinary(text)
    return [token for part in _SHORT_RUNS.findall(text) for token in encoding.encode_ordinary(part)]


def tokenized(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Per turn, its tokens as little-endian 32-bit ids, their number, and where its loss starts and ends."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(vocabulary)
        for batch in batches:
            found = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head, body, tail = (_tokens(encoding, part) for part in written(role, text))
                since = len(head)
                until = since + len(body) if role == "assistant" else since
                found.append((np.array(head + body + tail, "<u4").tobytes(), since + len(body) + len(tail), since, until))
            tokens, size, since, until = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("conversation"), batch.column("turn"), pa.array(tokens, pa.binary()),
                *[pa.array(numbers, pa.int64()) for numbers in (size, since, until)],
            ], ["conversation", "turn", "tokens", "size", "loss_from", "loss_to"])

    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    return rows.mapInArrow(encode, "conversation long, turn long, tokens binary, size long, loss_from long, loss_to long")


@dataclass(frozen=True)
class Forest:
    """Conversations as trees of tokens.

    ``turns``, one row per written turn: ``tree``, ``start`` (its place in the tree's tokens),
    ``position`` (of its first token in the conversation), ``tokens`` and ``size``, ``loss_from``
    and ``loss_to`` (within its tokens), and ``attends``, the intervals of earlier tokens of the
    tree that its own may attend to.

    ``conversations``: ``conversation``, ``tree`` and ``spans``, the intervals that make it up, in order.
    """

    turns: DataFrame
    conversations: DataFrame


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_scoped_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _branches(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``steps`` with the branch that holds each turn, and the pieces of branches that make up each conversation."""
    totals = steps.groupBy("conversation").agg(F.max(F.col("position") + F.col("size")).alias("total"))
    longest = F.min(F.struct(-F.col("total"), "conversation"))["conversation"]
    nodes = steps.join(totals, "conversation").groupBy("one", "two").agg(longest.alias("branch"))
    steps = _stored(steps.join(nodes, ["one", "two"]).drop("one", "two"), "turn-branches")
    pieces = steps.groupBy("conversation", "branch").agg(
        F.min("position").alias("since"), F.max(F.col("position") + F.col("size")).alias("until")
    )
    return steps, _stored(pieces, "branch-pieces")


def _places(pieces: DataFrame) -> DataFrame:
    """Per branch, its ``tree``, its ``start`` there and the position ``first`` at which it begins."""
    own = pieces.where("conversation = branch").select("conversation", F.col("since").alias("first"), (F.col("until") - F.col("since")).alias("added"))
    above = pieces.join(own, "conversation")  # the branches on the way to each branch, and itself
    sizes = above.groupBy("branch").agg(F.sum("added").alias("whole")).withColumnRenamed("branch", "conversation")
    trees = above.where("since = 0").select("conversation", F.col("branch").alias("tree"))
    # What is written between the start of a branch and that of one that leaves it: the branch
    # itself, and all that leaves it later or at the same turn but with a smaller number.
    first = F.lit(-(2**62)).alias("order")
    leaving = above.where("until = first").select("conversation", F.col("branch").alias("parent"), (-F.col("first")).alias("order"))
    entries = leaving.join(sizes, "conversation").unionByName(
        own.select("conversation", F.col("conversation").alias("parent"), first, F.col("added").alias("whole"))
    )
    entries = entries.withColumn("block", F.struct("order", F.shiftright("conversation", 12).alias("part")))
    entries = running(entries, "parent", "block", ["conversation"], upto=("sum", F.col("whole")))
    shifts = entries.where("conversation <> parent").select(F.col("conversation").alias("branch"), (F.col("upto") - F.col("whole")).alias("shift"))
    starts = above.join(shifts, "branch").groupBy("conversation").agg(F.sum("shift").alias("start"))
    return own.join(trees, "conversation").join(starts, "conversation", "left").select(
        F.col("conversation").alias("branch"), "tree", F.coalesce("start", F.lit(0)).alias("start"), "first"
    )


def format_conversations(conversations: DataFrame, vocabulary: str | None = None) -> Forest:
    """Tokens of all conversations (``conv_id``, ``turn``, ``role``, ``text``), shared beginnings written once."""
    digests = {"a": F.xxhash64("tokens"), "b": F.xxhash64(F.lit(1), "tokens"), "row": F.monotonically_increasing_id()}
    tokens = _stored(tokenized(conversations, vocabulary or vocabulary_path()).withColumns(digests), "turn-tokens")
    steps = tokens.select("row", "conversation", "turn", turn_block("turn").alias("block"), "a", "b", "size")
    steps = running(steps, "conversation", "block", [F.asc_nulls_first("turn"), "a", "b", "row"], depth=("sum", F.lit(1)))
    steps = running(
        steps, "conversation", "block", ["depth"], one=("xor", F.xxhash64("depth", "a", "b")),
        two=("xor", F.xxhash64("b", "a", "depth")), upto=("sum", F.col("size")),
    )
    steps = steps.select("row", "conversation", "one", "two", (F.col("upto") - F.col("size")).alias("position"), "size")
    steps, pieces = _branches(_stored(steps, "turn-positions"))
    places = _stored(_places(pieces), "branch-places")

    begin = F.col("start") + F.col("since") - F.col("first")
    span = F.struct(begin.alias("start"), (begin + F.col("until") - F.col("since")).alias("end"))
    spans = pieces.join(places, "branch").groupBy("conversation").agg(
        F.any_value("tree").alias("tree"), F.array_sort(F.collect_list(F.struct("since", span.alias("span"))))["span"].alias("spans")
    )
    spans = _stored(spans, "conversation-spans")

    here = (F.col("start") + F.col("position") - F.col("first")).alias("start")
    new = steps.where("conversation = branch").join(places, "branch").select("row", "conversation", here, "position")
    earlier = F.filter("spans", lambda s: s["start"] < F.col("start"))
    attends = F.transform(earlier, lambda s: F.struct(s["start"], F.least(s["end"], F.col("start")).alias("end")))
    turns = new.join(spans, "conversation").select("row", "tree", "start", "position", attends.alias("attends"))
    turns = turns.join(tokens.select("row", "tokens", "size", "loss_from", "loss_to"), "row").drop("row")
    return Forest(_stored(turns, "trees"), spans)


def read_conversations(forest: Forest, vocabulary: str | None = None, block: int = 4096) -> DataFrame:
    """The turns of every conversation, read from its tree.

    ``conversation``, ``position``, ``role``, ``text``, ``learned`` (the text under the loss, null
    where there is none) and ``n_chars`` (code points in the template). Spans and turns meet in
    blocks of the tree's tokens.
    """
    path = vocabulary or vocabulary_path()
    spans = forest.conversations.select("conversation", "tree", F.inline("spans"))
    parts = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))
    spans = spans.select("conversation", "tree", F.col("start").alias("since"), F.col("end").alias("until"), F.explode(parts).alias("part"))
    turns = forest.turns.drop("attends").withColumn("part", F.floor(F.col("start") / block))
    rows = spans.join(turns, ["tree", "part"]).where("start >= since and start < until")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(path)
        for batch in batches:
            found = []
            for tokens, since, until in zip(*[batch.column(name).to_pylist() for name in ("tokens", "loss_from", "loss_to")]):
                ids = np.frombuffer(tokens, "<u4").tolist()
                formatted = encoding.decode(ids)
                (role, text), = read_turns(formatted)
                learned = plain(encoding.decode(ids[since:until])) if role == "assistant" else None
                found.append((role, text, learned, len(formatted)))
            role, text, learned, size = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("conversation"), batch.column("position"), *[pa.array(part, pa.string()) for part in (role, text, learned)],
                pa.array(size, pa.int64()),
            ], ["conversation", "position", "role", "text", "learned", "n_chars"])

    return rows.select("conversation", "position", "tokens", "loss_from", "loss_to").mapInArrow(
        decode, "conversation long, position long, role string, text string, learned string, n_chars long"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text that is learned, from the rows of :func:`read_conversations`.

    A digest needs its text in order, so the turns of a conversation pass through one task, one batch at a time.
    """
    kind = "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [part.split()[0] for part in kind.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def ended():
            conversation, n_turns, said, n_learned, learned, size = current
            return conversation, n_turns, said.hexdigest(), n_learned, learned.hexdigest(), size

        for batch in batches:
            found = []
            for row in batch.select(["conversation", "role", "text", "learned", "n_chars"]).to_pylist():
                if not current or current[0] != row["conversation"]:
                    if current:
                        found.append(ended())
                    current = [row["conversation"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{row['role']}\n{row['text']}\n".encode())
                current[3] += len(row["learned"] or "")
                current[4].update((row["learned"] or "").encode())
                current[5] += row["n_chars"]
            yield from _as_batch(found)
        yield from _as_batch([ended()] if current else [])

    def _as_batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))

    return turns.repartition("conversation").sortWithinPartitions("conversation", "position").mapInArrow(digest, kind)
