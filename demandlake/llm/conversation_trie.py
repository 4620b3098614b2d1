"""The tree of all beginnings that conversations share.

Equal conversations collapse into one sequence with a weight and the list of those that end
there. Sequences that are the beginning of a longer one are told apart from the leaves by an
anti-join, and the weights are then summed per beginning. Only digests, lengths and ids are
exchanged, never texts.

A node is a sequence of turns with which at least one conversation starts; the root is the
empty one. Its turn is found in the conversation with the node's ``conv_id``, at position ``depth``.

Turns are taken in the order of their numbers, missing ones first, equal ones in the order of
a digest of their content. A null role or text counts as empty. Turns without a conversation
are left out. Repeated rows are repeated turns. No conversations give no nodes. Further
columns are ignored. Beginnings are told apart by 128 bits of digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.running import running, turn_block
from demandlake.session import run_scoped_path

KEY = ["one", "two"]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_scoped_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def beginnings(turns: DataFrame) -> DataFrame:
    """Per turn of every conversation, the digests of all turns up to it and up to the one before.

    Columns ``conversation``, ``depth``, the digests ``one`` and ``two``, those of the turn before
    as ``up_one`` and ``up_two``, and the code points ``before`` and ``upto`` (with this turn).
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conversation"), "turn", turn_block("turn").alias("block"),
        F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.length(said[1]).alias("length"),
    )
    rows = running(rows, "conversation", "block", [F.asc_nulls_first("turn"), "a", "b"], depth=("sum", F.lit(1)))
    rows = rows.withColumns({"term_one": F.xxhash64("depth", "a", "b"), "term_two": F.xxhash64("b", "a", "depth")}).drop("turn", "a", "b")
    rows = running(
        rows, "conversation", "block", ["depth"],
        one=("xor", F.col("term_one")), two=("xor", F.col("term_two")), upto=("sum", F.col("length")),
    )
    return rows.select(
        "conversation", "depth", *KEY, F.col("one").bitwiseXOR(F.col("term_one")).alias("up_one"),
        F.col("two").bitwiseXOR(F.col("term_two")).alias("up_two"), (F.col("upto") - F.col("length")).alias("before"), "upto",
    )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's lists, read one after the other in their order."""
    current, digest = None, None
    for batch in batches:
        found = []
        for one, two, ids in zip(*[batch.column(name).to_pylist() for name in (*KEY, "ids")]):
            if (one, two) == current:
                digest.update(b",")
            else:
                if current:
                    found.append((*current, digest.hexdigest()))
                current, digest = (one, two), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(found)
    yield _digests([(*current, digest.hexdigest())] if current else [])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], [*KEY, "ends_sha256"])


def end_lists(ends: DataFrame, ids_per_list: int = 1 << 16) -> DataFrame:
    """The conversations that end at each key, ascending and joined by commas, in lists of a range of ids each."""
    part = F.floor(F.col("conversation") / ids_per_list).alias("part")
    ids = F.transform(F.array_sort(F.collect_list("conversation")), lambda i: i.cast("string"))
    return ends.groupBy(*KEY, part).agg(F.concat_ws(",", ids).alias("ids"))


def _first(column: str) -> Column:
    return F.any_value(column).alias(column)


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``, if given, the
    ``conv_id`` of all conversations, so that those without turns count at the root.

    ``conv_id`` (the smallest that starts with the node), ``depth``, ``parent_conv_id`` (null at
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or here),
    ``saved`` (code points that need not be read again below and here if each node is read once)
    and ``ends_sha256``, the digest of the ids that end here.
    """
    steps = _stored(beginnings(turns), "beginnings")
    whole = steps.select("conversation", F.struct("depth", *KEY, "upto").alias("last"))
    if conversations is not None:
        zeros = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("depth", *KEY, "upto")])
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conversation"), zeros.alias("last"))
        whole = whole.unionByName(ids)
    ends = _stored(whole.groupBy("conversation").agg(F.max("last").alias("last")).select("conversation", "last.*"), "ends")

    # Equal conversations are one sequence, which stands under its smallest conversation.
    sequences = ends.groupBy(*KEY).agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("weight"), F.any_value("depth").alias("size"), F.any_value("upto").alias("total"),
    )
    root = sequences.select(
        "conversation", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(name) for name in KEY],
        *[F.lit(None).cast("long").alias(f"up_{name}") for name in KEY],
        *[F.lit(0).cast("long").alias(name) for name in ("before", "upto")], "weight", "size", "total",
    )
    walks = _stored(steps.join(sequences.drop(*KEY), "conversation").unionByName(root), "sequences")
    inner = walks.where("depth < size").select(*KEY).distinct()
    leaves = walks.where("depth = size").join(inner, KEY, "left_anti").select("conversation")

    nodes = walks.groupBy(*KEY).agg(
        F.min("conversation").alias("conv_id"), _first("depth"), _first("up_one"), _first("up_two"),
        F.sum("weight").alias("n_convs"), F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("spoken"),
    )
    # What is said below a node, each turn once: every node belongs to the smallest leaf sequence
    # through it, so that each such sequence owns its turns from some point on.
    to_leaves = walks.join(leaves, "conversation", "left_semi")
    owned = to_leaves.groupBy(*KEY).agg(F.min(F.struct("conversation", "before")).alias("owner")).groupBy("owner.conversation").agg(
        F.min("owner.before").alias("since")
    )
    once = to_leaves.join(owned, "conversation").groupBy(*KEY).agg(
        F.count("*").alias("n_leaves"), F.sum(F.col("total") - F.greatest("before", "since")).alias("distinct"),
    )
    nodes = nodes.join(once, KEY)
    digests = end_lists(ends).repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
    digests = digests.mapInArrow(_digest_lists, "one long, two long, ends_sha256 string")
    nodes = _stored(nodes.join(digests, KEY, "left"), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("up_one").alias("one"), F.col("up_two").alias("two")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(children, KEY, "left").join(parents, ["up_one", "up_two"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves",
        (F.col("spoken") - F.col("distinct")).alias("saved"), F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
