"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

A document is the set of its distinct runs of consecutive words. Two permutations make all
signature coordinates: the first scatters the shingles over the 32-bit integers, the second
is shifted circularly by one place for every further coordinate. Bands of coordinates
propose candidates. Documents with equal sets are taken together before, so copies never
meet in pairs.

In each band the other members are compared with two pivots. What is then still apart in a
band of more members is compared by what each set changes against the band's common set,
the shingles that over half of its members hold. The symmetric difference of two sets is that
of their changes, so sets with few changes are linked to the one with the fewest, and all
others can be linked only if they share changes. Groups of near copies are therefore never
compared in pairs, and no link is lost.

Null and empty texts have no shingles, are linked with nothing and stay. Documents that
share an id count as one in the groups. An empty table gives no rows. Other columns are kept by
``keep_one_of_each`` and ignored otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.words import LOWER_CASE, expand, find_words, mix, slices, window_hashes
from demandlake.session import cut_lineage

#: Bands and coordinates per band. At a similarity of 0.85 a pair shares no band once in two million cases.
BANDS, ROWS = 25, 5
_BLOCK = 1 << 15


def _sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, sorted, one text after the other; and where each begins."""
    words = find_words(texts, fold=LOWER_CASE)
    counts = np.diff(words.first)
    sets = []
    for length in range(1, shingle + 1):
        chosen = counts >= shingle if length == shingle else counts == length
        if chosen.any():
            room = np.where(chosen, counts - length + 1, 0)
            sets.append((np.repeat(np.arange(len(texts)), room), window_hashes(words.hash, length)[expand(words.first[:-1], room)]))
    if not sets:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    owner, hashes = (np.concatenate(column) for column in zip(*sets, strict=True))
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    distinct = [np.unique(hashes[begin:end]) for begin, end in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate(distinct), np.concatenate(([0], np.cumsum([len(s) for s in distinct])))


def signatures(hashes: np.ndarray, begin: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of the non-empty sets that begin at the given places: one row per set."""
    scattered = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(begin)), np.uint32)
    edges = np.append(begin, len(hashes))
    at = 0
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + _BLOCK, side="right")) - 1)
        block = scattered[edges[at] : edges[to]]
        heads = edges[at:to] - edges[at]
        value, high = np.empty_like(block), np.empty_like(block)
        for shift in range(coordinates):
            np.add(block, np.uint32(shift), out=value)
            for step, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
                np.right_shift(value, np.uint32(step), out=high)
                np.bitwise_xor(value, high, out=value)
                np.multiply(value, np.uint32(factor), out=value)
            out[shift, at:to] = np.minimum.reduceat(value, heads)
        at = to
    return out.T


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(rows.view(np.int64).reshape(-1)))


def _features(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, bounds = _sets(batch.column("text"), shingle)
        sizes = np.diff(bounds)
        filled = np.flatnonzero(sizes)
        digest = np.zeros((2, batch.num_rows), np.uint64)
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        if len(filled):
            begin = bounds[:-1][filled]
            digest[0, filled] = np.add.reduceat(mix(hashes), begin)
            digest[1, filled] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), begin)
            signature = signatures(hashes, begin, BANDS * ROWS).astype(np.uint64).reshape(-1, BANDS, ROWS)
            key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(filled), 1), np.uint64)
            for row in range(ROWS):
                key = mix(key * np.uint64(31) + signature[:, :, row])
            bands[filled] = key
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digest[0].view(np.int64)),
                pa.array(digest[1].view(np.int64)), _lists(bands),
            ],
            ["id", "n_shingles", "sum", "xor", "bands"],
        )


def _shingles(texts: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``id`` and ``shingles``, the full set of hashes, of the documents whose ids are wanted."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = _sets(batch.column("text"), shingle)
            packed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed], ["id", "shingles"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(wanted.distinct(), "id", "left_semi").mapInArrow(sets, f"id {kind}, shingles array<long>")


def _similar(full: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for first, second in zip(batch.column("first"), batch.column("second"), strict=True):
                one, other = first.values.to_numpy(), second.values.to_numpy()
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("first")), "a").join(
        full.select(F.col("id").alias("b"), F.col("shingles").alias("second")), "b"
    )
    return both.select("a", "b", "first", "second").mapInArrow(confirm, f"a {kind}, b {kind}")


def _changes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` (``band``, ``id``, ``n``, ``component``) with their ``changes`` against the band's common set.

    Two sets are linked if and only if they share at least (slack + slack) / (2 * (100 + percent)) changes.
    ``centre`` is the member of the least slack, and those that are ``near`` are linked to it for certain.
    """
    held = members.join(sets, "id")
    size = members.groupBy("band").agg(F.count("*").alias("size"))
    counts = held.select("band", F.explode("shingles").alias("shingle")).groupBy("band", "shingle").count()
    common = counts.join(size, "band").where("2 * count > size").groupBy("band").agg(F.collect_list("shingle").alias("common"))
    changed = held.join(common, "band", "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    changed = changed.withColumn(
        "changes", F.concat(F.array_except("shingles", "common"), F.array_except("common", "shingles"))
    ).withColumn("slack", (100 + percent) * F.size("changes") - (100 - percent) * F.col("n"))
    changed = cut_lineage(changed.drop("shingles", "common"))
    centre = changed.groupBy("band").agg(F.min(F.struct("slack", "id")).alias("centre"))
    return changed.join(centre, "band").withColumn("near", F.col("slack") + F.col("centre.slack") <= 0)


def _sharing_changes(changed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that may share as many changes as a link needs.

    Changes are ranked from rare to frequent. The first one that two sets share leaves at most as many
    in common as either set has from there on (``left``), which rules out most pairs inside the join.
    """
    weight = 2 * (100 + percent)
    single = changed.select("band", "id", "n", "component", "slack", "near", "centre", F.explode("changes").alias("change"))
    shared = single.groupBy("band", "change").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = single.join(shared, ["band", "change"]).withColumn(
        "left", F.row_number().over(Window.partitionBy("band", "id").orderBy(F.desc("holders"), F.desc("change")))
    )
    least = F.when(F.col("near"), -F.col("centre.slack")).otherwise(F.col("centre.slack"))
    ranked = cut_lineage(ranked.where(weight * F.col("left") >= F.col("slack") + least).drop("centre", "holders"))
    x, y = ranked.alias("x"), ranked.alias("y")
    return x.join(
        y,
        (F.col("x.band") == F.col("y.band")) & (F.col("x.change") == F.col("y.change")) & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component")) & ~(F.col("x.near") & F.col("y.near"))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & (weight * F.least("x.left", "y.left") >= F.col("x.slack") + F.col("y.slack")),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable over the links ``a``, ``b``."""
    both = cut_lineage(links.union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, labels["id"] == heard["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "heard").alias("near")
        )
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        moved = cut_lineage(nearer.join(jump, "near").select("id", "old", F.least("near", "far").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("old <> component").isEmpty():
            return labels


def near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component``: the smallest id reachable over links between documents
    whose shingle sets have at least ``percent`` hundredths of their union in common."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    kind = texts.schema["id"].dataType.simpleString()
    features = cut_lineage(texts.mapInArrow(
        lambda batches: _features(batches, shingle), f"id {kind}, n_shingles long, sum long, xor long, bands array<long>"
    ))
    same = ["n_shingles", "sum", "xor"]
    groups = features.where("n_shingles > 0").groupBy(same).agg(
        F.min("id").alias("leader"), F.first("bands").alias("bands")
    )
    member = F.struct(F.col("leader").alias("id"), F.col("n_shingles").alias("n"))
    banded = groups.select(member.alias("member"), F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low.id < high.id")

    def alike(one: str, other: str):
        smaller, larger = F.least(f"{one}.n", f"{other}.n"), F.greatest(f"{one}.n", f"{other}.n")
        return (100 * smaller >= percent * larger) & (F.col(f"{one}.id") < F.col(f"{other}.id"))

    shared = cut_lineage(banded.join(pivots, "band"))
    stars = shared.where(alike("low", "member")).select(F.col("low.id").alias("a"), F.col("member.id").alias("b")).union(
        shared.where(alike("member", "high")).select(F.col("member.id").alias("a"), F.col("high.id").alias("b"))
    )
    tested = cut_lineage(stars.distinct())
    # Texts are exchanged once, for all that any later step compares.
    sets = cut_lineage(_shingles(texts, shared.select("member.id"), shingle))
    links = cut_lineage(_similar(sets, tested, percent))
    labels = components(links)

    part = shared.select("band", "member.*").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # The pivots have met all members, so up to three have all met each other.
    mixed = part.groupBy("band").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("members"),
    ).where("size > 3 and low < high")
    # Groups often meet in many bands; one of those with the same members does.
    mixed = mixed.groupBy("size", "members").agg(F.min("band").alias("band"))
    apart = cut_lineage(part.join(mixed, "band", "left_semi"))
    changed = _changes(apart, sets, percent)
    certain = changed.where("near and id <> centre.id").select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct()
    rest = cut_lineage(_sharing_changes(changed, percent).join(tested, ["a", "b"], "left_anti"))
    links = links.union(certain).union(cut_lineage(_similar(sets, rest, percent)))
    labels = components(links)

    leaders = groups.select(*same, "leader").join(labels, F.col("leader") == F.col("id"), "left").select(
        *same, F.coalesce("component", "leader").alias("component")
    )
    return features.join(leaders, same, "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def keep_one_of_each(
    documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row, with all columns, of each group of near duplicates: one with the smallest id, or without an id if none has one.

    Rows are told apart by id and text, so repeated rows and those without an id belong to groups too.
    """
    keyed = documents.withColumn("_key", F.xxhash64(id_column, text))
    worded = keyed.where(F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    copied = cut_lineage(worded.groupBy("_key").count().where("count > 1").select("_key"))
    if not copied.isEmpty():
        once = keyed.join(copied, "_key", "left_semi").dropDuplicates([id_column, text])
        keyed = keyed.join(copied, "_key", "left_anti").unionByName(once)
    found = near_duplicates(keyed, id_column="_key", text=text, shingle=shingle, percent=percent)
    members = cut_lineage(found.where("n_shingles > 0").select(F.col("id").alias("_key"), "component"))
    first = F.min(F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), "_key")).alias("first")
    kept = keyed.select("_key", id_column).join(members, "_key").groupBy("component").agg(first).select("first._key")
    return keyed.join(members.join(kept, "_key", "left_anti"), "_key", "left_anti").select(documents.columns)
