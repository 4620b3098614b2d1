"""Random forests grown level by level from histograms.

Every column is binned once: a text column by its categories, a number by up to 32 quantiles.
To grow all trees by one level, each task adds up, per node and bin, the weight and the label
of its share of the rows; the sums of a tree are then merged and its splits are chosen in a
task of their own. Of two children only the lighter is added up; the other is what remains of
their parent. Only splits reach the driver. Each tree sees all rows, weighted by a bootstrap.

A text column can be split into one category and the rest, a number into low and high. With
labels 0 and 1 the splits are those of the Gini index, and a prediction is the share of label 1.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.session import cut_lineage

BINS = 32
# A task takes up to this many rows, which are stored in chunks. Every task hands on sums of the same size, so few large ones are best.
ROWS_PER_TASK, CHUNK = 4_000_000, 100_000
# How often a row is drawn by a bootstrap of all rows: chances of 0, 1, 2, ... times, in 65536ths.
_DRAWS = np.repeat(np.arange(9), [24109, 24109, 12055, 4018, 1005, 201, 33, 5, 1]).astype(np.uint8)
# What is known of a node once its split is chosen.
_SPLIT = ("feature", "low", "high", "value", "left", "right", "lighter")


@dataclass
class Forest:
    """``categories`` and ``cuts`` per column; per tree and node (the children of i are 2i+1 and 2i+2) the split and the mean.

    Rows whose bin of column ``feature`` lies from ``low`` to ``high`` go right.
    """

    categories: dict[str, list[str]]
    cuts: dict[str, list[float]]
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    @property
    def columns(self) -> list[str]:
        return [*self.categories, *self.cuts]

    def bins(self, rows: pd.DataFrame) -> np.ndarray:
        """One line per column; a category that was not seen, or none, has the bin after the last."""
        out = np.empty((len(self.columns), len(rows)), dtype=np.int64)
        for i, (name, known) in enumerate(self.categories.items()):
            found = pd.Index(known, dtype=object).get_indexer(rows[name].astype(object))
            out[i] = np.where(found < 0, len(known), found)
        for i, (name, cuts) in enumerate(self.cuts.items(), len(self.categories)):
            out[i] = np.searchsorted(cuts, rows[name].to_numpy(dtype=float), side="left")
        return out

    def lighter_rows(self, tree: int, level: int, lighter: np.ndarray, bins: np.ndarray, drawn: np.ndarray,
                     bits: dict[tuple, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``drawn`` rows in the lighter child of every split just above ``level``, and the place of that split in its level.

        Sets of rows are held as one bit per row. ``bits`` keeps the rows that a split sends right, since trees share many splits.
        """
        place = np.zeros(len(drawn), dtype=np.uint16)
        if not level:
            picked = np.flatnonzero(drawn)
            return picked, place.take(picked)
        splits = list(zip(self.feature[tree].tolist(), self.low[tree].tolist(), self.high[tree].tolist()))
        reached, found = {0: np.packbits(drawn)}, np.zeros(-(-len(drawn) // 8), dtype=np.uint8)
        for above in range(level):
            below, right = {}, np.zeros_like(found)
            for node, rows in reached.items():
                column, low, high = split = splits[node]
                if column < 0:
                    continue
                if split not in bits:
                    bits[split] = np.packbits((bins[column] >= low) & (bins[column] <= high))
                went = rows & bits[split]
                if above == level - 1:
                    found |= went if lighter[node] else rows ^ went
                else:
                    right |= went
                    below[2 * node + 1], below[2 * node + 2] = rows ^ went, went
            if below:
                place = 2 * place + np.unpackbits(right, count=len(drawn))
            reached = below
        picked = np.flatnonzero(np.unpackbits(found, count=len(drawn)))
        return picked, place.take(picked)

    def nodes(self, tree: int, bins: np.ndarray, rows: np.ndarray, levels: int) -> np.ndarray:
        """The node that each of ``rows`` reaches after ``levels`` splits; rows of a leaf stay there."""
        node = np.zeros(len(rows), dtype=np.int64)
        flat, width = bins.ravel(), bins.shape[1]
        # A leaf is its own child.
        start, low, high = self.feature[tree] * width, self.low[tree], self.high[tree]
        own = np.arange(len(low))
        left = np.where(self.feature[tree] < 0, own, 2 * own + 1)
        start = np.maximum(start, 0)
        for _ in range(levels):
            found = flat.take(start.take(node) + rows)
            right = (found >= low.take(node)) & (found <= high.take(node))
            node = left.take(node) + right
        return node


def _best_splits(tree: int, level: int, weight: list[np.ndarray], total: list[np.ndarray], n_text: int, share: int | None, seed: int) -> dict:
    """Per node the best split over all columns, given the sums of weights and labels per node and bin of each column."""
    n, s = weight[0].sum(axis=1), total[0].sum(axis=1)
    features = [(c, k) for c in range(n_text) for k in range(weight[c].shape[1] - 1)] + [(c, None) for c in range(n_text, len(weight))]
    allowed = np.ones((len(n), len(features)), dtype=bool)
    if share is not None and share < len(features):
        allowed = np.random.default_rng([seed, tree, level]).random(allowed.shape).argsort(axis=1) < share
    base = s * s / np.maximum(n, 1)
    best = {"gain": 1e-10 * base + 1e-12, "feature": np.full(len(n), -1), "low": np.ones(len(n), dtype=int), "high": np.zeros(len(n), dtype=int),
            "left": np.zeros(len(n)), "right": np.zeros(len(n)), "lighter": np.zeros(len(n), dtype=bool)}
    for i, (c, k) in enumerate(features):
        if k is None:
            right_n = n[:, None] - np.cumsum(weight[c], axis=1)[:, :-1]
            right_s = s[:, None] - np.cumsum(total[c], axis=1)[:, :-1]
        else:
            right_n, right_s = weight[c][:, k:k + 1], total[c][:, k:k + 1]
        if not right_n.shape[1]:
            continue
        left_n, left_s = n[:, None] - right_n, s[:, None] - right_s
        gain = left_s**2 / np.maximum(left_n, 1) + right_s**2 / np.maximum(right_n, 1) - base[:, None]
        gain[(left_n < 0.5) | (right_n < 0.5) | ~allowed[:, i:i + 1]] = -np.inf
        at = gain.argmax(axis=1)
        rows = np.arange(len(n))
        better = gain[rows, at] > best["gain"]
        new = {"gain": gain[rows, at], "feature": c, "low": at + 1 if k is None else k, "high": 1 << 30 if k is None else k,
               "left": left_s[rows, at] / np.maximum(left_n[rows, at], 1), "right": right_s[rows, at] / np.maximum(right_n[rows, at], 1),
               "lighter": right_n[rows, at] < left_n[rows, at]}
        best = {name: np.where(better, new[name], old) for name, old in best.items()}
    return best | {"value": s / np.maximum(n, 1)}


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


def fit_forest(rows: DataFrame, label: str, text: Sequence[str], numbers: Sequence[str], trees: int = 100, depth: int = 10,
               share: int | None = None, seed: int = 42, key: str = "id") -> Forest:
    """Grow ``trees`` trees of up to ``depth`` splits; each node tries ``share`` indicators and numbers at random (None: all).

    Rows are spread by ``key`` and ordered by it, so that every pass draws the same bootstrap.
    """
    spark = rows.sparkSession
    seen = rows.agg(F.count("*"), *[F.sort_array(F.collect_set(c)) for c in text]).first()
    if not seen[0]:
        raise ValueError("a forest needs rows")
    spread = [i / BINS for i in range(1, BINS)]
    cuts = rows.approxQuantile(list(numbers), spread, 0.001)
    size = 2 ** (depth + 1) - 1
    forest = Forest(dict(zip(text, map(list, seen[1:]))), {c: sorted(set(q)) for c, q in zip(numbers, cuts)}, np.full((trees, size), -1),
                    np.ones((trees, size), dtype=int), np.zeros((trees, size), dtype=int), np.zeros((trees, size)))
    columns = forest.columns
    widths = [*(len(known) + 1 for known in forest.categories.values()), *(len(c) + 1 for c in forest.cuts.values())]

    small = np.min_scalar_type(max(widths))

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, chunk in enumerate(_chunks(batches)):
            yield pd.DataFrame({"number": [number], "bins": [forest.bins(chunk).astype(small).tobytes()], "y": [chunk["_y"].to_numpy(dtype=float).tobytes()]})

    cores = spark.sparkContext.defaultParallelism
    tasks = min(cores, -(-seen[0] // 10_000)) * -(-seen[0] // (cores * ROWS_PER_TASK))
    ordered = rows.select(key, *columns, F.col(label).cast("double").alias("_y")).repartition(tasks, key).sortWithinPartitions(key, *columns, "_y")
    data = cut_lineage(ordered.mapInPandas(binned, "number int, bins binary, y binary"))

    lighter = np.zeros((trees, size), dtype=bool)  # per split whether fewer rows go right
    before = None
    for level in range(depth):
        first = 2**level - 1
        # Nodes of the level above that were split; at the root, the tree itself.
        split = [first // 2 + np.flatnonzero(f[first // 2:first] >= 0) if level else np.array([0]) for f in forest.feature]
        if not any(map(len, split)):
            break

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part = TaskContext.get().partitionId()
            sums = [[np.zeros((2, len(nodes) * width)) for width in widths] for nodes in split]
            chunks = (chunk for batch in batches for chunk in zip(batch["number"], batch["bins"], batch["y"]))
            for number, bins, y in chunks:
                y = np.frombuffer(y)
                bins = np.frombuffer(bins, dtype=small).reshape(len(columns), -1)
                bits = {}
                for tree, nodes in enumerate(split):
                    if not len(nodes):
                        continue
                    rng = np.random.default_rng([seed, tree, part, number])
                    drawn = _DRAWS.take(rng.integers(0, len(_DRAWS), len(y), dtype=np.uint16))
                    picked, place = forest.lighter_rows(tree, level, lighter[tree], bins, drawn > 0, bits)
                    slot = np.zeros(2 ** max(level - 1, 0), dtype=np.int64)
                    slot[nodes - first // 2] = np.arange(len(nodes))
                    slot, weight = slot.take(place), drawn.take(picked).astype(float)
                    labels = weight * y.take(picked)
                    for column, width, into in zip(bins, widths, sums[tree]):
                        at = slot * width
                        at += column.take(picked)
                        into[0] += np.bincount(at, weight, into.shape[1])
                        into[1] += np.bincount(at, labels, into.shape[1])
            for tree, nodes in enumerate(split):
                if len(nodes):
                    yield pd.DataFrame({"tree": [tree], "part": [part], "sums": [np.concatenate(sums[tree], axis=1).tobytes()]})

        def per_column(sums: np.ndarray, nodes: int) -> list[np.ndarray]:
            return [c.reshape(2, nodes, -1) for c in np.split(sums.reshape(2, -1), np.cumsum(widths)[:-1] * nodes, axis=1)]

        def choose(parts: pd.DataFrame, above: pd.DataFrame | None = None) -> pd.DataFrame:
            if parts.empty:
                return pd.DataFrame({name: [] for name in ("tree", "nodes", "splits", "sums")})
            tree = int(parts["tree"].iloc[0])
            nodes, sums = split[tree], per_column(sum(np.frombuffer(sums) for sums in parts.sort_values("part")["sums"]), len(split[tree]))
            if above is not None:
                known = np.frombuffer(above["nodes"].iloc[0], dtype=np.int64)
                both = per_column(np.frombuffer(above["sums"].iloc[0]), len(known))
                # The heavier child has what its parent has and the lighter one has not.
                right = lighter[tree, nodes][:, None]
                for i, light in enumerate(sums):
                    heavy = both[i][:, np.searchsorted(known, nodes)] - light
                    heavy[:, heavy[0] < 0.5] = 0
                    sums[i] = np.stack([np.where(right, heavy, light), np.where(right, light, heavy)], axis=2).reshape(2, 2 * len(nodes), -1)
                nodes = np.stack([2 * nodes + 1, 2 * nodes + 2], axis=1).ravel()
            best = _best_splits(tree, level, [c[0] for c in sums], [c[1] for c in sums], len(text), share, seed)
            splits = np.array([best[name] for name in _SPLIT], dtype=float)
            return pd.DataFrame({"tree": [tree], "nodes": [nodes.astype(np.int64).tobytes()], "splits": [splits.tobytes()],
                                 "sums": [np.concatenate([c.reshape(2, -1) for c in sums], axis=1).tobytes()]})

        parts = data.mapInPandas(add_up, "tree int, part int, sums binary").groupBy("tree")
        chosen = "tree int, nodes binary, splits binary, sums binary"
        # The sums stay in the shared folder for the next level.
        if before is None:
            grown = parts.applyInPandas(lambda sums: choose(sums), chosen)  # a function of two arguments would also get the tree
        else:
            grown = parts.cogroup(before.groupBy("tree")).applyInPandas(choose, chosen)
        before = cut_lineage(grown)
        for tree, nodes, splits in before.select("tree", "nodes", "splits").collect():
            nodes = np.frombuffer(nodes, dtype=np.int64)
            best = dict(zip(_SPLIT, np.frombuffer(splits).reshape(len(_SPLIT), -1)))
            for name in ("feature", "low", "high", "value"):
                getattr(forest, name)[tree, nodes] = best[name]
            lighter[tree, nodes] = best["lighter"]
            inner = best["feature"] >= 0
            forest.value[tree, 2 * nodes[inner] + 1] = best["left"][inner]
            forest.value[tree, 2 * nodes[inner] + 2] = best["right"][inner]
    return forest


def forest_prediction(forest: Forest) -> Column:
    """The mean over all trees for the columns of a row."""
    depth = int(np.log2(forest.value.shape[1] + 1)) - 1

    @F.pandas_udf("double")
    def predicted(rows: pd.DataFrame) -> pd.Series:
        bins, every = forest.bins(rows), np.arange(len(rows))
        total = np.zeros(len(rows))
        for tree, value in enumerate(forest.value):
            total += value.take(forest.nodes(tree, bins, every, depth))
        return pd.Series(total / len(forest.value))

    return predicted(F.struct(*forest.columns))


def store_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Store the forest in a new folder."""
    columns = json.dumps({"categories": forest.categories, "cuts": forest.cuts})
    trees = [(i, *(part[i].tolist() for part in (forest.feature, forest.low, forest.high, forest.value))) for i in range(len(forest.value))]
    spark.createDataFrame(trees, "tree int, feature array<int>, low array<int>, high array<int>, value array<double>").write.parquet(f"{path}/trees")
    spark.createDataFrame([(columns,)], "columns string").coalesce(1).write.parquet(f"{path}/metadata")


def load_forest(spark: SparkSession, path: str) -> Forest:
    columns = json.loads(spark.read.parquet(f"{path}/metadata").first()[0])
    trees = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
    return Forest(columns["categories"], columns["cuts"], *(np.array([t[name] for t in trees]) for name in ("feature", "low", "high", "value")))
