"""Clustering one numeric column: k-means and Ward agglomeration.

Both methods start from Spark's summary of the column, one row per distinct
value with its count: clustering one column only needs how often each value
occurs, and the summary is bounded by the column's distinct values (a
temperature at 0.1 degree resolution has a few thousand at most), whatever
the number of rows.

* k-means runs in MLlib on the weighted summary, which is the same objective
  as on the rows; clusters are renumbered by ascending centre.
* Ward (1963) agglomeration merges, at every step, the two clusters whose
  union least increases the within-cluster sum of squares,
  ``n1 n2 / (n1 + n2) (mean1 - mean2)^2``. In one dimension clusters are
  value intervals and the cheapest merge is always between neighbours, so
  the merge runs over a heap of adjacent pairs; equal values cost nothing to
  merge and always end together. Ties go to the pair with the lower values.
  The summary is merged in one task of a grouped ``applyInPandas`` per
  series, and the tree is cut at every requested k in the same pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, weight): distinct non-null values of ``col`` and their row counts."""
    return df.where(F.col(col).isNotNull() & ~F.isnan(col)).groupBy(F.col(col).cast("double").alias("value")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def ward_cuts(values: np.ndarray, weights: np.ndarray, ks: Sequence[int]) -> dict[int, np.ndarray]:
    """Cluster number (1-based, ascending values) of each sorted distinct value, for each k in ``ks``."""
    order = np.argsort(values, kind="stable")
    values, weights = values[order], weights[order]
    d = len(values)
    n = weights.astype(float).copy()
    s = values * weights
    lo = values.copy()
    left = np.arange(-1, d - 1)
    right = np.arange(1, d + 1)
    right[-1] = -1
    alive = np.ones(d, dtype=bool)
    version = np.zeros(d, dtype=np.int64)
    heap: list = []

    def push(i: int, j: int) -> None:
        cost = n[i] * n[j] / (n[i] + n[j]) * (s[i] / n[i] - s[j] / n[j]) ** 2
        heapq.heappush(heap, (cost, lo[i], i, j, version[i], version[j]))

    for i in range(d - 1):
        push(i, i + 1)

    def labels() -> np.ndarray:
        out = np.zeros(d, dtype=np.int64)
        starts = np.flatnonzero(alive)
        out[starts] = 1
        return np.cumsum(out)

    wanted = sorted({k for k in ks if k >= 1}, reverse=True)
    cuts: dict[int, np.ndarray] = {}
    count = d
    for k in wanted:
        if count <= k:
            cuts[k] = labels()
    while heap and wanted and count > wanted[-1]:
        _, _, i, j, vi, vj = heapq.heappop(heap)
        if not (alive[i] and alive[j]) or version[i] != vi or version[j] != vj:
            continue
        n[i] += n[j]
        s[i] += s[j]
        alive[j] = False
        version[i] += 1
        nxt = right[j]
        right[i] = nxt
        if nxt >= 0:
            left[nxt] = i
            push(i, nxt)
        if left[i] >= 0:
            push(left[i], i)
        count -= 1
        if count in wanted and count not in cuts:
            cuts[count] = labels()
    inverse = np.empty(d, dtype=np.int64)
    inverse[order] = np.arange(d)
    return {k: lab[inverse] for k, lab in cuts.items()}


def ward_assignments(summary: DataFrame, ks: Sequence[int], keys: Sequence[str] = ()) -> DataFrame:
    """(keys, k, value, cluster) for every distinct value of the summary and every k."""
    keys = list(keys)
    group_keys = keys or ["_series"]
    frame = summary if keys else summary.withColumn("_series", F.lit(0))
    key_fields = [f for f in frame.schema.fields if f.name in group_keys]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields),
                        "k int", "value double", "cluster int"])
    ks = list(ks)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf["value"].to_numpy(dtype=float)
        cuts = ward_cuts(vals, pdf["weight"].to_numpy(dtype=float), ks)
        parts = []
        for k in ks:
            lab = cuts.get(k, np.arange(1, len(vals) + 1)[np.argsort(np.argsort(vals, kind="stable"))])
            part = pd.DataFrame({"k": k, "value": vals, "cluster": lab.astype("int32")})
            for g in group_keys:
                part[g] = pdf[g].iloc[0]
            parts.append(part)
        return pd.concat(parts, ignore_index=True)[[f.name for f in key_fields] + ["k", "value", "cluster"]]

    out = frame.groupBy(*group_keys).applyInPandas(merge, schema)
    return out if keys else out.drop("_series")


def kmeans_assignments(summary: DataFrame, k: int, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """(value, cluster) of every distinct value by weighted k-means; clusters numbered by ascending centre."""
    if summary.isEmpty():
        return summary.select("value", "weight", F.lit(None).cast("int").alias("cluster")).limit(0)
    vec = VectorAssembler(inputCols=["value"], outputCol="features").transform(summary)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-12, weightCol="weight", featuresCol="features",
                   predictionCol="_c").fit(vec)
    pred = model.transform(vec).select("value", "weight", "_c")
    centres = pred.groupBy("_c").agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("_m"))
    ranked = centres.select("_c", F.row_number().over(Window.orderBy("_m", "_c")).cast("int").alias("cluster"))
    return pred.join(ranked, "_c").select("value", "weight", "cluster")


def cluster_profile(assigned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per cluster: n, min, max and mean of the values, from weighted value rows."""
    return assigned.groupBy(*keys, "cluster").agg(
        F.sum("weight").cast("long").alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("mean_value"),
    )


def size_stddev(profile: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Population standard deviation of the k cluster sizes; a missing (empty) cluster counts 0."""
    keys = list(keys)
    agg = profile.groupBy(*keys).agg(F.sum("n").alias("_s"), F.sum(F.col("n") * F.col("n")).alias("_q"))
    mean = F.col("_s") / F.lit(float(k))
    var = F.col("_q") / F.lit(float(k)) - mean * mean
    return agg.select(*keys, F.sqrt(F.greatest(var, F.lit(0.0))).alias("size_stddev"))
