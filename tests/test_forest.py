"""The forest grown from histograms: what it learns, and that a stored one predicts the same."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from demandlake.operators import forest as forests
from demandlake.operators.forest import fit_forest, forest_prediction, load_forest, store_forest


def _points(spark, n=3000):
    """Made-up rows: the label depends on a text and a number together."""
    rng = np.random.default_rng(0)
    rows = [(i, "abc"[i % 3], float(x), float(u)) for i, (x, u) in enumerate(rng.uniform(0, 1, (n, 2)))]
    frame = spark.createDataFrame(rows, "id long, c string, x double, u double").repartition(5)
    return frame.withColumn("y", F.when((F.col("c") == "b") == (F.col("x") > 0.5), 3.0).otherwise(1.0))


def test_forest_learns_an_interaction_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(forests, "CHUNK", 400)  # several chunks in each task
    rows = _points(spark)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    try:
        forest = fit_forest(rows, "y", ["c"], ["x", "u"], trees=10, depth=5)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    error = rows.select(F.avg((F.col("y") - forest_prediction(forest)) ** 2)).first()[0]
    assert error < 0.1


def test_one_tree_splits_where_the_labels_differ(spark):
    rows = spark.createDataFrame([(i, "a", float(i % 10), 5.0 if i % 10 > 6 else 2.0) for i in range(200)], "id long, c string, x double, y double")
    forest = fit_forest(rows, "y", ["c"], ["x"], trees=3, depth=4)
    assert (forest.feature[:, 0] == 1).all() and (forest.feature[:, 1:] == -1).all()
    found = rows.select("y", forest_prediction(forest).alias("p")).collect()
    assert all(abs(r.y - r.p) < 1e-12 for r in found)


def test_stored_forest_predicts_the_same_also_for_unseen_categories(spark, fresh_dir):
    rows = _points(spark, 600)
    forest = fit_forest(rows, "y", ["c"], ["x", "u"], trees=5, depth=3, share=2)
    path = os.path.join(fresh_dir, "forest")
    store_forest(spark, forest, path)
    other = rows.unionByName(rows.withColumn("c", F.lit("never seen")))
    pairs = other.select(forest_prediction(forest).alias("a"), forest_prediction(load_forest(spark, path)).alias("b")).collect()
    assert len(pairs) == 1200 and all(r.a == r.b for r in pairs)


def test_deeper_nodes_hold_the_means_of_their_rows(spark):
    """Made-up labels, one for each of eight values, which only three splits one after the other can tell apart."""
    rows = spark.createDataFrame([(i, "a", float(i % 8), float(2 ** (i % 8))) for i in range(800)], "id long, c string, x double, y double")
    forest = fit_forest(rows, "y", ["c"], ["x"], trees=4, depth=7)
    found = rows.select("y", forest_prediction(forest).alias("p")).collect()
    assert len(found) == 800 and all(abs(r.y - r.p) < 1e-9 for r in found)
