"""Model building blocks: the seeded split, the kernel approximation and network gradients."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from demandlake.operators.kernels import fit_kernel_machine, fourier_features, fourier_map, score_kernel_machine


def _ring(n):
    """Made-up points: label 1 inside a circle, 0 on a ring around it."""
    rng = np.random.default_rng(0)
    radius = np.where(rng.random(n) < 0.5, rng.uniform(0, 1, n), rng.uniform(2, 3, n))
    angle = rng.uniform(0, 2 * np.pi, n)
    return np.column_stack([radius * np.cos(angle), radius * np.sin(angle)]), (radius < 1.5).astype(float)


def test_kernel_machine_separates_a_ring_that_a_line_cannot(spark):
    x, y = _ring(1500)
    df = spark.createDataFrame([(Vectors.dense(p), float(l)) for p, l in zip(x, y)], ["features", "_y"]).repartition(5)
    linear = LinearSVC(labelCol="_y", regParam=1.0 / len(y), standardization=False).fit(df)

    def share_right(scored):
        return scored.select(F.avg((F.col("prediction") == F.col("_y")).cast("double"))).first()[0]

    w, b = fourier_map(2, 0.5, 128, 42)
    kernel = score_kernel_machine(df, fit_kernel_machine(df, "_y", w, b), w, b)
    assert share_right(linear.transform(df)) < 0.75 < 0.95 < share_right(kernel)


def test_kernel_machine_finds_the_minimum(spark):
    x, y = _ring(400)
    flip = np.random.default_rng(1).random(len(y)) < 0.2
    y = np.where(flip, 1 - y, y)  # made-up wrong labels, so that some rows stay inside the margin
    df = spark.createDataFrame([(Vectors.dense(p), float(l)) for p, l in zip(x, y)], ["features", "_y"]).repartition(3)
    w, b = fourier_map(2, 0.5, 20, 42)
    v = fit_kernel_machine(df, "_y", w, b, tolerance=1e-12)
    z = fourier_features(x, w, b)
    short = np.maximum(0, 1 - (2 * y - 1) * (z @ v))
    slope = np.append(v[:-1], 0) - 2 * z.T @ (short * (2 * y - 1))
    assert np.abs(slope).max() < 1e-5


def test_kernel_machine_works_in_single_precision(spark):
    x, y = _ring(400)
    w, b = fourier_map(2, 0.5, 20, 42)
    assert fourier_features(*(part.astype(np.float32) for part in (x, w, b))).dtype == np.float32
    df = spark.createDataFrame([(Vectors.dense(p), float(l)) for p, l in zip(x, y)], ["features", "_y"]).repartition(3)
    single, double = (fit_kernel_machine(df, "_y", w, b, tolerance=t) for t in (1e-6, 1e-12))
    assert np.abs(single - double).max() < 1e-2 * np.abs(double).max()
