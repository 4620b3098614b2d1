"""An RBF-kernel support-vector classifier at scale.

An exact one needs the kernel matrix, quadratic in the rows. With random
Fourier features (Rahimi and Recht, 2007) each row is mapped to
``z(x) = sqrt(2/D) cos(W x + b)`` with ``W`` normal of variance ``2 gamma`` and
``b`` uniform on [0, 2 pi); inner products of ``z`` approximate
``exp(-gamma |x - y|^2)``, so a linear machine on ``z`` approximates the kernel
machine. ``W`` is drawn from a seed on the driver and shipped in the closure.

The linear machine minimises ``|v|^2 / 2 + C sum max(0, 1 - y f(x))^2`` by Newton
steps (Keerthi and DeCoste, 2005). A step needs the products of the features of
the rows inside the margin, ``D x D`` numbers that the tasks add up batch by
batch: the features of a batch are made when it is read and are never stored,
and a handful of passes is enough. Batches are worked on in single precision and
added up in double, unless the minimum is wanted more closely than that allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scale_gamma(df: DataFrame, features: str = "features") -> float:
    """gamma = 1 / (number of features x variance of all feature values)."""
    arr = vector_to_array(F.col(features))
    row = df.select(
        F.size(arr).alias("d"),
        F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x).alias("s"),
        F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x).alias("q"),
    ).agg(F.max("d").alias("d"), F.sum("d").alias("cells"), F.sum("s").alias("s"), F.sum("q").alias("q")).first()
    d, cells = int(row["d"]), float(row["cells"])
    mean = row["s"] / cells
    var = row["q"] / cells - mean * mean
    return 1.0 / (d * var) if var > 0 else 1.0


def fourier_map(d: int, gamma: float, components: int = 256, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(d, components))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return w, b


def fourier_features(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The features of the rows of ``x``, and a last one that is always 1, in the precision of the arguments."""
    z = x @ w
    z += b
    np.cos(z, out=z)
    z *= float(np.sqrt(2.0 / w.shape[1]))
    return np.column_stack([z, np.ones(len(x), dtype=z.dtype)])


def _rows(column: pd.Series, width: int) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, width))


def _margin_sums(data: DataFrame, w: np.ndarray, b: np.ndarray, v: np.ndarray) -> tuple[float, np.ndarray]:
    """Over all rows inside the margin of ``v``: the loss, and the products of features with each other and the label.

    The features have the precision of ``w``, ``b`` and ``v``.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, products = 0.0, np.zeros((len(v), len(v) + 1))
        for rows in batches:
            if not rows.num_rows:
                continue
            # The values of all rows lie one after the other, so they need no conversion row by row.
            x = rows.column("x").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1).astype(w.dtype)
            y = (2 * rows.column("y").to_numpy(zero_copy_only=False) - 1).astype(w.dtype)
            z = fourier_features(x, w, b)
            short = 1 - y * (z @ v)
            inside = short > 0
            z = z[inside]
            loss += float(np.sum(short[inside].astype(float) ** 2))
            products[:, :-1] += z.T @ z
            products[:, -1] += z.T @ y[inside]
        yield pa.RecordBatch.from_pydict({"loss": [loss], "products": [products.tobytes()]})

    def merge(one, other):
        return one[0] + other[0], one[1] + other[1]

    zero = (0.0, np.zeros(len(v) * (len(v) + 1)))
    parts = data.mapInArrow(add_up, "loss double, products binary").rdd
    loss, products = parts.treeAggregate(zero, lambda sums, part: merge(sums, (part.loss, np.frombuffer(part.products))), merge)
    return loss, products.reshape(len(v), len(v) + 1)


def fit_kernel_machine(rows: DataFrame, label: str, w: np.ndarray, b: np.ndarray, features: str = "features", c: float = 1.0,
                       passes: int = 30, tolerance: float = 1e-4) -> np.ndarray:
    """Weights of the machine that tells ``label`` 1 from 0; the last one is the constant."""
    data = rows.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))
    precision = np.float32 if tolerance >= 1e-6 else np.float64
    w, b = w.astype(precision), b.astype(precision)
    penalty = np.append(np.ones(w.shape[1]), 1e-9)  # the constant is free
    best, best_value, v = None, np.inf, np.zeros(len(penalty))
    for _ in range(passes):
        loss, products = _margin_sums(data, w, b, v.astype(precision))
        value = 0.5 * float(penalty @ v**2) + c * loss
        if value > best_value:
            v = 0.5 * (v + best)  # the step went too far
            continue
        done = best_value - value <= tolerance * value
        best, best_value = v, value
        if done:
            break
        v = np.linalg.solve(np.diag(penalty) + 2 * c * products[:, :-1], 2 * c * products[:, -1])
    return best


def score_kernel_machine(rows: DataFrame, v: np.ndarray, w: np.ndarray, b: np.ndarray, features: str = "features") -> DataFrame:
    """``rows`` with a ``prediction`` of 1 or 0."""
    w, b, v = (part.astype(np.float32) for part in (w, b, v))

    @F.pandas_udf("double")
    def side(column: pd.Series) -> pd.Series:
        return pd.Series((fourier_features(_rows(column, len(w)).astype(np.float32), w, b) @ v > 0).astype(float))

    return rows.withColumn("prediction", side(vector_to_array(F.col(features))))
