"""Column profiles: missing values, equal-width histograms, value counts.

All profiles are one or two aggregations over the rows. Several columns are
handled in the same pass by unpivoting them into (column_name, value) pairs
so that one partial aggregation covers all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the ``numeric`` or ``text`` columns of ``df``, in order, less ``exclude``."""
    wanted = {"numeric": T.NumericType, "text": T.StringType}[kind]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in set(exclude)]


def missing_counts(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """(column_name, n_missing) per column, in column order; NaN counts in double columns."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if nan_is_missing and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*exprs)
    return wide.unpivot([], df.columns, "column_name", "n_missing")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column: (column_name, bin, lo, hi, n).

    Per column, NULL and NaN are ignored; the range runs from the minimum to
    the maximum, widened by 0.5 each way when they are equal; the last bin is
    closed so the maximum falls in it. Empty bins are rows with n = 0, and a
    column without values gives no rows.

    Two passes: one global aggregate finds the ranges (two numbers per
    column, brought to the driver), and one pass counts rows per bin with the
    ranges as literals. Pass the frame materialized if it is costly to compute.
    """
    spark = df.sparkSession
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols}
    aggs = []
    for c in cols:
        aggs += [F.min(value[c]).alias(f"{c}__mn"), F.max(value[c]).alias(f"{c}__mx")]
    extent = df.agg(*aggs).first()
    ranges = {}
    for c in cols:
        mn, mx = extent[f"{c}__mn"], extent[f"{c}__mx"]
        if mn is None:
            continue
        lo1, hi_n = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
        ranges[c] = (lo1, (hi_n - lo1) / bins)
    schema = "column_name string, bin int, lo double, hi double, n long"
    if not ranges:
        return spark.createDataFrame([], schema)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value[c].alias("x"),
                 F.least(F.lit(bins), F.floor((value[c] - F.lit(lo1)) / F.lit(w)).cast("int") + 1).alias("bin"))
        for c, (lo1, w) in ranges.items()])).alias("p")).select("p.*").where(F.col("x").isNotNull())
    counts = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    spine = spark.createDataFrame(
        [(c, b, lo1 + (b - 1) * w, lo1 + b * w) for c, (lo1, w) in ranges.items() for b in range(1, bins + 1)],
        "column_name string, bin int, lo double, hi double")
    return spine.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every distinct value of each column; NULL is a value."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in cols])).alias("p")
    ).select("p.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
