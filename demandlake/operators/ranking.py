"""Arg-max, extremes and top-k per group.

Arg-max is the minimum of a struct whose first field is the negated measure
and whose later fields are tie-breaks: one aggregate with map-side partial
results, so a hot group is reduced to one row per input partition before the
shuffle. Top-k uses a ranked window, which Catalyst limits map-side too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def arg_best(by: Column, ties: Sequence[str], carry: Sequence[str], largest: bool = True) -> Column:
    """Aggregate to the struct of the row with the best ``by``, ties by ``ties`` ascending.

    The struct's first field ``_key`` is ``by`` (negated when ``largest``); the
    tie and carried columns follow. Rows whose ``by`` is NULL never win; if no
    row qualifies the result is NULL.
    """
    key = -by if largest else by
    cols = [F.col(c) for c in ties] + [F.col(c) for c in carry if c not in ties]
    return F.min(F.when(by.isNotNull(), F.struct(key.alias("_key"), *cols)))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def extremes_rows(best: str, worst: str, fields: Sequence[str], value: str,
                  keys: Sequence[str] = ()) -> list[Column]:
    """Select list turning two :func:`arg_best` structs into 'highest' and 'lowest' rows.

    ``best`` must come from ``largest=True`` and ``worst`` from ``largest=False``;
    the measure is restored from each struct's ``_key`` under the name ``value``.
    """
    def row(kind, s, sign):
        return F.struct(F.lit(kind).alias("kind"), *[F.col(f"{s}.{f}").alias(f) for f in fields],
                        (F.col(f"{s}._key") * F.lit(sign)).alias(value))
    return [*map(F.col, keys), F.explode(F.array(row("highest", best, -1), row("lowest", worst, 1))).alias("_x")]
