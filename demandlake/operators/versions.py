"""Versioned rows: latest or earliest version per key, exact-duplicate removal.

Picking one version per key is a window ``row_number() = 1`` partitioned by
the key. Large tables are spread by their key first (:func:`spread`), so that
neither the tasks that read them nor those that rank them hold more rows as
the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str, rows: int = 250_000) -> DataFrame:
    """``df`` in parts of about ``rows`` rows that hold all rows of a key together.

    Grouping by ``keys``, or by more columns, then needs no other exchange, and the memory
    of a task stays the same however large the table is. The rows are counted first.
    """
    parts = max(-(-df.count() // rows), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def pick_first(df: DataFrame, keys: Sequence[str], order: list) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (a ranked window filtered to rank 1)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_versions(df: DataFrame, key: str | Sequence[str] = "id", version: str = "received_at",
                    tie_break: Sequence = ()) -> DataFrame:
    """One row per key: the row with the largest ``version`` (ties by ``tie_break``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return pick_first(df, keys, [F.col(version).desc(), *tie_break])


def earliest_versions(df: DataFrame, key: str | Sequence[str] = "id", version: str = "received_at") -> DataFrame:
    """One row per key: the row with the smallest ``version``."""
    keys = [key] if isinstance(key, str) else list(key)
    return pick_first(df, keys, [F.col(version).asc()])


def drop_exact_duplicates(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per distinct row; NULL equals NULL and NaN equals NaN.

    Rows are spread by ``key`` before they are compared, so a task holds only its share of them.
    """
    return spread(df, key).dropDuplicates()


def superseded_at(df: DataFrame, key: str, version: str, name: str) -> DataFrame:
    """Every version with the ``version`` of the next one of its key, NULL for the latest."""
    return df.withColumn(name, F.lead(version).over(Window.partitionBy(key).orderBy(version)))
