"""Upserts by key into a Parquet table, rewriting only the touched key blocks.

The target is a stored table (see :mod:`sources.versions`) whose parts are the
blocks ``key_block = floor(key / block_size)``. Reading ids are assigned in arrival order, so a batch of new
readings lands in few blocks, and corrections touch only the blocks of the
ids they revise. An upsert:

1. tags the incoming rows with their block;
2. reads only the touched blocks of the target: the block numbers (one per
   ``block_size`` ids, so a short list) are fetched and filter the partition
   column, which prunes the scan when it is planned;
3. keeps, per key, the row that sorts first under the version order;
4. stores the result as the new content of those blocks. A stop before all of
   it is in place leaves the table as it was.

"Latest version wins" is idempotent and order-independent, so replaying an
upsert after a failure, or applying the same rows twice, leaves the same
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.operators.versions import pick_first, spread
from demandlake.sources.versions import read_parts, replace_parts

BLOCK_COLUMN = "key_block"
DEFAULT_BLOCK_SIZE = 1 << 22
# Keys that are merged and stored together: larger blocks are cut into slices of this size.
SLICE_COLUMN = "key_slice"
SLICE_SIZE = 1 << 17


def read_blocks(spark: SparkSession, path: str) -> DataFrame | None:
    """The target table with its block column, or None if nothing has been written yet."""
    return read_parts(spark, path)


def block_of(key: str, block_size: int = DEFAULT_BLOCK_SIZE) -> Column:
    return F.floor(F.col(key) / F.lit(block_size)).cast("long")


def touched_rows(existing: DataFrame, incoming: DataFrame, key: str, block_size: int = DEFAULT_BLOCK_SIZE
                 ) -> DataFrame:
    """The rows of ``existing`` in the blocks that ``incoming`` touches, read with a pruned scan."""
    blocks = [r[0] for r in incoming.select(block_of(key, block_size).alias("b")).distinct().collect()]
    return existing.where(F.col(BLOCK_COLUMN).isin(blocks))


def upsert(spark: SparkSession, path: str, incoming: DataFrame, key: str, order: Sequence[Column],
           block_size: int = DEFAULT_BLOCK_SIZE, earliest: Sequence[str] = ()) -> None:
    """Merge ``incoming`` into the table at ``path``: per ``key``, the first row under ``order`` wins.

    Of the columns in ``earliest``, the smallest value of all merged versions is kept instead.
    ``incoming`` must have the table's columns (without the block column).
    """
    tagged = incoming.withColumn(BLOCK_COLUMN, block_of(key, block_size))
    existing = read_blocks(spark, path)
    if existing is not None:
        old = touched_rows(existing, incoming, key, block_size).select(*tagged.columns)
        tagged = tagged.unionByName(old)
    # Rows are exchanged once: all versions of a key are in its slice of its block, and each slice is
    # written by one task as one file, instead of one file per task and block.
    group = [BLOCK_COLUMN]
    if block_size > SLICE_SIZE:
        group.append(SLICE_COLUMN)
        tagged = spread(tagged.withColumn(SLICE_COLUMN, block_of(key, SLICE_SIZE)), *group)
    else:
        tagged = tagged.repartition(*group)
    if earliest:
        tagged = tagged.withColumns({name: F.min(name).over(Window.partitionBy(*group, key)) for name in earliest})
    replace_parts(pick_first(tagged, [*group, key], list(order)).drop(SLICE_COLUMN), path, BLOCK_COLUMN)


def read_table_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of an upserted table without its block column."""
    df = read_blocks(spark, path)
    return None if df is None else df.drop(BLOCK_COLUMN)
