"""Linear aggregates kept from the change log: row counts and exact demand sums per key.

Each micro-batch's signed contributions are grouped by the aggregate's key
and added to the stored table, which is partitioned by the month of the key.
Only the months the batch touched are read and rewritten. Every month
partition records the last batch folded into it (``applied_through``): a
batch replayed after a stop skips the months it already updated, so no
contribution is added twice, and finishes the others. Keys whose count falls
to zero stay as zero rows (so a rewritten month always replaces its old
rows) and are left out when the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.sources.versions import read_parts, replace_parts

# Exact decimal for signed demand sums, so that adding and later removing a
# contribution cancels without rounding residue.
DEMAND_SUM_TYPE = "decimal(38,12)"


def signed_sums(changes: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Per key: the sum of signs (rows counted) and of signed exact demand, over valid hours."""
    valid = changes.where(F.col("ts").isNotNull())
    return valid.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("demand").cast(DEMAND_SUM_TYPE)).alias("s"))


def update_sums(spark: SparkSession, changes: DataFrame, batch_id: int, path: str, keys: dict[str, Column],
                month: Column) -> None:
    """Fold batch ``batch_id`` of ``changes`` into the stored sums at ``path``.

    ``month`` is an expression over the key columns giving the partition month.
    """
    names = list(keys)
    delta = signed_sums(changes.where(F.col("batch_id") == F.lit(batch_id)), keys).withColumn("month", month)
    table = read_parts(spark, path)
    if table is not None:
        done = table.where(F.col("applied_through") >= F.lit(batch_id)).select("month").distinct()
        delta = delta.join(done, "month", "left_anti")
        touched = delta.select("month").distinct()
        old = table.join(touched, "month", "left_semi").select(*names, "n", "s", "month")
        delta = delta.select(*names, "n", "s", "month").unionByName(old)
    merged = delta.groupBy(*names, "month").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    merged = merged.withColumn("applied_through", F.lit(batch_id).cast("long")).repartition("month")
    replace_parts(merged, path, "month")


def read_means(spark: SparkSession, path: str, keys: list[str], schema: str, count: str, mean: str) -> DataFrame:
    """Keys with rows, their count and mean demand."""
    table = read_parts(spark, path)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.where(F.col("n") > 0).select(
        *keys, F.col("n").cast("long").alias(count), (F.col("s").cast("double") / F.col("n")).alias(mean))
