"""Each city's daily peak reading, kept incrementally from the change log.

The peak table has one row per city and day of the hour: the reading with
the highest demand (ties: earliest hour, then smallest id), partitioned by
month. After a micro-batch, only its (city, day) keys are touched:

* if the key's peak reading was not superseded in the batch, the new peak is
  the best of the old peak and the batch's new versions for that key;
* if it was superseded (a correction can lower the peak), the key is
  recomputed from its live rows -- versions added and never removed -- read
  from the change log, which is partitioned by day so only those days are
  read.

The touched day partitions are rewritten, carrying over the other cities of
those days. The update is a pure function of the change log and the old peak
table, so repeating it after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators.ranking import arg_best
from demandlake.sources.versions import read_parts, replace_parts

PEAK_COLUMNS = ["city_id", "day", "max_demand", "ts", "station_id", "id"]
KEY = ["city_id", "day"]
PEAK_SCHEMA = ("city_id bigint, day date, max_demand double, ts timestamp_ntz, station_id bigint, id bigint, "
               "month date")


def month_of(day: str = "day"):
    return F.trunc(F.col(day), "month")


def best_per_day(rows: DataFrame) -> DataFrame:
    """Per (city, day): highest ``demand`` row, ties to the earliest ts, then the smallest id."""
    best = rows.groupBy(*KEY).agg(arg_best(F.col("demand"), ["ts", "id"], ["station_id"]).alias("b"))
    return best.select(*KEY, (-F.col("b._key")).alias("max_demand"), F.col("b.ts").alias("ts"),
                       F.col("b.station_id").alias("station_id"), F.col("b.id").alias("id"))


def live_rows(changes: DataFrame) -> DataFrame:
    """Versions added and not removed: the current rows, from signed contributions."""
    cols = ["id", "received_at", "city_id", "ts", "station_id", "demand"]
    live = changes.groupBy(*cols).agg(F.sum("sign").alias("_net")).where(F.col("_net") > 0).drop("_net")
    return live.withColumn("day", F.to_date("ts"))


def update_daily_peaks(spark: SparkSession, changes: DataFrame, batch_id: int, peaks_path: str) -> None:
    """Fold the changes of ``batch_id`` into the peak table at ``peaks_path``."""
    batch = changes.where((F.col("batch_id") == F.lit(batch_id)) & F.col("ts").isNotNull())
    batch = batch.withColumn("day", F.to_date("ts"))
    stored = read_parts(spark, peaks_path)
    if stored is None:
        # No table yet: build it from every live row of the log (the first batch's rows, normally).
        first = best_per_day(live_rows(changes.where(F.col("ts").isNotNull()))).select(*PEAK_COLUMNS)
        replace_parts(first.withColumn("month", month_of()).repartition("month"), peaks_path, "month")
        return
    peaks = stored
    affected = batch.select(*KEY).distinct()
    months = affected.select(month_of().alias("month")).distinct()
    old = peaks.where(F.col("id").isNotNull()).join(affected, KEY, "left_semi")
    removed = batch.where(F.col("sign") < 0).select(*KEY, "id")
    dirty = old.join(removed, [*KEY, "id"], "left_semi").select(*KEY).distinct()
    added = batch.where(F.col("sign") > 0).select(*KEY, "ts", "station_id", "id", "demand")
    kept_old = old.join(dirty, KEY, "left_anti").select(*KEY, "ts", "station_id", "id",
                                                        F.col("max_demand").alias("demand"))
    clean_best = best_per_day(kept_old.unionByName(added.join(dirty, KEY, "left_anti")))
    # The few months holding a superseded peak filter the log's partition column,
    # so only those months of the log are read.
    dirty_months = [r[0] for r in dirty.select(month_of().alias("month")).distinct().collect()]
    history = changes.where(F.col("month").isin(dirty_months) & F.col("ts").isNotNull())
    dirty_best = best_per_day(live_rows(history).join(dirty, KEY, "left_semi"))
    others = peaks.join(months, "month", "left_semi").join(affected, KEY, "left_anti").select(*PEAK_COLUMNS)
    rows = others.unionByName(clean_best.select(*PEAK_COLUMNS)).unionByName(dirty_best.select(*PEAK_COLUMNS))
    # A day that lost its last reading keeps a row without a peak, so its month is rewritten all the same.
    rows = rows.unionByName(dirty.join(dirty_best, KEY, "left_anti"), allowMissingColumns=True)
    replace_parts(rows.withColumn("month", month_of()).repartition("month"), peaks_path, "month")


def read_daily_peaks(spark: SparkSession, peaks_path: str) -> DataFrame:
    peaks = read_parts(spark, peaks_path)
    if peaks is None:
        peaks = spark.createDataFrame([], PEAK_SCHEMA)
    return peaks.where(F.col("id").isNotNull()).select(*PEAK_COLUMNS)
