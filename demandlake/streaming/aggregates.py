"""Aggregates kept from the readings stream.

Each aggregate counts, for every reading id, its latest version if that
version has a valid hour. The hourly and weekly demand aggregates are sums of
the change log's signed contributions: adding a version contributes +1 and
its demand, superseding it contributes -1 and minus its demand. Because the
sums are linear and the demand sum is kept as an exact decimal, the result is
the same for any cut of the stream into batches, and a correction removes the
earlier version's contribution exactly. A key whose count returns to zero has
no rows and is left out. The stream keeps both as tables folded per batch
(:mod:`streaming.sums`); :func:`hourly_demand` and :func:`weekly_demand` give
the same result from a whole change log in one pass.

The daily peak is not linear (a correction can lower the peak reading); it is
kept in its own table, updated per micro-batch for the days the batch touched
(:mod:`streaming.peaks`). :func:`daily_peak` computes the same table in one
batch from a current-version table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.timestamps import parse_hour, week_end
from demandlake.operators.ranking import arg_best
from demandlake.plans.base import VALID_ROWS_SQL
from demandlake.session import run_scoped_path
from demandlake.streaming.feed import FeedPaths, ingest_feed
from demandlake.streaming.sums import DEMAND_SUM_TYPE, read_means
from demandlake.streaming.peaks import read_daily_peaks


def signed_means(changes: DataFrame, keys: list[Column], count: str, mean: str) -> DataFrame:
    """Per key: rows counted (sum of signs) and mean demand, from signed contributions."""
    valid = changes.where(F.col("ts").isNotNull())
    agg = valid.groupBy(*keys).agg(
        F.sum("sign").alias(count),
        F.sum(F.col("sign") * F.col("demand").cast(DEMAND_SUM_TYPE)).alias("_s"),
    )
    return agg.where(F.col(count) > 0).select(
        *[k for k in agg.columns if k not in (count, "_s")], F.col(count).cast("long").alias(count),
        (F.col("_s").cast("double") / F.col(count)).alias(mean),
    )


def hourly_demand(changes: DataFrame) -> DataFrame:
    return signed_means(changes, [F.col("city_id"), F.col("ts")], "n", "avg_demand")


def weekly_demand(changes: DataFrame) -> DataFrame:
    return signed_means(changes, [F.col("city_id"), week_end("ts").alias("week_end")], "n", "demand")


def daily_peak(current: DataFrame) -> DataFrame:
    """Per city and day of the hour: the reading with the highest demand (ties: earliest ts, smallest id)."""
    rows = current.withColumn("ts", parse_hour("timestamp")).where(F.col("ts").isNotNull())
    best = rows.groupBy("city_id", F.to_date("ts").alias("day")).agg(
        arg_best(F.col("demand"), ["ts", "id"], ["station_id"]).alias("b"))
    return best.select("city_id", "day", (-F.col("b._key")).alias("max_demand"), F.col("b.ts").alias("ts"),
                       F.col("b.station_id").alias("station_id"), F.col("b.id").alias("id"))


def _paths(spark: SparkSession, root: str, base: str | None) -> FeedPaths:
    return ingest_feed(spark, root, base or run_scoped_path(spark, "readings-feed"))


def stream_city_hourly_demand(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Mean demand per city and hour over the latest version of each streamed reading."""
    return read_means(spark, _paths(spark, root, base).hourly, ["city_id", "ts"],
                      "city_id bigint, ts timestamp_ntz, n bigint, avg_demand double", "n", "avg_demand")


def stream_city_weekly_demand(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Weekly (Monday to Sunday) mean demand per city over the latest version of each streamed reading."""
    return read_means(spark, _paths(spark, root, base).weekly, ["city_id", "week_end"],
                      "city_id bigint, week_end date, n bigint, demand double", "n", "demand")


def stream_daily_peak(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Each city's daily peak demand reading over the latest version of each streamed reading."""
    return read_daily_peaks(spark, _paths(spark, root, base).peaks)


# ---------------------------------------------------- reference SQL (DuckDB)
# Each stream aggregate equals the same aggregation run in one batch.

STREAM_CITY_HOURLY_DEMAND_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT city_id, ts, count(*) AS n, avg(demand) AS avg_demand FROM valid GROUP BY 1, 2
"""

STREAM_CITY_WEEKLY_DEMAND_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT city_id, CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS week_end, count(*) AS n, avg(demand) AS demand
FROM valid GROUP BY 1, 2
"""

STREAM_DAILY_PEAK_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT city_id, CAST(ts AS DATE) AS day, demand AS max_demand, ts, station_id, id FROM valid
QUALIFY row_number() OVER (PARTITION BY city_id, CAST(ts AS DATE) ORDER BY demand DESC, ts, id) = 1
"""
