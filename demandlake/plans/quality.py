"""Loading, validating and profiling the delivered readings.

These jobs look at readings as delivered: replays, corrections, malformed
hours and NaN gaps included. They answer whether the feed can be trusted
before anything is computed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.functions.timestamps import hours_between, micros_between, month_start, parse_hour
from demandlake.operators.profiling import histogram, missing_counts, value_counts
from demandlake.operators.versions import drop_exact_duplicates, earliest_versions, spread
from demandlake.session import cut_lineage
from demandlake.plans.base import CURRENT_READINGS_SQL, VALID_ROWS_SQL, current_readings, valid_rows
from demandlake.sources.schemas import CATEGORICALS, MEASURES
from demandlake.sources.tables import (
    backup_table, describe_schema, nan_measures_to_null, read_table, row_counts, table_path, write_table,
)


def describe_readings_schema(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the stored readings table with 1-based position and Spark SQL type."""
    return describe_schema(spark, spark.read.parquet(table_path(root, "readings")))


def invalid_timestamps(readings: DataFrame) -> DataFrame:
    """Every row whose hour text is NULL ('missing') or not a valid hour ('malformed')."""
    return readings.where(parse_hour("timestamp").isNull()).select(
        "id", "station_id", "received_at", "timestamp",
        F.when(F.col("timestamp").isNull(), F.lit("missing")).otherwise(F.lit("malformed")).alias("reason"),
    )


def timestamp_validation(spark: SparkSession, root: str,
                         quarantine_table: str | None = "readings_timestamp_quarantine") -> DataFrame:
    """Rows of readings (replays included) with a missing or malformed hour, kept in a quarantine table."""
    bad = invalid_timestamps(read_table(spark, root, "readings"))
    return write_table(bad, quarantine_table) if quarantine_table else bad


def exact_duplicate_removal(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct row of readings; corrections (same id, other values) are all kept."""
    return drop_exact_duplicates(read_table(spark, root, "readings"))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after exact-duplicate removal, and ids that still carry several versions.

    One pipeline: rows are grouped into distinct rows with their copy counts,
    then per id, then summed, so no count needs a second exchange or a join.
    """
    r = spread(read_table(spark, root, "readings"), "id")
    distinct_rows = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("rows_after"),
        F.lit(len(r.columns)).cast("int").alias("n_columns"),
        F.count_if(F.col("versions") > 1).cast("long").alias("ids_with_versions"),
    )


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column after exact-duplicate removal; NaN counts as missing."""
    return missing_counts(drop_exact_duplicates(read_table(spark, root, "readings")))


def measure_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the four measures after exact-duplicate removal, before any filling."""
    rows = drop_exact_duplicates(read_table(spark, root, "readings")).select(*MEASURES)
    return histogram(cut_lineage(rows), MEASURES, bins)


def categorical_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw values of the four categorical columns over current readings, with ids per value."""
    cur = current_readings(read_table(spark, root, "readings"), list(CATEGORICALS))
    return value_counts(cur, CATEGORICALS)


def station_hourly_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station: first and last valid hour, distinct hours, missing whole hours and repeated hours.

    The rows are first reduced to (station, hour, rows); a station's series of
    distinct hours is bounded by the length of the feed, whatever its volume,
    so the window that finds each station's first hour stays small.
    """
    hours = valid_rows(read_table(spark, root, "readings"), ["station_id"]).groupBy("station_id", "ts").agg(
        F.count(F.lit(1)).alias("c")
    )
    hours = hours.withColumn("first_ts", F.min("ts").over(Window.partitionBy("station_id")))
    micros = micros_between("ts", "first_ts")
    hour = F.lit(3_600_000_000)
    per = hours.groupBy("station_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_hours"), F.sum("c").alias("n_rows"),
        F.count_if(micros % hour == 0).alias("n_on_grid"),
        F.max(F.floor(micros / hour)).alias("span"),
    )
    return per.select(
        "station_id", "first_ts", "last_ts", "n_hours",
        (F.col("span") + 1 - F.col("n_on_grid")).cast("long").alias("n_missing"),
        (F.col("n_rows") - F.col("n_hours")).cast("long").alias("n_repeated"),
    )


def late_arrival_report(spark: SparkSession, root: str, late_hours: float = 2.0) -> DataFrame:
    """Per city and month: ids, ids whose first version arrived more than ``late_hours`` late, worst delay."""
    first = earliest_versions(read_table(spark, root, "readings").select("id", "city_id", "timestamp", "received_at"))
    rows = first.withColumn("ts", parse_hour("timestamp")).where(F.col("ts").isNotNull())
    rows = rows.withColumn("lag", hours_between("received_at", "ts"))
    return rows.groupBy("city_id", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag") > F.lit(late_hours)).alias("n_late"),
        F.max("lag").alias("max_lag_hours"),
    )


def approx_demand_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact row count and approximate 50th, 90th and 99th demand percentiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per city with rank
    error about 1/accuracy, combined map-side, so a hot city is no bottleneck.
    """
    rows = valid_rows(read_table(spark, root, "readings"), ["city_id", "demand"])
    q = rows.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("demand", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("city_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_active_stations(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per city and month: exact readings and a HyperLogLog++ estimate of distinct stations."""
    rows = valid_rows(read_table(spark, root, "readings"), ["city_id", "station_id"])
    agg = rows.groupBy("city_id", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("station_id", rsd).alias("est"),
    )
    return agg.select(
        "city_id", "month", "n_readings", F.least(F.col("est"), F.col("n_readings")).alias("active_stations")
    )


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both frames hold the same multiset of rows (NULLs compare equal).

    One shuffle, by the first column: rows of both sides are counted with opposite signs per
    distinct row, and any non-zero balance is a difference either way.
    """
    cols = left.columns
    tagged = left.withColumn("_side", F.lit(1)).unionByName(right.select(*cols).withColumn("_side", F.lit(-1)))
    balance = spread(tagged, cols[0]).groupBy(*cols).agg(F.sum("_side").alias("_b"))
    return balance.where(F.col("_b") != 0).isEmpty()


def load_with_backup(spark: SparkSession, root: str, table: str = "readings_primary",
                     backup: str = "readings_backup") -> DataFrame:
    """Load readings as delivered into a table, back it up, and reconcile both.

    The primary table keeps every delivered row (replays included) with NaN
    measures stored as NULL. The backup is a table of the same schema filled by
    insert. Both are compared as multisets in both directions before the row
    counts are returned; a mismatch fails the job. Re-running replaces both.
    """
    delivered = nan_measures_to_null(spark.read.schema(read_table(spark, root, "readings").schema)
                                     .parquet(table_path(root, "readings")))
    primary = write_table(delivered, table)
    copy = backup_table(spark, table, backup)
    if primary.schema != copy.schema:
        raise ValueError(f"backup {backup} does not have the schema of {table}")
    if not same_rows(primary, copy):
        raise ValueError(f"backup {backup} does not hold the rows of {table}")
    counts = row_counts({"primary": primary, "backup": copy})
    return counts


# ---------------------------------------------------- reference SQL (DuckDB)

_VALID_TS = ("CASE WHEN regexp_full_match(trim(timestamp), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
             "THEN try_cast(trim(timestamp) AS TIMESTAMP) END")

TIMESTAMP_VALIDATION_SQL = f"""
SELECT id, station_id, received_at, timestamp,
       CASE WHEN timestamp IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM readings WHERE {_VALID_TS} IS NULL
"""

EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM readings"

DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings)
SELECT (SELECT count(*) FROM readings) AS rows_before,
       (SELECT count(*) FROM d) AS rows_after,
       CAST(14 AS INTEGER) AS n_columns,
       (SELECT count(*) FROM (SELECT id FROM d GROUP BY id HAVING count(*) > 1)) AS ids_with_versions
"""

NULL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings)
SELECT column_name, n_missing FROM (
  SELECT count_if(id IS NULL) AS id, count_if(station_id IS NULL) AS station_id,
         count_if(city_id IS NULL) AS city_id, count_if(timestamp IS NULL) AS timestamp,
         count_if(season IS NULL) AS season, count_if(holiday IS NULL) AS holiday,
         count_if(workingday IS NULL) AS workingday, count_if(weather IS NULL) AS weather,
         count_if(temp IS NULL OR isnan(temp)) AS temp, count_if(temp_feel IS NULL OR isnan(temp_feel)) AS temp_feel,
         count_if(humidity IS NULL OR isnan(humidity)) AS humidity,
         count_if(windspeed IS NULL OR isnan(windspeed)) AS windspeed,
         count_if(demand IS NULL OR isnan(demand)) AS demand, count_if(received_at IS NULL) AS received_at
  FROM d
) UNPIVOT (n_missing FOR column_name IN (id, station_id, city_id, timestamp, season, holiday, workingday, weather,
                                         temp, temp_feel, humidity, windspeed, demand, received_at))
"""

MEASURE_HISTOGRAMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
long AS (
  SELECT 'temp' AS column_name, temp AS x FROM d UNION ALL
  SELECT 'temp_feel', temp_feel FROM d UNION ALL
  SELECT 'humidity', humidity FROM d UNION ALL
  SELECT 'windspeed', windspeed FROM d
),
vals AS (SELECT * FROM long WHERE x IS NOT NULL AND NOT isnan(x)),
r AS (SELECT column_name,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo1,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hin
      FROM vals GROUP BY 1),
rw AS (SELECT *, (hin - lo1) / 30.0 AS w FROM r),
b AS (SELECT vals.column_name, least(30, CAST(floor((x - lo1) / w) AS INTEGER) + 1) AS bin, count(*) AS n
      FROM vals JOIN rw USING (column_name) GROUP BY 1, 2),
spine AS (SELECT column_name, lo1, w, CAST(g.bin AS INTEGER) AS bin FROM rw, range(1, 31) g(bin))
SELECT spine.column_name, spine.bin, lo1 + (spine.bin - 1) * w AS lo, lo1 + spine.bin * w AS hi,
       coalesce(b.n, 0) AS n
FROM spine LEFT JOIN b ON spine.column_name = b.column_name AND spine.bin = b.bin
"""

CATEGORICAL_VALUE_COUNTS_SQL = "WITH " + CURRENT_READINGS_SQL + """
SELECT 'season' AS column_name, season AS value, count(*) AS n FROM cur GROUP BY 2 UNION ALL
SELECT 'holiday', holiday, count(*) FROM cur GROUP BY 2 UNION ALL
SELECT 'workingday', workingday, count(*) FROM cur GROUP BY 2 UNION ALL
SELECT 'weather', weather, count(*) FROM cur GROUP BY 2
"""

STATION_HOURLY_GAPS_SQL = "WITH " + VALID_ROWS_SQL + """,
h AS (SELECT station_id, ts, count(*) AS c FROM valid GROUP BY 1, 2),
f AS (SELECT station_id, min(ts) AS first_ts FROM h GROUP BY 1),
m AS (SELECT h.*, f.first_ts, epoch_us(h.ts) - epoch_us(f.first_ts) AS us FROM h JOIN f USING (station_id))
SELECT station_id, min(first_ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_hours,
       max(us // 3600000000) + 1 - count_if(us % 3600000000 = 0) AS n_missing,
       sum(c) - count(*) AS n_repeated
FROM m GROUP BY station_id
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH first AS (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
), p AS (SELECT *, {_VALID_TS} AS ts FROM first),
l AS (SELECT city_id, ts, (epoch_us(received_at) - epoch_us(ts)) / 3600000000.0 AS lag FROM p WHERE ts IS NOT NULL)
SELECT city_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n, count_if(lag > 2) AS n_late,
       max(lag) AS max_lag_hours
FROM l GROUP BY 1, 2
"""

LOAD_WITH_BACKUP_SQL = """
SELECT 'primary' AS table_name, count(*) AS n FROM readings
UNION ALL SELECT 'backup', count(*) FROM readings
"""
