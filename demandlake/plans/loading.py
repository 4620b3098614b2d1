"""Loading deliveries into stored tables, and rewriting those tables under their own names.

Every job here may stop at any moment: the stored tables then hold what they held before the
step that stopped, and running the job again finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.labels import temp_band
from demandlake.operators.upsert import read_table_rows, upsert
from demandlake.plans.base import CURRENT_READINGS_SQL, current_readings
from demandlake.session import run_scoped_path, temporary_folder
from demandlake.sources.schemas import READINGS_SCHEMA
from demandlake.sources.tables import nan_measures_to_null, open_table, read_csv, read_table, write_table
from demandlake.sources.versions import read_parts, replace_parts

TEMPERATURES = ["temp", "temp_feel"]
# Ids per block of the table that monthly deliveries are merged into. A delivery rewrites every block that it
# touches, so blocks are much smaller than a month. A kept table must always be given the size it was made with.
LOAD_BLOCK_SIZE = 1 << 16
# How many files a task may write at once; with too few, Spark sorts a task's rows by their folder first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def load_readings_csv(spark: SparkSession, path: str, table: str = "readings_from_csv") -> DataFrame:
    """Load CSV files of readings into a typed table, in place of what it held, and return the stored table."""
    return write_table(read_csv(spark, path, READINGS_SCHEMA), table)


def move_temperatures(spark: SparkSession, table: str, temperatures: str) -> DataFrame:
    """Rewrite a stored readings table under its own name: both temperatures move to a table of their own.

    The temperature band takes their place in ``table`` and also stands in ``temperatures``,
    which is stored first. A table that has no temperatures any more stays as it is.
    """
    rows = open_table(spark, table)
    if not set(TEMPERATURES) <= set(rows.columns):
        return rows
    banded = rows.withColumn("temp_category", temp_band("temp_feel"))
    write_table(banded.select("id", *TEMPERATURES, "temp_category"), temperatures)
    return write_table(banded.drop(*TEMPERATURES), table)


def replace_stored_readings(spark: SparkSession, root: str, table: str = "stored_readings", temperatures: str = "temperature") -> DataFrame:
    """Store the current readings, then replace them by a table with temperature bands instead of temperatures."""
    write_table(nan_measures_to_null(current_readings(read_table(spark, root, "readings")).select(*READINGS_SCHEMA.fieldNames())), table)
    return move_temperatures(spark, table, temperatures)


def merge_delivery(spark: SparkSession, rows: DataFrame, month: object, target: str, block_size: int = LOAD_BLOCK_SIZE) -> None:
    """Merge the readings delivered in ``month`` into the kept table of current readings.

    Next to its latest version, the table remembers the first month in which each id was
    delivered. Merging a delivery again changes nothing.
    """
    delivered = rows.withColumn("first_load", F.lit(month).cast("date"))
    upsert(spark, target, delivered, "id", [F.col("received_at").desc()], block_size, earliest=["first_load"])


def store_deliveries(spark: SparkSession, readings: DataFrame, months: list, folder: str) -> DataFrame:
    """Store the readings that arrived in ``months``, a part per ``load_month``, so that each load reads only its own rows.

    Tasks keep a file open for every month they meet, so rows are neither exchanged nor sorted on their way.
    """
    arrived = readings.withColumn("load_month", F.trunc("received_at", "month")).where(F.col("load_month").isin(months))
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, max(int(before), len(months)))
    try:
        arrived.write.partitionBy("load_month").parquet(folder)
    finally:
        spark.conf.set(OPEN_FILES, before)
    return spark.read.schema(arrived.schema).parquet(folder)


def monthly_feed_loads(spark: SparkSession, root: str, target: str | None = None, block_size: int = LOAD_BLOCK_SIZE) -> DataFrame:
    """Merge the feed into one kept table, a calendar month of arrivals at a time, and report what every load changed.

    A load is noted, beside the table, once it is merged. Loads noted with the same number of
    rows are skipped on the next run; one that stopped before that is merged again. What was
    new is read from the kept table, so a repeated load reports the same.
    """
    target = target or run_scoped_path(spark, "monthly-loads")
    notes = f"{target.rstrip('/')}_loads"
    readings = read_table(spark, root, "readings")
    month = F.trunc("received_at", "month")
    loads = readings.groupBy(month.alias("load_month"), "id").agg(F.count("*").alias("n")).groupBy("load_month").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_ids")
    )
    noted = read_parts(spark, notes)
    noted = {} if noted is None else {row.load_month: row.n_rows for row in noted.collect()}
    due = [load for load in sorted(loads.collect()) if noted.get(load.load_month) != load.n_rows]  # a row per calendar month
    if due:
        with temporary_folder(spark, "deliveries") as folder:
            deliveries = store_deliveries(spark, readings, [load.load_month for load in due], folder)
            for load in due:
                delivery = deliveries.where(F.col("load_month") == F.lit(load.load_month)).drop("load_month")
                merge_delivery(spark, delivery, load.load_month, target, block_size)
                replace_parts(spark.createDataFrame([load], "load_month date, n_rows long, n_ids long").coalesce(1), notes, "load_month")
    return load_report(spark, target)


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """Per load into the table at ``target``: rows delivered, ids new and known before, and ids kept after it."""
    kept, noted = read_table_rows(spark, target), read_parts(spark, f"{target.rstrip('/')}_loads")
    if noted is None:
        return spark.createDataFrame([], "load_month date, n_rows long, n_new long, n_revised long, n_current long")
    new = kept.groupBy(F.col("first_load").alias("load_month")).agg(F.count("*").alias("n_new"))
    n_new = F.coalesce("n_new", F.lit(0).cast("long"))
    rows = noted.join(new, "load_month", "left").select("load_month", "n_rows", n_new.alias("n_new"), (F.col("n_ids") - n_new).alias("n_revised"))
    return rows.withColumn("n_current", F.expr("sum(n_new) over (order by load_month)"))


# ---------------------------------------------------- reference SQL (DuckDB)

REPLACE_STORED_READINGS_SQL = "WITH " + CURRENT_READINGS_SQL + """
SELECT id, station_id, city_id, timestamp, season, holiday, workingday, weather,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed, demand, received_at,
       CASE WHEN isnan(temp_feel) THEN NULL WHEN temp_feel < 10 THEN 'Cold'
            WHEN temp_feel <= 25 THEN 'Mild' WHEN temp_feel > 25 THEN 'Hot' END AS temp_category
FROM cur
"""

MONTHLY_FEED_LOADS_SQL = """
WITH delivered AS (SELECT id, CAST(date_trunc('month', received_at) AS DATE) AS load_month FROM readings),
firsts AS (SELECT id, min(load_month) AS first_load FROM delivered GROUP BY 1),
loads AS (
  SELECT load_month, count(*) AS n_rows, count(DISTINCT CASE WHEN load_month = first_load THEN id END) AS n_new,
         count(DISTINCT CASE WHEN load_month > first_load THEN id END) AS n_revised
  FROM delivered JOIN firsts USING (id) GROUP BY 1
)
SELECT load_month, n_rows, n_new, n_revised, CAST(sum(n_new) OVER (ORDER BY load_month) AS BIGINT) AS n_current FROM loads
"""

LOAD_READINGS_CSV_SQL = """
SELECT id, station_id, city_id, nullif(timestamp, '') AS timestamp, nullif(season, '') AS season, nullif(holiday, '') AS holiday,
       nullif(workingday, '') AS workingday, nullif(weather, '') AS weather,
       CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
       CASE WHEN isnan(temp_feel) THEN NULL ELSE temp_feel END AS temp_feel,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed, demand, received_at
FROM readings
"""
