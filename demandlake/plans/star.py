"""Normalizing current readings into a star schema.

The fact table keeps one row per reading id with its felt-temperature band
and an integer weather code; temperatures, weather labels and calendar names
move to side tables. Codes follow the first appearance of each label by
reading id. The code table has one row per distinct label and is joined
without a hint: adaptive execution broadcasts it once its measured size is
known to be small, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.functions.labels import no_nan, temp_band, weather_label
from demandlake.functions.timestamps import hour_of_day, month_name, parse_hour, weekday_name
from demandlake.plans.base import CURRENT_READINGS_SQL, VALID_ROWS_SQL, current_readings, valid_rows
from demandlake.session import cut_lineage
from demandlake.sources.tables import read_table, write_table

FACT_COLUMNS = ["id", "station_id", "city_id", "timestamp", "season", "holiday", "workingday", "humidity",
                "windspeed", "demand", "temp_category", "weather_code"]


def band_rows(cur: DataFrame) -> DataFrame:
    return cur.select("id", no_nan("temp_feel").alias("temp_feel"), temp_band("temp_feel").alias("temp_category"))


def temp_category_band(spark: SparkSession, root: str) -> DataFrame:
    """Each current reading's felt temperature and its Cold, Mild or Hot band."""
    return band_rows(current_readings(read_table(spark, root, "readings"), ["temp_feel"]))


def first_seen_codes(readings: DataFrame) -> DataFrame:
    """(weather, weather_code, first_id): labels numbered by their smallest reading id.

    Ties go to the label first in text order with the NULL label first. The
    ranking window runs over the small table of distinct labels only.
    """
    firsts = readings.groupBy(weather_label("weather").alias("weather")).agg(F.min("id").alias("first_id"))
    w = Window.orderBy(F.col("first_id").asc(), F.col("weather").asc_nulls_first())
    return firsts.select("weather", F.row_number().over(w).cast("int").alias("weather_code"), "first_id")


def weather_first_seen_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of the weather labels in order of first appearance."""
    return first_seen_codes(read_table(spark, root, "readings").select("id", "weather"))


def time_rows(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.select(
        F.col(ts).alias("ts") if ts != "ts" else F.col("ts"), hour_of_day(ts).alias("hour"),
        weekday_name(ts).alias("weekday"), month_name(ts).alias("month"),
    )


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Hour, weekday name and month name of each current reading with a valid hour."""
    rows = valid_rows(read_table(spark, root, "readings"), ["id"])
    return rows.select("id", "ts", hour_of_day("ts").alias("hour"), weekday_name("ts").alias("weekday"),
                       month_name("ts").alias("month"))


def normalize(readings: DataFrame, materialize: bool = False) -> dict[str, DataFrame]:
    """The four star-schema tables from a readings frame: fact, temperature, weather, time.

    With ``materialize`` the current rows and the code table are checkpointed
    first, for callers that store all four tables.
    """
    cur = current_readings(readings).withColumns(
        {m: no_nan(m) for m in ["temp", "temp_feel", "humidity", "windspeed"]}
    )
    codes = first_seen_codes(readings.select("id", "weather"))
    banded = cur.withColumn("temp_category", temp_band("temp_feel")).withColumn("label", weather_label("weather"))
    if materialize:
        # Four tables are written from the same current rows: pick the versions once.
        banded = cut_lineage(banded)
        codes = cut_lineage(codes)
    fact = banded.join(codes.select(F.col("weather").alias("label"), "weather_code"), "label", "left")
    ts = parse_hour("timestamp")
    return {
        "fact": fact.select(*FACT_COLUMNS),
        "temperature": banded.select("id", "temp", "temp_feel", "temp_category"),
        "weather": codes.select("weather", "weather_code"),
        "time": cur.select("timestamp", hour_of_day(ts).alias("hour"), weekday_name(ts).alias("weekday"),
                           month_name(ts).alias("month")),
    }


def normalize_star_schema(spark: SparkSession, root: str, prefix: str = "rentals") -> DataFrame:
    """Write the fact, temperature, weather and time tables (replacing them) and return the fact."""
    tables = normalize(read_table(spark, root, "readings"), materialize=True)
    stored = {name: write_table(df, f"{prefix}_{name}") for name, df in tables.items()}
    return stored["fact"]


# ---------------------------------------------------- reference SQL (DuckDB)

TEMP_CATEGORY_BAND_SQL = "WITH " + CURRENT_READINGS_SQL + """,
t AS (SELECT id, CASE WHEN isnan(temp_feel) THEN NULL ELSE temp_feel END AS temp_feel FROM cur)
SELECT id, temp_feel, CASE WHEN temp_feel < 10 THEN 'Cold' WHEN temp_feel >= 10 AND temp_feel <= 25 THEN 'Mild'
                           WHEN temp_feel > 25 THEN 'Hot' END AS temp_category FROM t
"""

WEATHER_FIRST_SEEN_CODES_SQL = """
WITH f AS (SELECT lower(trim(weather)) AS label, min(id) AS first_id FROM readings GROUP BY 1)
SELECT label AS weather, CAST(row_number() OVER (ORDER BY first_id, label NULLS FIRST) AS INTEGER) AS weather_code,
       first_id FROM f
"""

TIME_DIMENSION_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT id, ts, CAST(hour(ts) AS INTEGER) AS hour, dayname(ts) AS weekday, monthname(ts) AS month FROM valid
"""

NORMALIZE_STAR_SCHEMA_SQL = "WITH " + CURRENT_READINGS_SQL + """,
codes AS (SELECT label, CAST(row_number() OVER (ORDER BY first_id, label NULLS FIRST) AS INTEGER) AS weather_code
          FROM (SELECT lower(trim(weather)) AS label, min(id) AS first_id FROM readings GROUP BY 1)),
c AS (SELECT *, CASE WHEN isnan(temp_feel) THEN NULL ELSE temp_feel END AS tf FROM cur)
SELECT id, station_id, city_id, timestamp, season, holiday, workingday,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed, demand,
       CASE WHEN tf < 10 THEN 'Cold' WHEN tf >= 10 AND tf <= 25 THEN 'Mild' WHEN tf > 25 THEN 'Hot' END
         AS temp_category,
       codes.weather_code
FROM c LEFT JOIN codes ON lower(trim(c.weather)) = codes.label
"""
