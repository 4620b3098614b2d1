"""The yearly report, broken down by city and station.

Cities are skewed (one holds a large share of all readings), so every
section aggregates with map-side partial results keyed by city: a hot city
costs one partial row per input partition, never a single task holding its
rows. Dimension tables are joined only after aggregation, when both sides
are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.functions.labels import temp_band, weather_label
from demandlake.functions.timestamps import hour_of_day, weekday_name
from demandlake.operators.ranking import arg_best, top_per_group
from demandlake.plans.base import load_report_rows, report_rows_sql
from demandlake.plans.reports import DEFAULT_YEAR, calendar_extremes_of
from demandlake.sources.tables import read_table


def city_calendar_extremes(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per city, the (weekday, month, season) groups with the highest and lowest mean demand."""
    rows = load_report_rows(spark, root, year, ["city_id", "season", "demand"])
    return calendar_extremes_of(rows, keys=["city_id"])


def city_hourly_profile(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows and mean demand per city, weekday and hour of day."""
    rows = load_report_rows(spark, root, year, ["city_id", "demand"])
    return rows.groupBy("city_id", weekday_name("ts").alias("weekday"), hour_of_day("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("demand").alias("avg_demand")
    )


def city_peak_demand_hour(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per city, the reading with the highest demand; ties to the earliest ts, then smallest id."""
    rows = load_report_rows(spark, root, year, ["city_id", "station_id", "demand"])
    best = rows.groupBy("city_id").agg(arg_best(F.col("demand"), ["ts", "id"], ["station_id"]).alias("b"))
    return best.select(
        "city_id", F.col("b.ts").alias("ts"), F.col("b.station_id").alias("station_id"),
        F.col("b.id").alias("id"), (-F.col("b._key")).alias("max_demand"),
    )


def city_demand_by_temp_band(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows and mean demand per city and felt-temperature band, the NULL band included."""
    rows = load_report_rows(spark, root, year, ["city_id", "temp_feel", "demand"])
    agg = rows.groupBy("city_id", temp_band("temp_feel").alias("temp_category")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("demand").alias("avg_demand")
    )
    cities = read_table(spark, root, "cities").select("city_id", "city_name")
    return agg.join(cities, "city_id", "left").select("city_id", "city_name", "temp_category", "n", "avg_demand")


def city_dominant_weather(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per city, the most frequent weather label and felt-temperature band (ties in text order)."""
    rows = load_report_rows(spark, root, year, ["city_id", "weather", "temp_feel"])
    counts = rows.groupBy(
        "city_id", weather_label("weather").alias("weather"), temp_band("temp_feel").alias("temp_category")
    ).agg(F.count(F.lit(1)).alias("n"))
    # Per-label and per-band totals are windows over the small count table, so
    # the report rows are aggregated once and every city keeps its row.
    counts = counts.withColumn("n_weather", F.sum("n").over(Window.partitionBy("city_id", "weather")))
    counts = counts.withColumn("n_band", F.sum("n").over(Window.partitionBy("city_id", "temp_category")))
    weather_ok = F.col("weather").isNotNull()
    band_ok = F.col("temp_category").isNotNull()
    best = counts.groupBy("city_id").agg(
        arg_best(F.when(weather_ok, F.col("n_weather")), ["weather"], []).alias("w"),
        arg_best(F.when(band_ok, F.col("n_band")), ["temp_category"], []).alias("b"),
    )
    return best.select(
        "city_id", F.col("w.weather").alias("weather"), (-F.col("w._key")).alias("n_weather"),
        F.col("b.temp_category").alias("temp_category"), (-F.col("b._key")).alias("n_band"),
    )


def busiest_stations(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` stations with the highest mean demand in each city (ties by station id).

    The ranked window is filtered to ``rank <= k``, which Catalyst executes as a
    partial per-partition limit before the shuffle, so a city with many
    stations never sends them all to one task.
    """
    rows = load_report_rows(spark, root, year, ["city_id", "station_id", "demand"])
    per_station = rows.groupBy("city_id", "station_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("demand").alias("avg_demand")
    )
    top = top_per_group(per_station, ["city_id"], [F.desc("avg_demand"), F.asc("station_id")], k)
    names = read_table(spark, root, "stations").select("station_id", F.trim("name").alias("name"))
    return top.join(names, "station_id", "left").select(
        "city_id", "rank", "station_id", "name", "n", "avg_demand"
    )


def city_weather_sensitivity(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per city and weather label: mean demand with a 95% normal interval, and its gap to the city mean.

    One partial aggregation per (city, label); the city totals are windows
    over that small grouped table.
    """
    rows = load_report_rows(spark, root, year, ["city_id", "weather", "demand"])
    groups = rows.where(F.col("weather").isNotNull()).groupBy(
        "city_id", weather_label("weather").alias("weather")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("demand").alias("_s"), F.avg("demand").alias("avg_demand"),
          F.stddev_samp("demand").alias("_sd"))
    city = Window.partitionBy("city_id")
    half = F.lit(1.96) * F.col("_sd") / F.sqrt(F.col("n"))
    return groups.select(
        "city_id", "weather", "n", "avg_demand",
        (F.col("avg_demand") - half).alias("ci_low"), (F.col("avg_demand") + half).alias("ci_high"),
        (F.col("avg_demand") - F.sum("_s").over(city) / F.sum("n").over(city)).alias("vs_city_mean"),
    )


# ---------------------------------------------------- reference SQL (DuckDB)

CITY_CALENDAR_EXTREMES_SQL = "WITH " + report_rows_sql() + """,
g AS (SELECT city_id, dayname(ts) AS weekday, monthname(ts) AS month, season, avg(demand) AS avg_demand
      FROM rep GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY avg_demand DESC, weekday, month, season) AS hi,
                row_number() OVER (PARTITION BY city_id ORDER BY avg_demand ASC, weekday, month, season) AS lo
      FROM g)
SELECT city_id, 'highest' AS kind, weekday, month, season, avg_demand FROM r WHERE hi = 1
UNION ALL
SELECT city_id, 'lowest' AS kind, weekday, month, season, avg_demand FROM r WHERE lo = 1
"""

CITY_HOURLY_PROFILE_SQL = "WITH " + report_rows_sql() + """
SELECT city_id, dayname(ts) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, avg(demand) AS avg_demand
FROM rep GROUP BY ALL
"""

CITY_PEAK_DEMAND_HOUR_SQL = "WITH " + report_rows_sql() + """
SELECT city_id, ts, station_id, id, demand AS max_demand FROM rep
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY demand DESC, ts, id) = 1
"""

CITY_DEMAND_BY_TEMP_BAND_SQL = "WITH " + report_rows_sql() + """
SELECT rep.city_id, c.city_name, temp_category, count(*) AS n, avg(demand) AS avg_demand
FROM rep LEFT JOIN cities c ON rep.city_id = c.city_id
GROUP BY ALL
"""

CITY_DOMINANT_WEATHER_SQL = "WITH " + report_rows_sql() + """,
wc AS (SELECT city_id, lower(trim(weather)) AS label, count(*) AS n FROM rep WHERE weather IS NOT NULL GROUP BY 1, 2),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY n DESC, label) AS r FROM wc) WHERE r = 1),
bc AS (SELECT city_id, temp_category, count(*) AS n FROM rep WHERE temp_category IS NOT NULL GROUP BY 1, 2),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY n DESC, temp_category) AS r FROM bc)
      WHERE r = 1),
c AS (SELECT DISTINCT city_id FROM rep)
SELECT c.city_id, w.label AS weather, w.n AS n_weather, b.temp_category, b.n AS n_band
FROM c LEFT JOIN w ON c.city_id = w.city_id LEFT JOIN b ON c.city_id = b.city_id
"""

BUSIEST_STATIONS_SQL = "WITH " + report_rows_sql() + """,
s AS (SELECT city_id, station_id, count(*) AS n, avg(demand) AS avg_demand FROM rep GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY avg_demand DESC, station_id) AS INTEGER) AS rank
      FROM s)
SELECT r.city_id, r.rank, r.station_id, trim(st.name) AS name, r.n, r.avg_demand
FROM r LEFT JOIN stations st ON r.station_id = st.station_id
WHERE r.rank <= 5
"""

CITY_WEATHER_SENSITIVITY_SQL = "WITH " + report_rows_sql() + """,
g AS (SELECT city_id, lower(trim(weather)) AS weather, count(*) AS n, sum(demand) AS s, avg(demand) AS avg_demand,
             stddev_samp(demand) AS sd
      FROM rep WHERE weather IS NOT NULL GROUP BY 1, 2)
SELECT city_id, weather, n, avg_demand, avg_demand - 1.96 * sd / sqrt(n) AS ci_low,
       avg_demand + 1.96 * sd / sqrt(n) AS ci_high,
       avg_demand - sum(s) OVER (PARTITION BY city_id) / sum(n) OVER (PARTITION BY city_id) AS vs_city_mean
FROM g
"""
