"""The yearly demand report.

Each section is a function of the year's report rows (see :mod:`plans.base`)
so the whole report can share one scan and one version shuffle, and also a
standalone job of ``(spark, root, year)``. Every section is a small
aggregation: partial aggregates are combined map-side and only grouped
results cross the network; extremes and arg-max are struct minima rather
than sorts of the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.functions.labels import temp_band, weather_label
from demandlake.functions.timestamps import hour_of_day, month_name, month_text, weekday_name
from demandlake.operators.ranking import arg_best, extremes_rows
from demandlake.plans.base import load_report_rows, report_rows_sql
from demandlake.session import cut_lineage

DEFAULT_YEAR = 2017

# ---------------------------------------------------------------- sections


def peak_of(rows: DataFrame) -> DataFrame:
    """The row with the highest demand; ties to the earliest ts, then smallest id.

    A global aggregate always yields one row, so an empty year gives NULLs.
    """
    best = rows.agg(arg_best(F.col("demand"), ["ts", "id"], ["station_id"]).alias("b"))
    return best.select(
        F.col("b.ts").alias("ts"), F.col("b.station_id").alias("station_id"),
        F.col("b.id").alias("id"), (-F.col("b._key")).alias("max_demand"),
    )


def calendar_groups(rows: DataFrame, keys=()) -> DataFrame:
    return rows.groupBy(
        *keys, weekday_name("ts").alias("weekday"), month_name("ts").alias("month"), F.col("season")
    ).agg(F.avg("demand").alias("avg_demand"))


def calendar_extremes_of(rows: DataFrame, keys=()) -> DataFrame:
    """Highest and lowest mean demand over (weekday, month, season) groups.

    Ties go to the smaller (weekday, month, season) in text order. With
    ``keys`` the extremes are taken within each key; groups without rows give
    no output rows.
    """
    ties = ["weekday", "month", "season"]
    agg = calendar_groups(rows, keys).groupBy(*keys).agg(
        arg_best(F.col("avg_demand"), ties, [], largest=True).alias("hi"),
        arg_best(F.col("avg_demand"), ties, [], largest=False).alias("lo"),
    )
    return (
        agg.where(F.col("hi").isNotNull())
        .select(*extremes_rows("hi", "lo", ties, "avg_demand", keys))
        .select(*keys, "_x.*")
    )


def weekday_profile_of(rows: DataFrame, weekday: str) -> DataFrame:
    return (
        rows.where(weekday_name("ts") == F.lit(weekday))
        .groupBy(hour_of_day("ts").alias("hour"))
        .agg(F.avg("demand").alias("avg_demand"))
        .orderBy(F.desc("avg_demand"), F.asc("hour"))
    )


def dominant_band_of(rows: DataFrame) -> DataFrame:
    """Most frequent band; the NULL band is counted as 0, as COUNT(band) does."""
    counts = (
        rows.withColumn("temp_category", temp_band("temp_feel"))
        .groupBy("temp_category")
        .agg(F.count("temp_category").alias("n"))
    )
    return counts.orderBy(F.desc("n"), F.asc_nulls_last("temp_category")).limit(1)


def dominant_weather_of(rows: DataFrame) -> DataFrame:
    labelled = rows.withColumn("weather", weather_label("weather")).where(F.col("weather").isNotNull())
    counts = labelled.groupBy("weather").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("weather")).limit(1)


def _conditions():
    return [
        F.avg("windspeed").alias("avg_windspeed"), F.max("windspeed").alias("max_windspeed"),
        F.min("windspeed").alias("min_windspeed"), F.avg("humidity").alias("avg_humidity"),
        F.max("humidity").alias("max_humidity"), F.min("humidity").alias("min_humidity"),
    ]


CONDITION_COLUMNS = ["avg_windspeed", "max_windspeed", "min_windspeed", "avg_humidity", "max_humidity", "min_humidity"]


def monthly_conditions_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy(month_text("ts").alias("month")).agg(*_conditions()).orderBy("month")


def demand_by_band_of(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("temp_category", temp_band("temp_feel"))
        .groupBy("temp_category")
        .agg(F.avg("demand").alias("avg_demand"))
        .orderBy(F.desc("avg_demand"))
    )


def best_month_of(rows: DataFrame) -> DataFrame:
    """The month with the highest mean demand, ties to the earlier month; no row if empty."""
    monthly = rows.groupBy(month_text("ts").alias("month")).agg(F.avg("demand").alias("avg_demand"))
    return monthly.orderBy(F.desc("avg_demand"), F.asc("month")).limit(1)


def best_month_conditions_of(rows: DataFrame) -> DataFrame:
    """Conditions of the best-demand month, from one grouped pass over the rows."""
    monthly = rows.groupBy(month_text("ts").alias("month")).agg(
        F.avg("demand").alias("avg_demand"), *_conditions()
    )
    best = monthly.orderBy(F.desc("avg_demand"), F.asc("month")).limit(1)
    return best.select("month", *CONDITION_COLUMNS)


def best_month_demand_by_band_of(rows: DataFrame) -> DataFrame:
    """Mean demand per band inside the best-demand month, from one grouped pass.

    The (month, band) sums are at most 12 x 4 rows; the month means and the
    month ranking are windows over that small table, so the rows are read once.
    """
    mb = rows.groupBy(month_text("ts").alias("month"), temp_band("temp_feel").alias("temp_category")).agg(
        F.sum("demand").alias("s"), F.count(F.lit(1)).alias("c")
    )
    per_month = Window.partitionBy("month")
    mb = mb.withColumn("m", F.sum("s").over(per_month) / F.sum("c").over(per_month))
    mb = mb.withColumn("_rank", F.dense_rank().over(Window.orderBy(F.desc("m"), F.asc("month"))))
    return (
        mb.where(F.col("_rank") == 1)
        .select("temp_category", (F.col("s") / F.col("c")).alias("avg_demand"))
        .orderBy(F.desc("avg_demand"))
    )


# ------------------------------------------------------------------- jobs

_CAL_COLS = ["season", "demand"]


def peak_demand_hour(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """When demand was highest in the year, and which reading had it."""
    return peak_of(load_report_rows(spark, root, year, ["station_id", "demand"]))


def calendar_extremes(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The weekday, month and season combination with the highest and lowest mean demand."""
    return calendar_extremes_of(load_report_rows(spark, root, year, _CAL_COLS))


def weekday_hourly_profile(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                           weekday: str = "Sunday") -> DataFrame:
    """Mean demand per hour of day on one weekday, highest first."""
    return weekday_profile_of(load_report_rows(spark, root, year, ["demand"]), weekday)


def dominant_temp_band(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The most frequent felt-temperature band of the year."""
    return dominant_band_of(load_report_rows(spark, root, year, ["temp_feel"]))


def dominant_weather(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The most frequent weather condition of the year."""
    return dominant_weather_of(load_report_rows(spark, root, year, ["weather"]))


def monthly_wind_humidity(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean, maximum and minimum wind speed and humidity per month."""
    return monthly_conditions_of(load_report_rows(spark, root, year, ["windspeed", "humidity"]))


def demand_by_temp_band(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean demand per felt-temperature band, the NULL band included, highest first."""
    return demand_by_band_of(load_report_rows(spark, root, year, ["temp_feel", "demand"]))


def best_demand_month(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The month of the year with the highest mean demand."""
    return best_month_of(load_report_rows(spark, root, year, ["demand"]))


def best_month_conditions(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Wind and humidity statistics of the best-demand month."""
    return best_month_conditions_of(load_report_rows(spark, root, year, ["demand", "windspeed", "humidity"]))


def best_month_demand_by_band(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean demand per felt-temperature band within the best-demand month."""
    return best_month_demand_by_band_of(load_report_rows(spark, root, year, ["temp_feel", "demand"]))


REPORT_COLUMNS = ["station_id", "season", "weather", "temp_feel", "humidity", "windspeed", "demand"]


def yearly_demand_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                         weekday: str = "Sunday") -> DataFrame:
    """The whole yearly report as one long table of (section, label, value).

    The year's report rows are computed once and checkpointed to shared
    storage, so the ten sections cost one version shuffle instead of ten.
    """
    rows = cut_lineage(load_report_rows(spark, root, year, REPORT_COLUMNS))

    def section(name, df, label, value):
        return df.select(F.lit(name).alias("section"), label.cast("string").alias("label"),
                         value.cast("double").alias("value"))

    parts = [
        section("peak_demand_hour", peak_of(rows),
                F.concat_ws(" ", F.col("ts").cast("string"), F.lit("station"), F.col("station_id").cast("string")),
                F.col("max_demand")),
        section("calendar_extremes", calendar_extremes_of(rows),
                F.concat_ws(" ", "kind", "weekday", "month", "season"), F.col("avg_demand")),
        section(f"{weekday.lower()}_hourly_profile", weekday_profile_of(rows, weekday),
                F.col("hour"), F.col("avg_demand")),
        section("dominant_temp_band", dominant_band_of(rows), F.col("temp_category"), F.col("n")),
        section("dominant_weather", dominant_weather_of(rows), F.col("weather"), F.col("n")),
        section("demand_by_temp_band", demand_by_band_of(rows), F.col("temp_category"), F.col("avg_demand")),
        section("best_demand_month", best_month_of(rows), F.col("month"), F.col("avg_demand")),
        section("best_month_demand_by_band", best_month_demand_by_band_of(rows),
                F.col("temp_category"), F.col("avg_demand")),
    ]
    monthly = monthly_conditions_of(rows)
    best = best_month_conditions_of(rows)
    for stat in CONDITION_COLUMNS:
        parts.append(section(f"monthly_{stat}", monthly, F.col("month"), F.col(stat)))
        parts.append(section(f"best_month_{stat}", best, F.col("month"), F.col(stat)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------- reference SQL (DuckDB)

PEAK_DEMAND_HOUR_SQL = "WITH " + report_rows_sql() + """
SELECT b.ts, b.station_id, b.id, b.demand AS max_demand
FROM (SELECT 1) one
LEFT JOIN (SELECT ts, station_id, id, demand FROM rep ORDER BY demand DESC, ts, id LIMIT 1) b ON TRUE
"""

CALENDAR_EXTREMES_SQL = "WITH " + report_rows_sql() + """,
g AS (SELECT dayname(ts) AS weekday, monthname(ts) AS month, season, avg(demand) AS avg_demand
      FROM rep GROUP BY ALL)
SELECT * FROM (SELECT 'highest' AS kind, * FROM g ORDER BY avg_demand DESC, weekday, month, season LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest' AS kind, * FROM g ORDER BY avg_demand ASC, weekday, month, season LIMIT 1)
"""

WEEKDAY_HOURLY_PROFILE_SQL = "WITH " + report_rows_sql() + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, avg(demand) AS avg_demand
FROM rep WHERE dayname(ts) = 'Sunday'
GROUP BY 1 ORDER BY avg_demand DESC, hour
"""

DOMINANT_TEMP_BAND_SQL = "WITH " + report_rows_sql() + """
SELECT temp_category, count(temp_category) AS n
FROM rep GROUP BY temp_category ORDER BY n DESC, temp_category NULLS LAST LIMIT 1
"""

DOMINANT_WEATHER_SQL = "WITH " + report_rows_sql() + """
SELECT lower(trim(weather)) AS weather, count(*) AS n
FROM rep WHERE weather IS NOT NULL GROUP BY 1 ORDER BY n DESC, weather LIMIT 1
"""

MONTHLY_WIND_HUMIDITY_SQL = "WITH " + report_rows_sql() + """
SELECT strftime(ts, '%m') AS month,
       avg(windspeed) AS avg_windspeed, max(windspeed) AS max_windspeed, min(windspeed) AS min_windspeed,
       avg(humidity) AS avg_humidity, max(humidity) AS max_humidity, min(humidity) AS min_humidity
FROM rep GROUP BY 1 ORDER BY 1
"""

DEMAND_BY_TEMP_BAND_SQL = "WITH " + report_rows_sql() + """
SELECT temp_category, avg(demand) AS avg_demand FROM rep GROUP BY 1 ORDER BY 2 DESC
"""

BEST_DEMAND_MONTH_SQL = "WITH " + report_rows_sql() + """
SELECT strftime(ts, '%m') AS month, avg(demand) AS avg_demand
FROM rep GROUP BY 1 ORDER BY avg_demand DESC, month LIMIT 1
"""

BEST_MONTH_CONDITIONS_SQL = "WITH " + report_rows_sql() + """,
best AS (SELECT strftime(ts, '%m') AS month FROM rep GROUP BY 1 ORDER BY avg(demand) DESC, month LIMIT 1)
SELECT best.month,
       avg(windspeed) AS avg_windspeed, max(windspeed) AS max_windspeed, min(windspeed) AS min_windspeed,
       avg(humidity) AS avg_humidity, max(humidity) AS max_humidity, min(humidity) AS min_humidity
FROM rep JOIN best ON strftime(rep.ts, '%m') = best.month GROUP BY best.month
"""

BEST_MONTH_DEMAND_BY_BAND_SQL = "WITH " + report_rows_sql() + """,
best AS (SELECT strftime(ts, '%m') AS month FROM rep GROUP BY 1 ORDER BY avg(demand) DESC, month LIMIT 1)
SELECT temp_category, avg(demand) AS avg_demand
FROM rep JOIN best ON strftime(rep.ts, '%m') = best.month
GROUP BY 1 ORDER BY 2 DESC
"""
