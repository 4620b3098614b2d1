"""Analysis-ready readings and what is derived from them.

*Clean readings* are the current version of each reading with a valid hour,
NaN measures as NULL, weather labels trimmed and lower-cased, and gaps in the
four measures filled by linear interpolation within each station, ordered by
hour and id. Trends, resamples, tests and the model inputs start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.functions.labels import weather_label
from demandlake.functions.timestamps import hour_of_day, in_year, parse_hour, weekday_from_monday
from demandlake.operators.interpolate import interpolate_linear, interpolate_linear_sql
from demandlake.operators.resample import monthly, weekly
from demandlake.operators.profiling import select_by_type
from demandlake.operators.significance import significance
from demandlake.plans.base import VALID_ROWS_SQL, valid_rows
from demandlake.sources.schemas import CATEGORICALS, MEASURES
from demandlake.session import cut_lineage
from demandlake.sources.tables import read_table, write_table

CLEAN_COLUMNS = ["id", "station_id", "city_id", "ts", "season", "holiday", "workingday", "weather",
                 *MEASURES, "demand"]
NUMERIC_FEATURES = [*MEASURES, "hour", "dayofweek"]
FEATURE_COLUMNS = ["id", *CATEGORICALS, *MEASURES, "hour", "dayofweek", "demand", "demand_label"]


def clean(readings: DataFrame) -> DataFrame:
    """The clean-readings plan over a readings frame (see the module docstring)."""
    rows = valid_rows(readings, [c for c in CLEAN_COLUMNS if c != "ts"])
    rows = rows.withColumn("weather", weather_label("weather")).select(*CLEAN_COLUMNS)
    return interpolate_linear(rows, MEASURES, keys=["station_id"], order=["ts", "id"])


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean(read_table(spark, root, "readings"))


def clean_readings(spark: SparkSession, root: str, table: str | None = "clean_readings") -> DataFrame:
    """Write the clean readings to a table and return it."""
    df = clean_rows(spark, root)
    return write_table(df, table) if table else df


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, dropped as replays, as superseded versions and for invalid hours, and kept.

    One pipeline of two aggregations: copies per (id, received_at), then per id.
    """
    r = read_table(spark, root, "readings").select("id", "received_at", "timestamp")
    versions = r.groupBy("id", "received_at").agg(F.count(F.lit(1)).alias("copies"),
                                                    F.first("timestamp").alias("timestamp"))
    per_id = versions.groupBy("id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.max_by("timestamp", "received_at").alias("latest_timestamp"),
    )
    valid = parse_hour("latest_timestamp").isNotNull()
    return per_id.agg(
        F.sum("rows").cast("long").alias("rows_read"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("replays"),
        (F.sum("versions") - F.count(F.lit(1))).cast("long").alias("superseded_versions"),
        F.count_if(~valid).cast("long").alias("invalid_timestamps"),
        F.count_if(valid).cast("long").alias("rows_kept"),
    )


def features_of(clean_df: DataFrame) -> DataFrame:
    """Ten model features per clean reading, demand, and the above-mean demand label.

    The features are materialized in the shared checkpoint folder first, so
    the mean and the labels read them instead of cleaning the readings twice.
    The mean is one number, fetched once and used as a literal: every later
    pass over the result (model training makes many) reads the materialized
    rows without repeating the aggregate.
    """
    base = cut_lineage(clean_df.select(
        "id", *CATEGORICALS, *MEASURES, hour_of_day("ts").alias("hour"),
        weekday_from_monday("ts").alias("dayofweek"), "demand",
    ))
    mean = base.agg(F.avg("demand")).first()[0]
    above = F.col("demand") > F.lit(mean) if mean is not None else F.lit(False)
    return base.withColumn("demand_label", F.when(above, F.lit(1)).otherwise(F.lit(2)))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The model input table."""
    return features_of(clean_rows(spark, root))


def scaling_stats_of(df: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """(column_name, n, mean, scale): population deviation, or 1 when it is 0 or undefined."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("sd")) for c in cols])).alias("s")).select("s.*")
    scale = F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd"))
    return long.select("column_name", F.col("n").cast("long").alias("n"), "mean", scale.alias("scale"))


def feature_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each numeric model feature."""
    return scaling_stats_of(feature_table(spark, root))


def encoding_of(df: DataFrame, cols=CATEGORICALS) -> DataFrame:
    """Per categorical column, its non-null values with 0-based ascending position and row count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("p")).select("p.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("position"), "n")


def categorical_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Categories of each categorical model feature with their indicator positions."""
    return encoding_of(clean_rows(spark, root))


def _means():
    return [F.avg(c).alias(c) for c in [*MEASURES, "demand"]]


def seasonal_trend(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """Monthly means of the clean measures and demand over one year, empty months as NULL rows."""
    rows = clean_rows(spark, root).where(in_year("ts", year))
    return monthly(rows, "ts", [], _means()).select("month_end", *MEASURES, "demand")


def city_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per city, monthly means and rows over its whole span, empty months shown with n = 0."""
    rows = clean_rows(spark, root)
    out = monthly(rows, "ts", ["city_id"], [F.count(F.lit(1)).alias("n"), *_means()], fill={"n": 0})
    return out.select("city_id", "month_end", F.col("n").cast("long").alias("n"), *MEASURES, "demand")


def city_weekly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Per city, weekly rows and mean demand on Monday-to-Sunday weeks, empty weeks kept."""
    rows = clean_rows(spark, root)
    out = weekly(rows, "ts", ["city_id"], [F.count(F.lit(1)).alias("n"), F.avg("demand").alias("demand")],
                 fill={"n": 0})
    return out.select("city_id", "week_end", F.col("n").cast("long").alias("n"), "demand")


def _test_inputs(spark: SparkSession, root: str, keys=()) -> DataFrame:
    """The clean columns the tests read, materialized once for the Pearson and ANOVA passes."""
    return cut_lineage(clean_rows(spark, root).select(*keys, *MEASURES, *CATEGORICALS, "demand"))


# Columns that identify a reading or are the tested target, never tested themselves.
NOT_TESTED = ("id", "station_id", "city_id", "demand")


def significance_tests(spark: SparkSession, root: str) -> DataFrame:
    """Pearson tests of every numeric column and ANOVA tests of every text column against demand.

    The tested columns are picked by type from the clean readings, less the
    identifiers and the target: the four measures and the four categories.
    """
    rows = _test_inputs(spark, root)
    numeric = select_by_type(rows, "numeric", NOT_TESTED)
    text = select_by_type(rows, "text", NOT_TESTED)
    return significance(rows, numeric, text, "demand")


def city_significance_tests(spark: SparkSession, root: str) -> DataFrame:
    """The same tests, computed separately for every city."""
    rows = _test_inputs(spark, root, ["city_id"])
    out = significance(rows, MEASURES, CATEGORICALS, "demand", keys=["city_id"])
    return out.select("city_id", "column_name", "test", "n", "statistic", "df1", "df2", "p_value")


# ---------------------------------------------------- reference SQL (DuckDB)

CLEAN_READINGS_SQL = "WITH " + VALID_ROWS_SQL + """,
vw AS (SELECT id, station_id, city_id, ts, season, holiday, workingday, lower(trim(weather)) AS weather,
              temp, temp_feel, humidity, windspeed, demand FROM valid)
""" + interpolate_linear_sql("vw", MEASURES, ["station_id"], ["ts", "id"], CLEAN_COLUMNS)

_CLEAN_CTE = "WITH clean AS (" + CLEAN_READINGS_SQL + ")"

FEATURE_TABLE_SQL = _CLEAN_CTE + """,
f AS (SELECT id, season, holiday, workingday, weather, temp, temp_feel, humidity, windspeed,
             CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek, demand FROM clean)
SELECT *, CAST(CASE WHEN demand > (SELECT avg(demand) FROM f) THEN 1 ELSE 2 END AS INTEGER) AS demand_label FROM f
"""

FEATURE_SCALING_STATS_SQL = "WITH ft AS (" + FEATURE_TABLE_SQL + ")" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN stddev_pop({c}) IS NULL OR stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM ft"""
    for c in NUMERIC_FEATURES
)

CATEGORICAL_ENCODING_SQL = _CLEAN_CTE + """,
long AS (SELECT 'season' AS column_name, season AS value FROM clean UNION ALL
         SELECT 'holiday', holiday FROM clean UNION ALL
         SELECT 'workingday', workingday FROM clean UNION ALL
         SELECT 'weather', weather FROM clean),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER)
       AS position, n FROM c
"""

SEASONAL_TREND_SQL = _CLEAN_CTE + """,
y AS (SELECT * FROM clean WHERE ts >= TIMESTAMP '2017-01-01' AND ts < TIMESTAMP '2018-01-01'),
g AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS m, avg(temp) AS temp, avg(temp_feel) AS temp_feel,
             avg(humidity) AS humidity, avg(windspeed) AS windspeed, avg(demand) AS demand FROM y GROUP BY 1),
spine AS (SELECT CAST(s.m AS DATE) AS m FROM (SELECT min(m) AS lo, max(m) AS hi FROM g) b,
          LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS m) s)
SELECT last_day(spine.m) AS month_end, g.temp, g.temp_feel, g.humidity, g.windspeed, g.demand
FROM spine LEFT JOIN g ON spine.m = g.m
"""

CITY_MONTHLY_TREND_SQL = _CLEAN_CTE + """,
g AS (SELECT city_id, CAST(date_trunc('month', ts) AS DATE) AS m, count(*) AS n, avg(temp) AS temp,
             avg(temp_feel) AS temp_feel, avg(humidity) AS humidity, avg(windspeed) AS windspeed,
             avg(demand) AS demand FROM clean GROUP BY 1, 2),
spine AS (SELECT b.city_id, CAST(s.m AS DATE) AS m
          FROM (SELECT city_id, min(m) AS lo, max(m) AS hi FROM g GROUP BY 1) b,
          LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS m) s)
SELECT spine.city_id, last_day(spine.m) AS month_end, coalesce(g.n, 0) AS n, g.temp, g.temp_feel, g.humidity,
       g.windspeed, g.demand
FROM spine LEFT JOIN g ON spine.city_id = g.city_id AND spine.m = g.m
"""

CITY_WEEKLY_RESAMPLE_SQL = _CLEAN_CTE + """,
g AS (SELECT city_id, CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS w, count(*) AS n, avg(demand) AS demand
      FROM clean GROUP BY 1, 2),
spine AS (SELECT b.city_id, CAST(s.w AS DATE) AS w
          FROM (SELECT city_id, min(w) AS lo, max(w) AS hi FROM g GROUP BY 1) b,
          LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 7 DAY)) AS w) s)
SELECT spine.city_id, spine.w AS week_end, coalesce(g.n, 0) AS n, g.demand
FROM spine LEFT JOIN g ON spine.city_id = g.city_id AND spine.w = g.w
"""


# --------------------------------------------------------- anomalies

ANOMALY_Z = 3.0


def demand_anomalies_of(clean_df: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Readings whose demand departs from their station's weekday-and-hour profile by more than ``z`` deviations.

    The profile (mean and population deviation per station, weekday and hour)
    is one partial aggregation; it is joined back on its key, where adaptive
    execution splits a key that holds a large share of the rows.
    """
    keyed = clean_df.select("id", "station_id", "ts", "demand", F.dayofweek("ts").alias("_dow"),
                            hour_of_day("ts").alias("_hour"))
    profile = keyed.groupBy("station_id", "_dow", "_hour").agg(
        F.count(F.lit(1)).alias("n_profile"), F.avg("demand").alias("profile_mean"),
        F.stddev_pop("demand").alias("profile_sd"))
    scored = keyed.join(profile, ["station_id", "_dow", "_hour"])
    score = (F.col("demand") - F.col("profile_mean")) / F.col("profile_sd")
    scored = scored.where(F.col("profile_sd") > 0).withColumn("z", score)
    return scored.where(F.abs(F.col("z")) > F.lit(z)).select(
        "id", "station_id", "ts", "demand", "n_profile", "profile_mean", "profile_sd", "z")


def station_demand_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings more than three deviations from their station's weekday-and-hour mean demand."""
    return demand_anomalies_of(clean_rows(spark, root))

STATION_DEMAND_ANOMALIES_SQL = _CLEAN_CTE + """,
k AS (SELECT id, station_id, ts, demand, isodow(ts) AS dow, hour(ts) AS hr FROM clean),
p AS (SELECT station_id, dow, hr, count(*) AS n_profile, avg(demand) AS profile_mean,
             stddev_pop(demand) AS profile_sd FROM k GROUP BY 1, 2, 3)
SELECT id, station_id, ts, demand, n_profile, profile_mean, profile_sd,
       (demand - profile_mean) / profile_sd AS z
FROM k JOIN p USING (station_id, dow, hr)
WHERE profile_sd > 0 AND abs((demand - profile_mean) / profile_sd) > 3.0
"""
