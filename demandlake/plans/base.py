"""The row sets most jobs start from.

*Current readings* keep, per reading id, the version with the latest
``received_at``. *Valid* rows are current readings whose delivered hour text
is a real ``yyyy-MM-dd HH:mm:ss``; the parsed value is ``ts``. *Report rows*
are valid rows inside one calendar year. NaN measures count as NULL wherever
a statistic is taken.

Callers pass the columns they need, so the scan reads only those and the
version shuffle stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.timestamps import in_year, parse_hour
from demandlake.operators.versions import latest_versions, spread
from demandlake.sources.schemas import MEASURES, READINGS_SCHEMA
from demandlake.sources.tables import read_table

ALL_READING_COLUMNS = tuple(READINGS_SCHEMA.fieldNames())


def current_readings(readings: DataFrame, columns: Sequence[str] = ALL_READING_COLUMNS) -> DataFrame:
    """Latest version per id, restricted to ``columns`` (id and received_at are added)."""
    cols = list(dict.fromkeys(["id", "received_at", *columns]))
    return latest_versions(spread(readings.select(*cols), "id"), "id", "received_at")


def valid_rows(readings: DataFrame, columns: Sequence[str] = ALL_READING_COLUMNS,
               nan_as_null: bool = True) -> DataFrame:
    """Current readings with a valid hour, parsed as ``ts``; NaN measures as NULL."""
    cols = list(dict.fromkeys(["timestamp", *columns]))
    cur = current_readings(readings, cols).withColumn("ts", parse_hour("timestamp")).where(F.col("ts").isNotNull())
    if nan_as_null:
        cur = cur.withColumns({m: F.nanvl(F.col(m), F.lit(None).cast("double")) for m in MEASURES if m in cur.columns})
    return cur


def report_rows(readings: DataFrame, year: int, columns: Sequence[str] = ALL_READING_COLUMNS) -> DataFrame:
    """Valid rows whose hour lies in ``year``."""
    return valid_rows(readings, columns).where(in_year("ts", year))


def report_rows_from_current(current: DataFrame, year: int, columns: Sequence[str] = ALL_READING_COLUMNS) -> DataFrame:
    """Report rows of ``year`` from a table that already holds one current version per id.

    The current table kept by the stream ingestion (or the curated table of
    the corrections job) makes every report skip the per-id version shuffle:
    only the parse and the year filter remain.
    """
    cols = list(dict.fromkeys(["timestamp", *columns]))
    rows = current.select(*cols).withColumn("ts", parse_hour("timestamp")).where(F.col("ts").isNotNull())
    rows = rows.withColumns({m: F.nanvl(F.col(m), F.lit(None).cast("double")) for m in MEASURES if m in rows.columns})
    return rows.where(in_year("ts", year))


def load_report_rows(spark: SparkSession, root: str, year: int, columns: Sequence[str]) -> DataFrame:
    return report_rows(read_table(spark, root, "readings"), year, columns)


# DuckDB text of the same row sets, shared by the SQL texts that check the jobs.
# `readings` is a view of the readings table.
CURRENT_READINGS_SQL = """
cur AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)"""

VALID_ROWS_SQL = CURRENT_READINGS_SQL + """,
parsed AS (
  SELECT * REPLACE (
           CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
           CASE WHEN isnan(temp_feel) THEN NULL ELSE temp_feel END AS temp_feel,
           CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
           CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed),
         CASE WHEN regexp_full_match(trim(timestamp), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts
  FROM cur
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL)"""


def report_rows_sql(year: int = 2017) -> str:
    return VALID_ROWS_SQL + f""",
rep AS (
  SELECT *,
         CASE WHEN temp_feel < 10 THEN 'Cold'
              WHEN temp_feel >= 10 AND temp_feel <= 25 THEN 'Mild'
              WHEN temp_feel > 25 THEN 'Hot' END AS temp_category
  FROM valid
  WHERE ts >= TIMESTAMP '{year:04d}-01-01' AND ts < TIMESTAMP '{year + 1:04d}-01-01'
)"""
