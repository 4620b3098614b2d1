"""Uploaded correction files: ingest, quarantine, and merge into the curated readings.

Operators upload CSV files of corrections and late readings. The jobs here
parse every line (see :mod:`sources.uploads`), keep the valid ones as typed
rows, set the invalid ones aside with the reason they failed, and merge the
valid rows into the curated readings table, one row per reading id.

Every job records what it has already done, so re-running it (after a stop,
or on uploads already seen) adds nothing twice:

* the parsed-rows and quarantine tables are appended per upload, skipping
  uploads already present;
* the curated table is upserted by id, latest version first, which is
  idempotent; a ledger of applied uploads lets a re-run skip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.labels import no_nan
from demandlake.functions.timestamps import parse_hour
from demandlake.operators.upsert import read_table_rows, upsert
from demandlake.plans.base import current_readings
from demandlake.session import run_scoped_path
from demandlake.sources.schemas import CATEGORICALS, MEASURES
from demandlake.sources.tables import read_table
from demandlake.sources.versions import read_folder
from demandlake.sources.uploads import PARSED_COLUMNS, parsed_uploads, quarantined_uploads

CURATED_COLUMNS = ["id", "station_id", "city_id", "ts", *CATEGORICALS, *MEASURES, "demand", "version_at", "source"]

# Version order of a reading id: latest version time first; on equal times an
# upload beats the feed, then the higher upload_id, then the higher line_no.
def version_order() -> list:
    return [
        F.col("version_at").desc(), F.col("source").desc(),
        F.col("upload_id").desc_nulls_last(), F.col("line_no").desc_nulls_last(),
    ]


def append_new_uploads(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the upload lines not yet in the table at ``path`` and return the whole table.

    Lines are told apart by upload and line number: a re-run adds no row twice
    and completes an upload of which a stopped run wrote only a part.
    """
    existing = read_folder(spark, path)
    new = rows if existing is None else rows.join(existing.select("upload_id", "line_no"), ["upload_id", "line_no"], "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def ingest_upload_files(spark: SparkSession, root: str, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Parse uploaded CSV files into typed reading rows; invalid lines go to quarantine.

    ``target`` and ``quarantine`` are folders of Parquet tables in shared
    storage; by default fresh folders under the session's checkpoint folder.
    """
    lines = read_table(spark, root, "upload_lines")
    target = target or run_scoped_path(spark, "upload-rows")
    quarantine = quarantine or run_scoped_path(spark, "upload-quarantine")
    append_new_uploads(spark, quarantined_uploads(lines), quarantine)
    return append_new_uploads(spark, parsed_uploads(lines), target).select(*PARSED_COLUMNS)


def upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank upload data line that fails validation, with the first failing check."""
    return quarantined_uploads(read_table(spark, root, "upload_lines"))


def feed_candidates(readings: DataFrame) -> DataFrame:
    """Feed rows as curated candidates, versioned at ``received_at``."""
    return readings.select(
        "id", "station_id", "city_id", parse_hour("timestamp").alias("ts"), *CATEGORICALS,
        *[no_nan(m).alias(m) for m in MEASURES], "demand",
        F.col("received_at").alias("version_at"), F.lit("feed").alias("source"),
        F.lit(None).cast("long").alias("upload_id"), F.lit(None).cast("int").alias("line_no"),
    )


def upload_candidates(parsed: DataFrame) -> DataFrame:
    """Parsed upload rows as curated candidates, versioned at the upload's ``uploaded_at``."""
    return parsed.select(
        "id", "station_id", "city_id", "ts", *CATEGORICALS, *MEASURES, "demand",
        F.col("uploaded_at").alias("version_at"), F.lit("upload").alias("source"), "upload_id", "line_no",
    )


def not_merged_yet(readings: DataFrame, curated: DataFrame | None) -> DataFrame:
    """Feed rows whose id the curated table lacks, or of which it holds an earlier version only.

    This is decided on ids and times alone; the other columns are read for the rows that remain.
    """
    if curated is None:
        return readings
    held = curated.select("id", F.col("version_at").alias("held"))
    missing = readings.select("id", "received_at").join(held, "id", "left").where("held is null or received_at > held")
    return readings.join(missing.select("id", "received_at").distinct(), ["id", "received_at"], "left_semi")


def merge_uploads(spark: SparkSession, readings: DataFrame, lines: DataFrame, target: str, ledger: str) -> DataFrame:
    """Upsert the feed rows that ``target`` lacks and every upload not in the ledger into ``target``.

    The ledger lists applied upload ids and is written after the upsert; a
    stop between the two makes the next run apply those uploads again, which
    the latest-version-wins merge absorbs.
    """
    arrived = not_merged_yet(readings, read_table_rows(spark, target))
    if not arrived.isEmpty():
        upsert(spark, target, feed_candidates(arrived), "id", version_order())
    parsed = parsed_uploads(lines)
    applied = read_folder(spark, ledger)
    pending = parsed if applied is None else parsed.join(applied, "upload_id", "left_anti")
    pending = pending.cache()
    if not pending.isEmpty():
        upsert(spark, target, upload_candidates(pending), "id", version_order())
        pending.select("upload_id").distinct().write.mode("append").parquet(ledger)
    pending.unpersist()
    curated = read_table_rows(spark, target)
    return feed_candidates(readings).limit(0) if curated is None else curated


def upsert_corrections(spark: SparkSession, root: str, target: str | None = None, ledger: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Merge valid uploaded corrections and late readings into the curated table, one row per id."""
    readings = read_table(spark, root, "readings")
    lines = read_table(spark, root, "upload_lines")
    target = target or run_scoped_path(spark, "curated-readings")
    ledger = ledger or f"{target.rstrip('/')}_applied_uploads"
    quarantine = quarantine or f"{target.rstrip('/')}_quarantine"
    append_new_uploads(spark, quarantined_uploads(lines), quarantine)
    return merge_uploads(spark, readings, lines, target, ledger).select(*CURATED_COLUMNS)


def correction_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: valid rows, how many revise a delivered reading and how many are new, and the demand shift.

    Revisions are compared with the current feed version of their reading;
    ``mean_abs_demand_change`` averages the absolute demand difference over
    them. Both sides are joined on the reading id after the feed is reduced
    to one version per id.
    """
    parsed = parsed_uploads(read_table(spark, root, "upload_lines"))
    feed = current_readings(read_table(spark, root, "readings"), ["demand"]).select(
        "id", F.col("demand").alias("feed_demand"))
    joined = parsed.join(feed, "id", "left")
    revised = F.col("feed_demand").isNotNull()
    return joined.groupBy("upload_id").agg(
        F.first("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(revised).alias("n_revisions"),
        F.count_if(~revised).alias("n_new"),
        F.avg(F.when(revised, F.abs(F.col("demand") - F.col("feed_demand")))).alias("mean_abs_demand_change"),
    )


# ---------------------------------------------------- reference SQL (DuckDB)
# `upload_lines` and `readings` are views of the tables. The line split here
# unwraps quoted fields first and then splits on every comma.

JUDGED_UPLOAD_LINES_SQL = r"""
l AS (
  SELECT upload_id, line_no, uploaded_at, regexp_replace(line, '\r$', '') AS line FROM upload_lines
),
d AS (SELECT * FROM l WHERE line_no <> 1 AND trim(line) <> ''),
s AS (
  SELECT *,
         length(regexp_replace(line, '"[^"]*"', '', 'g'))
           - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS n_fields,
         string_split(regexp_replace(line, '"([^"]*)"', '\1', 'g'), ',') AS f
  FROM d
),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?\d+') THEN try_cast(trim(f[1]) AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?\d+') THEN try_cast(trim(f[2]) AS BIGINT) END AS station_id,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?\d+') THEN try_cast(trim(f[3]) AS BIGINT) END AS city_id,
         CASE WHEN regexp_full_match(trim(f[4]), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(trim(f[4]) AS TIMESTAMP) END AS ts,
         nullif(trim(f[5]), '') AS season, nullif(trim(f[6]), '') AS holiday,
         nullif(trim(f[7]), '') AS workingday, nullif(trim(f[8]), '') AS weather,
         CASE WHEN regexp_full_match(trim(f[9]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(trim(f[9]) AS DOUBLE) END AS temp,
         CASE WHEN regexp_full_match(trim(f[10]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(trim(f[10]) AS DOUBLE) END AS temp_feel,
         CASE WHEN regexp_full_match(trim(f[11]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(trim(f[11]) AS DOUBLE) END AS humidity,
         CASE WHEN regexp_full_match(trim(f[12]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(trim(f[12]) AS DOUBLE) END AS windspeed,
         CASE WHEN regexp_full_match(trim(f[13]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(trim(f[13]) AS DOUBLE) END AS demand
  FROM s
),
j AS (
  SELECT *,
         CASE WHEN n_fields <> 13 THEN 'field_count'
              WHEN id IS NULL OR station_id IS NULL OR city_id IS NULL THEN 'bad_id'
              WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN (trim(f[9]) <> '' AND temp IS NULL) OR (trim(f[10]) <> '' AND temp_feel IS NULL)
                OR (trim(f[11]) <> '' AND humidity IS NULL) OR (trim(f[12]) <> '' AND windspeed IS NULL)
                THEN 'bad_measure'
              WHEN demand IS NULL OR demand < 0 THEN 'bad_demand' END AS reason
  FROM t
)"""

INGEST_UPLOAD_FILES_SQL = "WITH " + JUDGED_UPLOAD_LINES_SQL + """
SELECT upload_id, line_no, id, station_id, city_id, ts, season, holiday, workingday, weather,
       temp, temp_feel, humidity, windspeed, demand, uploaded_at
FROM j WHERE reason IS NULL
"""

UPLOAD_QUARANTINE_SQL = "WITH " + JUDGED_UPLOAD_LINES_SQL + """
SELECT upload_id, line_no, line, reason FROM j WHERE reason IS NOT NULL
"""

UPSERT_CORRECTIONS_SQL = "WITH " + JUDGED_UPLOAD_LINES_SQL + r""",
cand AS (
  SELECT id, station_id, city_id,
         CASE WHEN regexp_full_match(trim(timestamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts,
         season, holiday, workingday, weather,
         CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(temp_feel) THEN NULL ELSE temp_feel END AS temp_feel,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed,
         demand, received_at AS version_at, 'feed' AS source, 0 AS prio,
         CAST(NULL AS BIGINT) AS upload_id, CAST(NULL AS INTEGER) AS line_no
  FROM readings
  UNION ALL
  SELECT id, station_id, city_id, ts, season, holiday, workingday, weather, temp, temp_feel, humidity, windspeed,
         demand, uploaded_at, 'upload', 1, upload_id, line_no
  FROM j WHERE reason IS NULL
)
SELECT id, station_id, city_id, ts, season, holiday, workingday, weather, temp, temp_feel, humidity, windspeed,
       demand, version_at, source
FROM cand
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_at DESC, prio DESC, upload_id DESC NULLS LAST,
                                                line_no DESC NULLS LAST) = 1
"""

CORRECTION_IMPACT_REPORT_SQL = "WITH " + JUDGED_UPLOAD_LINES_SQL + """,
feed AS (SELECT id, demand AS feed_demand FROM readings
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
v AS (SELECT j.*, feed.feed_demand FROM j LEFT JOIN feed USING (id) WHERE j.reason IS NULL)
SELECT upload_id, any_value(uploaded_at) AS uploaded_at, count(*) AS n_rows,
       count_if(feed_demand IS NOT NULL) AS n_revisions, count_if(feed_demand IS NULL) AS n_new,
       avg(CASE WHEN feed_demand IS NOT NULL THEN abs(demand - feed_demand) END) AS mean_abs_demand_change
FROM v GROUP BY upload_id
"""
