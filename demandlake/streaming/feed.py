"""Structured Streaming ingestion of the readings feed.

The feed is a folder of Parquet files that grows as readings arrive. One
streaming query reads it with the declared schema and, per micro-batch
(``foreachBatch``):

1. keeps the latest version of each id within the batch (exact replays
   collapse; NaN measures become NULL);
2. looks up the current version of those ids in the *current* table (only the
   id blocks the batch touches are read, with a pruned scan);
3. writes the batch's *changes* -- for every id whose version advanced, the
   old version with sign -1 (if there was one) and the new one with sign +1 --
   as one partition of the change log, keyed by batch id (and by month);
4. upserts the new versions into the current table (see
   :mod:`operators.upsert`);
5. updates the kept aggregates for the months the batch touched: daily
   peaks (:mod:`streaming.peaks`) and hourly and weekly demand per city
   (:mod:`streaming.sums`).

Progress is recorded durably in the checkpoint folder. A micro-batch that is
replayed after a stop finds the marker of its complete change-log partition
and only repeats the idempotent upsert, so nothing is counted twice; a batch
that wrote none or only some of its changes recomputes them from the
unchanged current table, so nothing is lost. Late rows are never dropped: a correction that
arrives weeks later simply advances its id's version.

Sums of signed contributions are linear, so a kept aggregate is the sum of
its per-batch deltas whatever the batch boundaries, and a correction removes
the earlier version's contribution exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.labels import no_nan
from demandlake.functions.timestamps import parse_hour, week_end
from demandlake.operators.upsert import (
    BLOCK_COLUMN, DEFAULT_BLOCK_SIZE, read_blocks, read_table_rows, touched_rows, upsert,
)
from demandlake.operators.versions import latest_versions
from demandlake.session import run_scoped_path
from demandlake.sources.schemas import MEASURES, READINGS_SCHEMA
from demandlake.sources.versions import read_folder
from demandlake.streaming.peaks import update_daily_peaks
from demandlake.streaming.sums import update_sums

READING_COLUMNS = READINGS_SCHEMA.fieldNames()

# Files of the feed folded at once: bounds a micro-batch when a long history is read for the first time.
FILES_PER_BATCH = 1000

CHANGE_COLUMNS = ["sign", "id", "station_id", "city_id", "ts", "demand", "received_at"]


@dataclass(frozen=True)
class FeedPaths:
    """Where one ingestion keeps its state; all in storage shared by the cluster."""

    current: str
    changes: str
    checkpoint: str
    peaks: str
    hourly: str
    weekly: str

    @staticmethod
    def under(base: str) -> FeedPaths:
        base = base.rstrip("/")
        return FeedPaths(f"{base}/current", f"{base}/changes", f"{base}/checkpoint", f"{base}/daily_peaks",
                         f"{base}/city_hourly", f"{base}/city_weekly")


def hourly_keys() -> dict:
    return {"city_id": F.col("city_id"), "ts": F.col("ts")}


def weekly_keys() -> dict:
    return {"city_id": F.col("city_id"), "week_end": week_end("ts")}


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of readings rows with the declared schema."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_written(spark: SparkSession, changes: str, batch_id: int) -> bool:
    """Whether all changes of a batch are in the log; a marker is written after the last of them."""
    done = read_folder(spark, f"{changes}_complete")
    return done is not None and not done.where(F.col("batch_id") == F.lit(batch_id)).isEmpty()


def batch_changes(spark: SparkSession, batch: DataFrame, current: str,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Signed contributions of one deduplicated batch against the current table."""
    def contribution(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.lit(sign).alias("sign"), "id", "station_id", "city_id",
                         parse_hour("timestamp").alias("ts"), "demand", "received_at")

    existing = read_blocks(spark, current)
    if existing is None:
        return contribution(batch, 1)
    old = touched_rows(existing, batch, "id", block_size).drop(BLOCK_COLUMN)
    old = old.join(batch.select("id"), "id", "left_semi")
    pair = batch.alias("n").join(old.alias("o"), "id", "left")
    advanced = F.col("o.received_at").isNull() | (F.col("n.received_at") > F.col("o.received_at"))
    changed = pair.where(advanced)
    new_rows = changed.select("id", *[F.col(f"n.{c}").alias(c) for c in READING_COLUMNS if c != "id"])
    old_rows = changed.where(F.col("o.received_at").isNotNull()).select(
        "id", *[F.col(f"o.{c}").alias(c) for c in READING_COLUMNS if c != "id"])
    return contribution(old_rows, -1).unionByName(contribution(new_rows, 1))


def write_changes(changes: DataFrame, batch_id: int, path: str) -> None:
    """Write one batch's signed contributions as its partition of the change log (by batch and month)."""
    out = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
    # No repartition by month: a batch touches few months, and the current month
    # holds most of a batch's rows, so each task writes its own file per month.
    out = out.withColumn("month", F.trunc(F.to_date("ts"), "month"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "month").parquet(path))
    out.sparkSession.range(batch_id, batch_id + 1, 1, 1).toDF("batch_id").write.mode("append").parquet(f"{path}_complete")


def apply_batch(spark: SparkSession, rows: DataFrame, batch_id: int, paths: FeedPaths,
                block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Fold one micro-batch into the change log, the current table and the daily peaks (replay-safe)."""
    # Exchanged first: else every task would sort all rows of its files to drop the few that a newer version replaces.
    batch = latest_versions(rows.repartition("id"), "id", "received_at")
    batch = batch.withColumns({m: no_nan(m) for m in MEASURES}).select(*READING_COLUMNS)
    batch = batch.persist()
    try:
        if not _batch_written(spark, paths.changes, batch_id):
            write_changes(batch_changes(spark, batch, paths.current, block_size), batch_id, paths.changes)
        upsert(spark, paths.current, batch, "id", [F.col("received_at").desc()], block_size)
        log = read_folder(spark, paths.changes)
        if log is not None:
            update_daily_peaks(spark, log, batch_id, paths.peaks)
            update_sums(spark, log, batch_id, paths.hourly, hourly_keys(), F.trunc(F.to_date("ts"), "month"))
            update_sums(spark, log, batch_id, paths.weekly, weekly_keys(), F.trunc("week_end", "month"))
    finally:
        batch.unpersist()


def run_ingestion(spark: SparkSession, source: str, paths: FeedPaths, max_files_per_trigger: int | None = None,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Process every file now in ``source`` in micro-batches, then stop.

    Call again to pick up files that arrived since; the checkpoint makes the
    query continue where it stopped.
    """
    stream = readings_stream(spark, source, max_files_per_trigger)

    def each(rows: DataFrame, batch_id: int) -> None:
        apply_batch(spark, rows, batch_id, paths, block_size)

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The latest version of every ingested reading id."""
    rows = read_table_rows(spark, paths.current)
    if rows is None:
        return spark.createDataFrame([], READINGS_SCHEMA)
    return rows.select(*READING_COLUMNS)


def change_log(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The signed contributions of every processed micro-batch."""
    log = read_folder(spark, paths.changes)
    if log is None:
        schema = ("sign int, id bigint, station_id bigint, city_id bigint, ts timestamp_ntz, demand double, "
                  "received_at timestamp_ntz, batch_id bigint, month date")
        return spark.createDataFrame([], schema)
    return log


def ingest_feed(spark: SparkSession, root: str, base: str | None = None) -> FeedPaths:
    """Stream the readings of a data root (its ``readings.parquet``) into a fresh state folder."""
    paths = FeedPaths.under(base or run_scoped_path(spark, "readings-feed"))
    # The pattern matches the table itself, so a folder of part files is read as well as a single file.
    run_ingestion(spark, f"{root.rstrip('/')}/readings[.]parquet", paths, max_files_per_trigger=FILES_PER_BATCH)
    return paths


def stream_ingest_readings(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Ingest the readings feed as a stream into a table of the latest version of each reading."""
    return current_table(spark, ingest_feed(spark, root, base))


# ---------------------------------------------------- reference SQL (DuckDB)
# The same table computed in one batch over the `readings` view.

STREAM_INGEST_READINGS_SQL = """
SELECT id, station_id, city_id, timestamp, season, holiday, workingday, weather,
       CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
       CASE WHEN isnan(temp_feel) THEN NULL ELSE temp_feel END AS temp_feel,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed,
       demand, received_at
FROM readings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
"""
