"""The streamed readings table and stream aggregates equal their batch versions.

The feed is cut into several files by arrival time (a made-up split of the
odd test table), streamed in two sessions of micro-batches with a stop in
between, and one micro-batch is replayed as after a failure.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from demandlake.streaming import feed
from demandlake.streaming.aggregates import daily_peak, hourly_demand, weekly_demand
from demandlake.streaming.feed import (
    STREAM_INGEST_READINGS_SQL, FeedPaths, apply_batch, change_log, current_table, run_ingestion,
)
from demandlake.streaming.aggregates import (
    STREAM_CITY_HOURLY_DEMAND_SQL, STREAM_CITY_WEEKLY_DEMAND_SQL, STREAM_DAILY_PEAK_SQL,
)
from demandlake.streaming.peaks import read_daily_peaks
from demandlake.streaming.sums import read_means
from tests.oracle import assert_same_rows, duck


def _write_feed_files(root: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(root, "readings.parquet"))
    table = table.sort_by("received_at")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path)
    assert pc.sum(pc.is_null(table["id"])).as_py() == 0
    return paths


def test_stream_with_stop_and_restart_equals_batch(spark, odd_root, fresh_dir):
    source = os.path.join(fresh_dir, "feed")
    staging = os.path.join(fresh_dir, "later")
    os.makedirs(source)
    os.makedirs(staging)
    files = _write_feed_files(odd_root, staging, 5)
    paths = FeedPaths.under(os.path.join(fresh_dir, "state"))
    for f in files[:2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    run_ingestion(spark, source, paths, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    run_ingestion(spark, source, paths, max_files_per_trigger=1)

    con = duck(odd_root)
    assert_same_rows([tuple(r) for r in current_table(spark, paths).collect()],
                     con.sql(STREAM_INGEST_READINGS_SQL).fetchall())
    log = change_log(spark, paths)
    assert log.select("batch_id").distinct().count() == 5
    assert_same_rows([tuple(r) for r in hourly_demand(log).collect()], con.sql(STREAM_CITY_HOURLY_DEMAND_SQL).fetchall())
    assert_same_rows([tuple(r) for r in weekly_demand(log).collect()], con.sql(STREAM_CITY_WEEKLY_DEMAND_SQL).fetchall())
    assert_same_rows([tuple(r) for r in daily_peak(current_table(spark, paths)).collect()],
                     con.sql(STREAM_DAILY_PEAK_SQL).fetchall())
    assert_same_rows([tuple(r) for r in read_daily_peaks(spark, paths.peaks).collect()],
                     con.sql(STREAM_DAILY_PEAK_SQL).fetchall())
    assert_same_rows(_kept_hourly(spark, paths), con.sql(STREAM_CITY_HOURLY_DEMAND_SQL).fetchall())
    assert_same_rows(_kept_weekly(spark, paths), con.sql(STREAM_CITY_WEEKLY_DEMAND_SQL).fetchall())


def _kept_hourly(spark, paths):
    rows = read_means(spark, paths.hourly, ["city_id", "ts"], "city_id bigint, ts timestamp_ntz, n bigint, a double",
                      "n", "avg_demand")
    return [tuple(r) for r in rows.collect()]


def _kept_weekly(spark, paths):
    rows = read_means(spark, paths.weekly, ["city_id", "week_end"], "city_id bigint, week_end date, n bigint, d double",
                      "n", "demand")
    return [tuple(r) for r in rows.collect()]


def test_replayed_batch_is_not_counted_twice(spark, odd_root, fresh_dir):
    paths = FeedPaths.under(fresh_dir)
    rows = spark.read.parquet(os.path.join(odd_root, "readings.parquet"))
    first = rows.where(F.col("received_at") < F.lit("2017-09-01").cast("timestamp_ntz"))
    second = rows.where(F.col("received_at") >= F.lit("2017-09-01").cast("timestamp_ntz"))
    apply_batch(spark, first, 0, paths)
    apply_batch(spark, second, 1, paths)
    before = sorted(tuple(r) for r in hourly_demand(change_log(spark, paths)).collect())
    kept_before = sorted(_kept_hourly(spark, paths))
    apply_batch(spark, second, 1, paths)
    after = sorted(tuple(r) for r in hourly_demand(change_log(spark, paths)).collect())
    assert before == after
    assert sorted(_kept_hourly(spark, paths)) == kept_before
    assert_same_rows(_kept_hourly(spark, paths), duck(odd_root).sql(STREAM_CITY_HOURLY_DEMAND_SQL).fetchall())
    assert_same_rows([tuple(r) for r in read_daily_peaks(spark, paths.peaks).collect()],
                     duck(odd_root).sql(STREAM_DAILY_PEAK_SQL).fetchall())
    assert_same_rows([tuple(r) for r in current_table(spark, paths).collect()],
                     duck(odd_root).sql(STREAM_INGEST_READINGS_SQL).fetchall())


def test_batch_that_stopped_after_its_change_log_is_finished_on_replay(spark, odd_root, fresh_dir):
    from demandlake.functions.labels import no_nan
    from demandlake.operators.versions import latest_versions
    from demandlake.sources.schemas import MEASURES
    from demandlake.streaming.feed import READING_COLUMNS, batch_changes, write_changes

    paths = FeedPaths.under(fresh_dir)
    rows = spark.read.parquet(os.path.join(odd_root, "readings.parquet"))
    cut = F.lit("2017-09-01").cast("timestamp_ntz")
    apply_batch(spark, rows.where(F.col("received_at") < cut), 0, paths)
    second = rows.where(F.col("received_at") >= cut)
    # Stop after the change log of batch 1 is written and before its upsert.
    batch = latest_versions(second).withColumns({m: no_nan(m) for m in MEASURES}).select(*READING_COLUMNS)
    write_changes(batch_changes(spark, batch, paths.current), 1, paths.changes)
    apply_batch(spark, second, 1, paths)
    con = duck(odd_root)
    assert_same_rows([tuple(r) for r in hourly_demand(change_log(spark, paths)).collect()],
                     con.sql(STREAM_CITY_HOURLY_DEMAND_SQL).fetchall())
    assert_same_rows(_kept_weekly(spark, paths), con.sql(STREAM_CITY_WEEKLY_DEMAND_SQL).fetchall())
    assert_same_rows([tuple(r) for r in current_table(spark, paths).collect()],
                     con.sql(STREAM_INGEST_READINGS_SQL).fetchall())


def test_versions_are_picked_after_the_exchange(spark, odd_root, fresh_dir, monkeypatch):
    """Tasks that read the feed do not sort it: they would hold all rows of their files."""
    plans = []
    monkeypatch.setattr(feed, "upsert", lambda spark, path, rows, *args: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    apply_batch(spark, spark.read.parquet(os.path.join(odd_root, "readings.parquet")), 0, FeedPaths.under(fresh_dir))
    before, _, reading = plans[0].rpartition("Exchange")
    assert "Sort" in before and "Sort" not in reading
