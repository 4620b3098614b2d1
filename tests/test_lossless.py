"""No reading is lost or stays behind: tables of several files, later deliveries, stops and corrections."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from demandlake.functions.timestamps import parse_hour
from demandlake.operators.significance import significance
from demandlake.plans.corrections import merge_uploads
from demandlake.plans.quality import describe_readings_schema
from demandlake.sources.schemas import READINGS_SCHEMA, SCHEMAS
from demandlake.streaming.aggregates import stream_daily_peak
from demandlake.streaming.feed import FeedPaths, apply_batch, batch_changes, change_log, stream_ingest_readings, write_changes
from demandlake.streaming.peaks import read_daily_peaks


def _reading(number, hour, received, demand=1.0):
    return (number, 1, 1, hour, "winter", "No", "Yes", "clear", 1.0, 1.0, 1.0, 1.0, demand, dt.datetime(2017, received, 1))


def _readings(spark, *rows):
    return spark.createDataFrame([_reading(*row) for row in rows], READINGS_SCHEMA)


def test_a_table_of_several_files_streams_whole(spark, small_root, fresh_dir):
    whole = spark.read.schema(READINGS_SCHEMA).parquet(os.path.join(small_root, "readings.parquet"))
    whole.repartition(3).write.parquet(os.path.join(fresh_dir, "readings.parquet"))
    assert stream_ingest_readings(spark, fresh_dir).count() == whole.select("id").distinct().count()
    assert stream_daily_peak(spark, fresh_dir).exceptAll(stream_daily_peak(spark, small_root)).isEmpty()


def test_readings_delivered_later_reach_the_curated_table(spark, fresh_dir):
    target, ledger = os.path.join(fresh_dir, "curated"), os.path.join(fresh_dir, "ledger")
    lines = spark.createDataFrame([], SCHEMAS["upload_lines"])
    first = [(1, "2017-01-01 00:00:00", 1)]
    later = [*first, (2, "2017-01-01 01:00:00", 1), (3, "2017-02-01 00:00:00", 2), (1, "2017-01-01 00:00:00", 3, 9.0)]
    merge_uploads(spark, _readings(spark, *first), lines, target, ledger)
    for _ in range(2):
        merged = merge_uploads(spark, _readings(spark, *later), lines, target, ledger)
        assert {r.id: r.demand for r in merged.collect()} == {1: 9.0, 2: 1.0, 3: 1.0}


def test_older_readings_delivered_later_reach_the_curated_table_too(spark, fresh_dir):
    target, ledger = os.path.join(fresh_dir, "curated"), os.path.join(fresh_dir, "ledger")
    lines = spark.createDataFrame([], SCHEMAS["upload_lines"])
    assert merge_uploads(spark, _readings(spark), lines, target, ledger).collect() == []
    merge_uploads(spark, _readings(spark, (1, "2017-01-01 00:00:00", 9)), lines, target, ledger)
    older = _readings(spark, (2, "2017-01-01 01:00:00", 1), (1, "2017-01-01 00:00:00", 2, 5.0))
    merged = merge_uploads(spark, older, lines, target, ledger)
    assert {r.id: r.demand for r in merged.collect()} == {1: 1.0, 2: 1.0}


def test_a_batch_that_stopped_within_its_change_log_is_finished(spark, fresh_dir):
    rows = _readings(spark, (1, "2017-03-05 00:00:00", 5), (2, "2017-04-05 00:00:00", 5))
    paths = FeedPaths.under(fresh_dir)
    march = batch_changes(spark, rows, paths.current).where("month(ts) = 3").withColumn("batch_id", F.lit(0).cast("long"))
    march.withColumn("month", F.trunc(F.to_date("ts"), "month")).write.partitionBy("batch_id", "month").parquet(paths.changes)
    apply_batch(spark, rows, 0, paths)
    assert sorted(r.id for r in change_log(spark, paths).collect()) == [1, 2]
    write_changes(batch_changes(spark, rows.limit(0), paths.current), 1, paths.changes)  # an empty batch is complete too


def test_a_day_that_loses_its_only_reading_has_no_peak(spark, fresh_dir):
    paths = FeedPaths.under(fresh_dir)
    apply_batch(spark, _readings(spark, (1, "2017-03-05 00:00:00", 5)), 0, paths)
    apply_batch(spark, _readings(spark, (1, "2017-04-05 00:00:00", 6)), 1, paths)
    assert [str(r.day) for r in read_daily_peaks(spark, paths.peaks).collect()] == ["2017-04-05"]
    apply_batch(spark, _readings(spark, (2, "2017-03-05 00:00:00", 7)), 2, paths)
    assert sorted(str(r.day) for r in read_daily_peaks(spark, paths.peaks).collect()) == ["2017-03-05", "2017-04-05"]


def test_every_tested_column_has_its_row(spark):
    rows = [(1.0, None, 1.0), (2.0, None, 3.0), (3.0, None, 2.0)]
    frame = spark.createDataFrame(rows, "temp double, weather string, demand double")
    found = {r.column_name: r for r in significance(frame, ["temp"], ["weather"], "demand").collect()}
    assert (found["weather"].n, found["weather"].statistic, found["weather"].p_value) == (0, None, None)
    assert found["temp"].n == 3
    assert {r.n for r in significance(frame.limit(0), ["temp"], ["weather"], "demand").collect()} == {0}
    keyed = significance(frame.withColumn("city_id", F.lit(1)), ["temp"], ["weather"], "demand", keys=["city_id"])
    assert sorted(r.column_name for r in keyed.collect()) == ["temp", "weather"]


def test_white_space_around_hours_and_stored_schemas(spark, fresh_dir):
    frame = spark.createDataFrame([("\t2017-01-01 05:00:00\r\n",), ("2017-01-01\t05:00:00",)], "h string")
    assert [r[0] for r in frame.select(parse_hour("h")).collect()] == [dt.datetime(2017, 1, 1, 5), None]
    spark.range(1).write.parquet(os.path.join(fresh_dir, "readings.parquet"))
    assert [tuple(r) for r in describe_readings_schema(spark, fresh_dir).collect()] == [(1, "id", "bigint")]
