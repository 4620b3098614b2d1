"""CSV loads, monthly deliveries and rewritten tables: every value survives, and so does every stop."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from demandlake.operators.upsert import read_table_rows
from demandlake.plans import loading
from demandlake.plans.quality import same_rows
from demandlake.sources.schemas import READINGS_SCHEMA
from demandlake.sources.tables import nan_measures_to_null, open_table, read_csv, read_table, write_csv, write_table
from tests.oracle import assert_same_rows, duck

NAMES = READINGS_SCHEMA.fieldNames()


def _odd_texts(spark):
    """Made-up readings whose texts hold everything that CSV files treat specially."""
    texts = [" two  spaces ", "a,b", '"', 'say "hi", twice', "line\nbreak", "cr\r\nlf", "\r", "é ü 😀", "\\", '\\"', "#", "NULL", "id", " ", "'", "a\tb", None, ""]
    rows = [(i, 1, 1, text, "winter", "No", "Yes", text, 0.1 + i, 1e-300, float("nan"), -0.0, 1 / 3, dt.datetime(2017, 1, 1, 0, 0, 0, i)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


@pytest.mark.parametrize("files", [1, 5])
def test_csv_keeps_every_value(spark, fresh_dir, files):
    path = os.path.join(fresh_dir, "csv")
    rows = _odd_texts(spark)
    write_csv(rows.repartition(files), path)
    for _ in range(2):
        stored = loading.load_readings_csv(spark, path, "t_csv")
    wanted = nan_measures_to_null(rows).replace("", None, ["timestamp", "weather"])
    assert stored.schema == READINGS_SCHEMA
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, wanted.collect()))


def test_csv_of_the_odd_table(spark, odd_root, fresh_dir):
    path = os.path.join(fresh_dir, "csv")
    write_csv(nan_measures_to_null(read_table(spark, odd_root, "readings")), path)
    assert_same_rows(map(tuple, loading.load_readings_csv(spark, path, "t_csv").collect()), duck(odd_root).sql(loading.LOAD_READINGS_CSV_SQL).fetchall())


def test_csv_that_does_not_fit_stops_the_load(spark, fresh_dir):
    path = os.path.join(fresh_dir, "readings.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(",".join(NAMES) + "\n" + "one" + "," * 13 + "\n")
    with pytest.raises(Exception, match="MALFORMED|CAST|one"):
        loading.load_readings_csv(spark, path, "t_csv_bad").collect()


def test_moved_temperatures_give_back_the_table(spark, odd_root):
    for _ in range(2):
        stored = loading.replace_stored_readings(spark, odd_root, "t_stored", "t_temperature")
        assert_same_rows(map(tuple, stored.collect()), duck(odd_root).sql(loading.REPLACE_STORED_READINGS_SQL).fetchall())
        joined = stored.join(open_table(spark, "t_temperature").drop("temp_category"), "id").select(*NAMES)
        first = nan_measures_to_null(loading.current_readings(read_table(spark, odd_root, "readings")).select(*NAMES))
        assert same_rows(joined, first)
    assert same_rows(loading.move_temperatures(spark, "t_stored", "t_temperature"), stored)  # nothing left to move


def test_a_stop_between_both_tables_loses_no_temperature(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 5.0, 4.0, 2.0), (2, None, 30.0, 1.0)], "id long, temp double, temp_feel double, demand double")
    write_table(rows, "t_halfway")
    store = loading.write_table

    def stop_at_second(df, name):
        if name == "t_halfway":
            raise RuntimeError("stopped")
        return store(df, name)

    monkeypatch.setattr(loading, "write_table", stop_at_second)
    with pytest.raises(RuntimeError):
        loading.move_temperatures(spark, "t_halfway", "t_halfway_temperature")
    assert same_rows(open_table(spark, "t_halfway"), rows)
    monkeypatch.undo()
    assert sorted(map(tuple, loading.move_temperatures(spark, "t_halfway", "t_halfway_temperature").collect())) == [(1, 2.0, "Cold"), (2, 1.0, "Hot")]
    assert same_rows(open_table(spark, "t_halfway_temperature").drop("temp_category"), rows.drop("demand"))


def test_monthly_loads(spark, odd_root, fresh_dir, monkeypatch):
    target = os.path.join(fresh_dir, "kept")
    wanted = duck(odd_root).sql(loading.MONTHLY_FEED_LOADS_SQL).fetchall()
    merged, upsert = [], loading.upsert

    def stopping(spark, path, rows, *args, **kwargs):
        upsert(spark, path, rows, *args, **kwargs)
        merged.append(path)
        if len(merged) == 4:
            raise RuntimeError("stopped")  # merged, but not yet noted

    monkeypatch.setattr(loading, "upsert", stopping)
    with pytest.raises(RuntimeError):
        loading.monthly_feed_loads(spark, odd_root, target, block_size=1000)
    assert_same_rows(map(tuple, loading.monthly_feed_loads(spark, odd_root, target, block_size=1000).collect()), wanted)
    assert len(merged) == len(wanted) + 1
    readings = read_table(spark, odd_root, "readings")
    kept = loading.current_readings(readings).select(*NAMES)
    assert same_rows(read_table_rows(spark, target).select(*NAMES), kept)

    # An old delivery once more, and a run with nothing new.
    month = wanted[2][0]
    loading.merge_delivery(spark, readings.where(F.trunc("received_at", "month") == F.lit(month)), month, target, 1000)
    assert same_rows(read_table_rows(spark, target).select(*NAMES), kept)
    assert_same_rows(map(tuple, loading.monthly_feed_loads(spark, odd_root, target).collect()), wanted)
    assert len(merged) == len(wanted) + 2


def test_csv_files_are_bounded(spark, fresh_dir):
    path = os.path.join(fresh_dir, "csv")
    write_csv(spark.range(1000).coalesce(1), path, rows_per_file=100)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 10
    assert read_csv(spark, path, "id long").count() == 1000


def test_monthly_loads_leave_old_months_where_they_are(spark, fresh_dir):
    """Made-up readings, 100,000 a month with rising ids."""
    month = F.floor(F.col("id") / 100_000).cast("int")
    rows = spark.range(400_000).withColumn("received_at", F.add_months(F.lit("2017-01-01"), month).cast("timestamp_ntz"))
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(1).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA])
    rows.write.parquet(os.path.join(fresh_dir, "readings.parquet"))
    target = os.path.join(fresh_dir, "kept")
    assert [r.n_new for r in loading.monthly_feed_loads(spark, fresh_dir, target).collect()] == [100_000] * 4
    assert spark.read.parquet(target).count() < 2 * 400_000  # all that was ever written


def test_each_monthly_load_reads_only_its_own_rows(spark, fresh_dir, monkeypatch):
    """Made-up readings with missing texts and measures, copies, and versions in one month and in several."""
    def reading(key, month, day, text):
        return (key, 1, 1, text, text, "No", "Yes", text, None, float("nan"), 1.0, None, float(day), dt.datetime(2017, month, day))

    versions = [(1, 1, 1, None), (2, 1, 2, "a"), (2, 1, 2, "a"), (2, 1, 3, "b"), (1, 3, 1, "c"), (3, 3, 1, ""), (2, 4, 1, None)]
    spark.createDataFrame([reading(*v) for v in versions], READINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(fresh_dir, "readings.parquet"))
    target, read, upsert = os.path.join(fresh_dir, "kept"), [], loading.upsert

    def noting(spark, path, rows, *args, **kwargs):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        read.append(re.findall(r"PartitionFilters: \[.*load_month#\d+ = (\S+)\)\]", plan))
        upsert(spark, path, rows, *args, **kwargs)

    monkeypatch.setattr(loading, "upsert", noting)
    before = spark.conf.get(loading.OPEN_FILES)
    report = sorted(map(tuple, loading.monthly_feed_loads(spark, fresh_dir, target).collect()))
    assert [row[1:] for row in report] == [(4, 2, 0, 2), (2, 1, 1, 3), (1, 0, 1, 3)]
    assert read == [["2017-01-01"], ["2017-03-01"], ["2017-04-01"]]
    kept = {row.id: (row.received_at.month, row.weather) for row in read_table_rows(spark, target).collect()}
    assert kept == {1: (3, "c"), 2: (4, None), 3: (3, "")}
    assert spark.conf.get(loading.OPEN_FILES) == before
    assert not [name for name in os.listdir(spark.conf.get("spark.checkpoint.dir")) if name.startswith("deliveries")]


def test_no_readings_make_no_loads(spark, fresh_dir):
    spark.createDataFrame([], READINGS_SCHEMA).write.parquet(os.path.join(fresh_dir, "readings.parquet"))
    assert loading.monthly_feed_loads(spark, fresh_dir, os.path.join(fresh_dir, "kept")).collect() == []
