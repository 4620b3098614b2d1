"""A write that stops at any moment leaves the stored table as it was."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from demandlake.operators.upsert import read_table_rows, upsert
from demandlake.sources.tables import open_table, table_location, write_table
from demandlake.sources.versions import newest_folder, read_parts, replace_parts, replace_whole


def failing(spark, bad):
    """Rows of which one can't be computed, so that the write stops when other tasks have written theirs."""
    return spark.range(0, 8, 1, 4).select("id", F.when(F.col("id") == bad, F.raise_error(F.lit("stopped"))).otherwise(F.col("id") % 2).alias("part"))


def test_parts_survive_stopped_writes(spark, fresh_dir):
    path = os.path.join(fresh_dir, "table")
    assert read_parts(spark, path) is None
    with pytest.raises(Exception, match="stopped"):
        replace_parts(failing(spark, 7), path, "part")
    assert read_parts(spark, path) is None
    replace_parts(spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "v int, part int"), path, "part")
    with pytest.raises(Exception, match="stopped"):
        replace_parts(failing(spark, 7), path, "part")
    # All files of a write are there, but not yet the marker that follows them.
    replace_parts(spark.createDataFrame([(9, 1)], "v int, part int"), path, "part")
    os.remove(os.path.join(path, "write=4", "_SUCCESS"))
    assert sorted(map(tuple, read_parts(spark, path).collect())) == [(1, 0), (2, 1), (3, 2)]
    rows = read_parts(spark, path)
    replace_parts(rows.where("part = 1").withColumn("v", rows.v + 5), path, "part")  # reads what it replaces
    assert sorted(map(tuple, read_parts(spark, path).collect())) == [(1, 0), (3, 2), (7, 1)]


def test_every_stage_of_a_whole_replacement(spark, fresh_dir):
    """Copies of the folder as a stop would leave it, file by file, hold the old rows until all new ones are there."""
    path = os.path.join(fresh_dir, "table")
    replace_whole(spark.range(3), path)
    folder = replace_whole(spark.range(10, 30, 1, 3), path)
    files = sorted(os.listdir(folder), key=lambda name: name == "_SUCCESS")
    for n in range(len(files) + 1):
        stopped = os.path.join(fresh_dir, f"stopped-{n}")
        shutil.copytree(os.path.join(path, "write=1"), os.path.join(stopped, "write=1"))
        os.makedirs(os.path.join(stopped, "write=2"))
        for name in files[:n]:
            shutil.copy(os.path.join(folder, name), os.path.join(stopped, "write=2", name))
        found = spark.read.parquet(newest_folder(spark, stopped)).count()
        assert found == (20 if n == len(files) else 3)


def test_named_tables_survive_stops(spark):
    write_table(spark.range(4), "t_stopped")
    with pytest.raises(Exception, match="stopped"):
        write_table(failing(spark, 7), "t_stopped")
    assert spark.table("t_stopped").count() == 4
    replace_whole(spark.range(6), table_location(spark, "t_stopped"))  # stopped before the name was switched
    assert spark.table("t_stopped").count() == 4
    assert open_table(spark, "t_stopped").count() == 6
    assert write_table(spark.table("t_stopped").selectExpr("id + 1 as other"), "t_stopped").columns == ["other"]
    with pytest.raises(ValueError):
        open_table(spark, "t_never_written")


def test_upsert_stopped_halfway_is_finished_by_the_next(spark, fresh_dir):
    path = os.path.join(fresh_dir, "table")
    order = [F.col("part").desc()]
    upsert(spark, path, spark.createDataFrame([(i, 0) for i in range(8)], "id long, part long"), "id", order, block_size=2)
    with pytest.raises(Exception, match="stopped"):
        upsert(spark, path, failing(spark, 5), "id", order, block_size=2)
    assert [tuple(r) for r in read_table_rows(spark, path).orderBy("id").collect()] == [(i, 0) for i in range(8)]
    upsert(spark, path, failing(spark, 99), "id", order, block_size=2)
    assert [tuple(r) for r in read_table_rows(spark, path).orderBy("id").collect()] == [(i, i % 2) for i in range(8)]
