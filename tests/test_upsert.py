"""Id-block upserts rewrite only the touched blocks and keep the latest version per id."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from demandlake.operators import upsert as upserts
from demandlake.operators.upsert import BLOCK_COLUMN, read_blocks, read_table_rows, touched_rows, upsert


def _files(spark, path):
    """Per block, the names of the files from which it is read."""
    out = {}
    for file in read_blocks(spark, path).inputFiles():
        _, block, name = file.rsplit("/", 2)
        out.setdefault(block, []).append(name)
    return {block: sorted(names) for block, names in out.items()}


def test_only_touched_blocks_are_rewritten(spark, fresh_dir):
    path = os.path.join(fresh_dir, "t")
    order = [F.col("v").desc()]
    first = spark.createDataFrame([(i, 1) for i in range(12)], "id long, v int")
    upsert(spark, path, first, "id", order, block_size=4)
    before = _files(spark, path)
    change = spark.createDataFrame([(5, 2), (6, 0), (13, 7)], "id long, v int")
    upsert(spark, path, change, "id", order, block_size=4)
    after = _files(spark, path)
    assert set(after) == {f"{BLOCK_COLUMN}={b}" for b in range(4)}
    assert after[f"{BLOCK_COLUMN}=0"] == before[f"{BLOCK_COLUMN}=0"]
    assert after[f"{BLOCK_COLUMN}=2"] == before[f"{BLOCK_COLUMN}=2"]
    assert after[f"{BLOCK_COLUMN}=1"] != before[f"{BLOCK_COLUMN}=1"]
    got = {r.id: r.v for r in read_table_rows(spark, path).collect()}
    assert got == {**{i: 1 for i in range(12)}, 5: 2, 13: 7}
    # Applying the same change again, or an older version, changes nothing.
    upsert(spark, path, change, "id", order, block_size=4)
    upsert(spark, path, spark.createDataFrame([(5, 1)], "id long, v int"), "id", order, block_size=4)
    assert {r.id: r.v for r in read_table_rows(spark, path).collect()} == got


def test_touched_blocks_are_read_with_a_pruned_scan(spark, fresh_dir):
    path = os.path.join(fresh_dir, "t")
    upsert(spark, path, spark.createDataFrame([(i, 1) for i in range(40)], "id long, v int"), "id",
           [F.col("v").desc()], block_size=4)
    incoming = spark.createDataFrame([(5, 2), (33, 2)], "id long, v int")
    rows = touched_rows(read_blocks(spark, path), incoming, "id", block_size=4)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[.*{BLOCK_COLUMN}#\d+ IN \((1,8|8,1)\)", plan), plan
    assert sorted(r.id for r in rows.collect()) == [4, 5, 6, 7, 32, 33, 34, 35]


@pytest.mark.parametrize("block_size", [10, upserts.DEFAULT_BLOCK_SIZE])
def test_merged_rows_are_exchanged_once(spark, fresh_dir, monkeypatch, block_size):
    written = []
    monkeypatch.setattr(upserts, "replace_parts", lambda rows, path, column: written.append(rows))
    rows = spark.range(100).selectExpr("id", "id AS version", "id AS since")
    upserts.upsert(spark, fresh_dir, rows, "id", [F.col("version").desc()], block_size, earliest=["since"])
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_a_large_block_is_merged_in_slices(spark, fresh_dir, monkeypatch):
    """No task holds a whole block; versions of a key, also of a missing one, still meet."""
    monkeypatch.setattr(upserts, "SLICE_SIZE", 10)
    path, order = os.path.join(fresh_dir, "t"), [F.col("v").desc_nulls_last()]
    rows = [(i, v) for i in range(200) for v in (0, i % 3, None)] + [(None, 1), (None, 2)]
    upsert(spark, path, spark.createDataFrame(rows, "id long, v int"), "id", order, block_size=1000)
    for _ in range(2):
        upsert(spark, path, spark.createDataFrame([(5, 9), (5, 9), (6, None), (300, None)], "id long, v int"), "id", order, block_size=1000)
        stored = read_table_rows(spark, path)
        assert sorted(map(tuple, stored.where("id is not null").collect())) == [(i, 9 if i == 5 else i % 3) for i in range(200)] + [(300, None)]
        assert [row.v for row in stored.where("id is null").collect()] == [2]
    files = stored.where("id is not null").groupBy(F.input_file_name().alias("file")).agg(F.collect_set(F.floor(F.col("id") / 10)).alias("slices")).collect()
    assert len(files) > 1
    assert len({k for file in files for k in file.slices}) == sum(len(file.slices) for file in files)  # each in one file
