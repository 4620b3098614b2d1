"""Table round trips: CSV in, catalog tables out, backups, replacement and schema listing."""

from __future__ import annotations

import os

import pytest

from demandlake.plans.quality import describe_readings_schema, same_rows
from demandlake.sources.schemas import READINGS_SCHEMA
from demandlake.sources.tables import (
    backup_table, clone_schema, create_table, read_csv, read_table, write_table,
)


def test_csv_round_trip_keeps_rows_and_turns_nan_into_null(spark, small_root, fresh_dir):
    rows = read_table(spark, small_root, "readings")
    path = os.path.join(fresh_dir, "readings_csv")
    rows.write.option("header", True).csv(path)
    back = read_csv(spark, path, READINGS_SCHEMA)
    assert back.count() == rows.count()
    assert back.where("isnan(temp) or isnan(humidity)").count() == 0


def test_tables_can_be_written_backed_up_and_replaced_twice(spark, small_root):
    rows = read_table(spark, small_root, "readings")
    for _ in range(2):
        write_table(rows, "t_primary")
        copy = backup_table(spark, "t_primary", "t_backup")
        assert copy.schema == spark.table("t_primary").schema
        assert same_rows(spark.table("t_primary"), copy)
    replaced = write_table(spark.table("t_primary").where("demand > 1"), "t_primary")
    assert replaced.count() == rows.where("demand > 1").count()
    clone_schema(spark, "t_primary", "t_empty")
    assert spark.table("t_empty").count() == 0 and spark.table("t_empty").columns == rows.columns


def test_create_table_refuses_to_overwrite_unless_asked(spark):
    create_table(spark, "t_typed", READINGS_SCHEMA, if_exists="replace")
    with pytest.raises(ValueError):
        create_table(spark, "t_typed", READINGS_SCHEMA)
    create_table(spark, "t_typed", READINGS_SCHEMA, if_exists="ignore")


def test_same_rows_sees_a_multiset_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert not same_rows(a, b) and same_rows(a, a)


def test_schema_listing_is_the_declared_schema(spark, small_root):
    got = [tuple(r) for r in describe_readings_schema(spark, small_root).collect()]
    assert got[0] == (1, "id", "bigint") and got[-1] == (14, "received_at", "timestamp_ntz")
    assert len(got) == 14
