"""Versions, exact duplicates, interpolation and calendar resampling on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandlake.operators.interpolate import fill_in_order, interpolate_linear, week_bucket
from demandlake.operators.versions import drop_exact_duplicates, latest_versions, spread

NAN = float("nan")


def test_latest_version_per_id(spark):
    df = spark.createDataFrame([
        (1, dt.datetime(2017, 1, 1, 1), 1.0), (1, dt.datetime(2017, 1, 9), 2.0), (1, dt.datetime(2017, 1, 1, 1), 1.0),
        (2, dt.datetime(2017, 1, 2), 5.0),
    ], "id long, received_at timestamp_ntz, demand double")
    got = sorted(tuple(r) for r in latest_versions(df).select("id", "demand").collect())
    assert got == [(1, 2.0), (2, 5.0)]


def test_exact_duplicates_treat_nan_as_equal_and_keep_corrections(spark):
    df = spark.createDataFrame([(1, NAN, None), (1, NAN, None), (1, 2.0, None), (2, None, "x"), (2, None, "x")],
                               "id long, v double, s string")
    once = drop_exact_duplicates(df)
    assert once.count() == 3
    assert drop_exact_duplicates(once).count() == 3


def _brute_fill(values):
    """Straight-line fill by position between known values; trailing gaps carry the last value."""
    out = list(values)
    known = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if before and after:
            p0, p1 = before[-1], after[0]
            out[i] = values[p0] + (values[p1] - values[p0]) * (i - p0) / (p1 - p0)
        elif before:
            out[i] = values[before[-1]]
    return out


@pytest.mark.parametrize("days", [None, 1, 3, 7, 400])
def test_interpolation_matches_brute_force_per_series_and_for_any_bucket_width(spark, days):
    rng = np.random.default_rng(days or 0)
    rows, expected = [], {}
    start = dt.datetime(2017, 1, 1)
    for station in (1, 2):
        hours = sorted(rng.choice(24 * 40, size=120, replace=False))
        vals = [None if rng.random() < 0.35 else float(rng.normal(10, 5)) for _ in hours]
        vals[0] = None
        for j, (h, v) in enumerate(zip(hours, vals)):
            rows.append((station * 1000 + j, station, start + dt.timedelta(hours=int(h)), v))
        for j, f in enumerate(_brute_fill(vals)):
            expected[station * 1000 + j] = f
    df = spark.createDataFrame(rows, "id long, station_id long, ts timestamp_ntz, temp double")
    bucket = None if days is None else week_bucket("ts", days)
    filled = interpolate_linear(df, ["temp"], ["station_id"], ["ts", "id"], bucket=bucket)
    got = {r.id: r.temp for r in filled.collect()}
    for k, want in expected.items():
        if want is None:
            assert got[k] is None
        else:
            assert math.isclose(got[k], want, rel_tol=1e-9, abs_tol=1e-9)
    again = {r.id: r.temp for r in interpolate_linear(filled, ["temp"], ["station_id"], ["ts", "id"]).collect()}
    assert again == got


def test_interpolation_of_one_station_ignores_the_others(spark):
    base = [(1, 1, dt.datetime(2017, 1, 1, 0), 1.0), (2, 1, dt.datetime(2017, 1, 1, 1), None),
            (3, 1, dt.datetime(2017, 1, 1, 2), 3.0)]
    other = [(4, 2, dt.datetime(2017, 1, 1, 1), 100.0)]
    schema = "id long, station_id long, ts timestamp_ntz, temp double"
    alone = interpolate_linear(spark.createDataFrame(base, schema), ["temp"], ["station_id"], ["ts", "id"])
    mixed = interpolate_linear(spark.createDataFrame(base + other, schema), ["temp"], ["station_id"], ["ts", "id"])
    assert alone.where("id = 2").first().temp == 2.0
    assert mixed.where("id = 2").first().temp == 2.0


def test_the_fill_does_not_depend_on_the_buckets(spark):
    rng = np.random.default_rng(11)
    start = dt.datetime(2017, 1, 1)
    rows = []
    for station, n in ((1, 300), (2, 40)):
        for j in range(n):
            ts = start + dt.timedelta(hours=int(j // 7))
            rows.append((station * 10_000 + j, station, ts, None if rng.random() < 0.4 else float(j)))
    df = spark.createDataFrame(rows, "id long, station_id long, ts timestamp_ntz, temp double")
    plain = {r.id: r.temp for r in interpolate_linear(df, ["temp"], ["station_id"], ["ts", "id"]).collect()}
    routed = interpolate_linear(df, ["temp"], ["station_id"], ["ts", "id"],
                                bucket=F.struct(F.col("ts"), F.floor(F.col("id") / 3)))
    got = {r.id: r.temp for r in routed.collect()}
    assert got.keys() == plain.keys()
    for k, v in plain.items():
        assert (v is None and got[k] is None) or math.isclose(got[k], v, rel_tol=1e-12)


@pytest.mark.parametrize("size", [1, 3, 7, 1000])
def test_gaps_are_filled_across_batches_of_any_size(size):
    rng = np.random.default_rng(size)
    series = {key: [[None if rng.random() < share else float(rng.normal()) for _ in range(n)] for share in (0.8, 0.1)]
              for key, n in ((None, 20), (1, 90), (2, 1), (3, 50))}
    rows = pa.table({
        "key": pa.array([key for key, (a, _) in series.items() for _ in a], pa.int64()),
        **{c: pa.array([v for columns in series.values() for v in columns[i]], pa.float64()) for i, c in enumerate("ab")},
    })
    filled = pa.Table.from_batches(fill_in_order(iter(rows.to_batches(max_chunksize=size)), ["a", "b"], ["key"]))
    assert filled["key"].to_pylist() == rows["key"].to_pylist()
    for i, c in enumerate("ab"):
        assert filled[c].to_pylist() == [v for columns in series.values() for v in _brute_fill(columns[i])]


def test_readings_are_exchanged_once_to_fill_gaps(spark):
    rows = spark.createDataFrame([(1, 1, dt.datetime(2017, 1, 1), 1.0)], "id long, station_id long, ts timestamp_ntz, temp double")
    plan = interpolate_linear(rows, ["temp"], ["station_id"], ["ts", "id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_parts_grow_in_number_not_in_size(spark):
    rows = spark.range(4000).selectExpr("id", "id % 7 AS v")
    sizes = [len(part) for part in spread(rows.unionAll(rows), "id", rows=100).rdd.glom().collect()]
    assert len(sizes) == 80 and sum(sizes) == 8000 and max(sizes) < 250
    # Rows reach the comparison by one exchange and are not held in memory before it.
    plan = drop_exact_duplicates(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(id") == plan.count("Exchange") == 1
    assert plan.index("HashAggregate") < plan.index("Exchange") and "HashAggregate" not in plan[plan.index("Exchange"):]
