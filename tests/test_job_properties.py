"""Jobs whose results are not fixed exactly, checked by brute force or hold-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.plans import cleaning, clustering, quality, reports
from demandlake.plans.cleaning import clean_rows, significance_tests
from demandlake.plans.base import valid_rows
from demandlake.sources.tables import read_table
from tests.oracle import assert_same_rows


def _no_skill(pred):
    rows = pred.select("demand", "prediction").collect()
    y = np.array([r.demand for r in rows])
    p = np.array([r.prediction for r in rows])
    return float(np.mean((y - p) ** 2)), float(np.var(y))


def test_significance_statistics_match_numpy(spark, small_root):
    rows = clean_rows(spark, small_root).collect()
    got = {r.column_name: r for r in significance_tests(spark, small_root).collect()}
    for c in ("temp", "temp_feel", "humidity", "windspeed"):
        pairs = np.array([(getattr(r, c), r.demand) for r in rows if getattr(r, c) is not None])
        r = float(np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1])
        assert got[c].n == len(pairs)
        assert math.isclose(got[c].statistic, r, rel_tol=1e-9)
        assert 0.0 <= got[c].p_value <= 1.0
    for c in ("season", "holiday", "workingday", "weather"):
        groups = defaultdict(list)
        for r in rows:
            if getattr(r, c) is not None:
                groups[getattr(r, c)].append(r.demand)
        allv = np.concatenate([np.array(v) for v in groups.values()])
        k, n = len(groups), len(allv)
        ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
        ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
        f = (ssb / (k - 1)) / (ssw / (n - k))
        assert (got[c].df1, got[c].df2) == (k - 1, n - k)
        assert math.isclose(got[c].statistic, f, rel_tol=1e-9)


def test_quantile_sketch_is_within_one_percent_of_rank(spark, small_root):
    rows = valid_rows(read_table(spark, small_root, "readings"), ["city_id", "demand"]).collect()
    by_city = defaultdict(list)
    for r in rows:
        by_city[r.city_id].append(r.demand)
    for r in quality.approx_demand_quantiles(spark, small_root).collect():
        vals = np.array(by_city[r.city_id])
        assert r.n == len(vals) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (vals <= v).sum() >= (q - 0.01) * len(vals)
            assert (vals >= v).sum() >= (1 - q - 0.01) * len(vals)


def test_distinct_station_estimates_are_within_five_percent(spark, small_root):
    rows = valid_rows(read_table(spark, small_root, "readings"), ["city_id", "station_id"])
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy("city_id", F.trunc(F.to_date("ts"), "month"))
             .agg(F.count_distinct("station_id")).collect()}
    for r in quality.approx_active_stations(spark, small_root).collect():
        d = exact[(r.city_id, r.month)]
        assert abs(r.active_stations - d) <= max(0.05 * d, 0.5) and r.active_stations <= r.n_readings


def test_kmeans_laws_on_real_temperatures(spark, small_root):
    prof = sorted(clustering.kmeans_temperature(spark, small_root).collect(), key=lambda r: r.cluster)
    temps = [r.temp for r in clean_rows(spark, small_root).where("ts >= '2017-01-01' AND ts < '2018-01-01'")
             .select("temp").collect() if r.temp is not None]
    assert sum(r.n for r in prof) == len(temps)
    assert all(a.max_temp < b.min_temp for a, b in zip(prof, prof[1:]))
    centres = [r.centre for r in prof]
    for a, b in zip(prof, prof[1:]):
        mid = (a.centre + b.centre) / 2
        assert a.max_temp <= mid + 1e-9 <= b.min_temp + 2e-9
    assert centres == sorted(centres)


def test_sweep_sizes_and_ward_agree_with_ward_job(spark, small_root):
    sweep = {(r.method, r.k): r.size_stddev for r in clustering.temperature_cluster_sweep(spark, small_root).collect()}
    assert len(sweep) == 8
    ward = clustering.ward_temperature(spark, small_root, k=3).collect()
    assert sweep[("ward", 3)] == pytest.approx(float(np.std([r.n for r in ward])))


def test_yearly_report_agrees_with_its_sections(spark, small_root):
    report = {(r.section, r.label): r.value for r in reports.yearly_demand_report(spark, small_root).collect()}
    best = reports.best_demand_month(spark, small_root).first()
    assert report[("best_demand_month", best.month)] == pytest.approx(best.avg_demand)
    dom = reports.dominant_weather(spark, small_root).first()
    assert report[("dominant_weather", dom.weather)] == dom.n


def test_cleaning_report_accounts_for_every_row(spark, odd_root):
    from demandlake.plans.cleaning import cleaning_report
    from tests.oracle import duck

    got = cleaning_report(spark, odd_root).first()
    con = duck(odd_root)
    rows, versions, ids = con.sql(
        "SELECT count(*), count(DISTINCT (id, received_at)), count(DISTINCT id) FROM readings").fetchall()[0]
    kept = con.sql(r"""
        SELECT count(*) FROM (
          SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)
        WHERE regexp_full_match(trim(timestamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
          AND try_cast(trim(timestamp) AS TIMESTAMP) IS NOT NULL""").fetchall()[0][0]
    assert (got.rows_read, got.replays, got.superseded_versions) == (rows, rows - versions, versions - ids)
    assert (got.rows_kept, got.invalid_timestamps) == (kept, ids - kept)
    assert got.rows_kept == cleaning.clean_rows(spark, odd_root).count()


def test_reports_from_the_current_table_equal_reports_from_the_feed(spark, odd_root, fresh_dir):
    from demandlake.plans.base import report_rows_from_current
    from demandlake.streaming.feed import stream_ingest_readings

    current = stream_ingest_readings(spark, odd_root, fresh_dir)
    from_current = reports.calendar_extremes_of(report_rows_from_current(current, 2017))
    assert_same_rows([tuple(r) for r in from_current.collect()],
                     [tuple(r) for r in reports.calendar_extremes(spark, odd_root).collect()])


def test_anomalies_match_a_brute_force_profile(spark, small_root):
    from demandlake.plans.cleaning import station_demand_anomalies

    rows = clean_rows(spark, small_root).select("id", "station_id", "ts", "demand").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.station_id, r.ts.isoweekday(), r.ts.hour)].append(r)
    expected = set()
    for members in groups.values():
        d = np.array([m.demand for m in members])
        sd = d.std()
        if sd > 0:
            expected |= {m.id for m in members if abs((m.demand - d.mean()) / sd) > 3.0}
    got = {r.id for r in station_demand_anomalies(spark, small_root).collect()}
    assert got == expected
