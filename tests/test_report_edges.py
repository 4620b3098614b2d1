"""Report sections on small made-up rows: tie-breaks, the NULL band and empty years."""

from __future__ import annotations

import datetime as dt

from demandlake.plans import reports

SCHEMA = "id long, station_id long, ts timestamp_ntz, season string, weather string, temp_feel double, demand double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_peak_ties_go_to_the_earliest_hour_then_the_smallest_id(spark):
    t1, t2 = dt.datetime(2017, 5, 1, 8), dt.datetime(2017, 5, 1, 9)
    rows = _rows(spark, [(9, 1, t2, "spring", "Clear", 12.0, 5.0), (7, 2, t1, "spring", "Clear", 12.0, 5.0),
                         (3, 3, t1, "spring", "Clear", 12.0, 5.0), (1, 4, t1, "spring", "Clear", 12.0, 4.0)])
    assert tuple(reports.peak_of(rows).first()) == (t1, 3, 3, 5.0)


def test_empty_year_gives_one_null_peak_row_and_no_extremes(spark):
    empty = _rows(spark, [])
    assert [tuple(r) for r in reports.peak_of(empty).collect()] == [(None, None, None, None)]
    assert reports.calendar_extremes_of(empty).count() == 0
    assert reports.best_month_of(empty).count() == 0


def test_calendar_extremes_break_ties_in_text_order(spark):
    mon, tue = dt.datetime(2017, 1, 2, 10), dt.datetime(2017, 1, 3, 10)
    rows = _rows(spark, [(1, 1, mon, "winter", "Clear", 1.0, 2.0), (2, 1, tue, "winter", "Clear", 1.0, 2.0)])
    got = {r.kind: r.weekday for r in reports.calendar_extremes_of(rows).collect()}
    assert got == {"highest": "Monday", "lowest": "Monday"}


def test_dominant_band_counts_no_null_band_and_ties_go_to_text_order(spark):
    t = dt.datetime(2017, 6, 1, 12)
    rows = _rows(spark, [(1, 1, t, "summer", "Clear", 30.0, 1.0), (2, 1, t, "summer", "Clear", 5.0, 1.0),
                         (3, 1, t, "summer", "Clear", None, 1.0), (4, 1, t, "summer", "Clear", None, 1.0),
                         (5, 1, t, "summer", "Clear", None, 1.0)])
    assert tuple(reports.dominant_band_of(rows).first()) == ("Cold", 1)
    bands = {r.temp_category: r.avg_demand for r in reports.demand_by_band_of(rows).collect()}
    assert set(bands) == {"Cold", "Hot", None}


def test_dominant_weather_ignores_case_and_spaces(spark):
    t = dt.datetime(2017, 6, 1, 12)
    rows = _rows(spark, [(1, 1, t, "summer", " Mist", 20.0, 1.0), (2, 1, t, "summer", "MIST ", 20.0, 1.0),
                         (3, 1, t, "summer", "Clear", 20.0, 1.0), (4, 1, t, "summer", None, 20.0, 1.0)])
    assert tuple(reports.dominant_weather_of(rows).first()) == ("mist", 2)
