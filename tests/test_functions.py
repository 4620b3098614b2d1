"""Column expressions: hour parsing, bands, labels and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandlake.functions.labels import temp_band, weather_label
from demandlake.functions.timestamps import hours_between, month_end, parse_hour, week_end, weekday_name


def test_parse_hour_accepts_only_real_hours(spark):
    texts = [
        ("2017-01-01 00:00:00", dt.datetime(2017, 1, 1)),
        ("  2017-06-30 23:00:00 ", dt.datetime(2017, 6, 30, 23)),
        ("2017-06-30T23:00:00", None),
        ("30/06/2017 23:00", None),
        ("2017-06-30 23:00", None),
        ("", None),
        (None, None),
        ("2017-02-30 10:00:00", None),
        ("2017-02-10 24:00:00", None),
        ("2016-02-29 01:00:00", dt.datetime(2016, 2, 29, 1)),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_hour("t")).collect()]
    assert got == [want for _, want in texts]


def test_bands_include_both_bounds_in_mild_and_leave_missing_unbanded(spark):
    values = [(9.99, "Cold"), (10.0, "Mild"), (25.0, "Mild"), (25.01, "Hot"), (None, None),
              (float("nan"), None), (-40.0, "Cold")]
    df = spark.createDataFrame([(v,) for v, _ in values], "x double")
    assert [r[0] for r in df.select(temp_band("x")).collect()] == [b for _, b in values]


def test_weather_label_ignores_case_and_spaces(spark):
    df = spark.createDataFrame([(" Clear",), ("MIST ",), ("light rain",), (None,)], "w string")
    assert [r[0] for r in df.select(weather_label("w")).collect()] == ["clear", "mist", "light rain", None]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 2, 5),), (dt.datetime(2017, 1, 8, 23),),
                                (dt.datetime(2016, 2, 10, 0),)], "ts timestamp_ntz")
    rows = df.select(week_end("ts"), month_end("ts"), weekday_name("ts")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2017, 1, 8), dt.date(2017, 1, 31), "Monday"),
        (dt.date(2017, 1, 8), dt.date(2017, 1, 31), "Sunday"),
        (dt.date(2016, 2, 14), dt.date(2016, 2, 29), "Wednesday"),
    ]


def test_hours_between_ignores_daylight_saving_of_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2017-03-12 01:00:00' AS a, timestamp_ntz'2017-03-12 05:30:00' AS b")
        assert df.select(hours_between("b", "a")).first()[0] == 4.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_hour_stays_in_generated_code(spark):
    df = spark.range(3).select(F.lit("2017-01-01 00:00:00").alias("t")).select(parse_hour("t").alias("ts"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
