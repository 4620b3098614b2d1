"""Upload parsing, quarantine reasons and the corrections upsert, on made-up CSV lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from demandlake.plans.corrections import append_new_uploads, merge_uploads
from demandlake.sources.schemas import READINGS_SCHEMA
from demandlake.sources.uploads import judge_lines, parsed_uploads, quarantined_uploads

HEADER = "﻿id,station_id,city_id,timestamp,season,holiday,workingday,weather,temp,temp_feel,humidity,windspeed,demand"
T0 = dt.datetime(2018, 1, 5, 12)

# Made-up upload lines covering every verdict.
LINES = [
    (1, HEADER + "\r"),
    (2, "11,5,201,2017-03-01 10:00:00,spring,No,Yes,Clear,5.0,4.0,50,3.2,1.25\r"),
    (3, '12,5,201,2017-03-01 11:00:00,spring,No,Yes,"Light rain",,,70,,0.5'),
    (4, "\r"),
    (5, "13,5,201,2017-03-01 12:00:00,spring,No,Yes,Clear,5.0,4.0,50"),
    (6, "x14,5,201,2017-03-01 13:00:00,spring,No,Yes,Clear,5.0,4.0,50,3.2,1.0"),
    (7, "15,5,201,2017-03-01,spring,No,Yes,Clear,5.0,4.0,50,3.2,1.0"),
    (8, "16,5,201,2017-03-01 14:00:00,spring,No,Yes,Clear,warm,4.0,50,3.2,1.0"),
    (9, "17,5,201,2017-03-01 15:00:00,spring,No,Yes,Clear,5.0,4.0,50,3.2,n/a"),
    (10, "18,5,201,2017-03-01 16:00:00,spring,No,Yes,Clear,5.0,4.0,50,3.2,-1"),
    (11, "19,5,201,2017-03-01 17:00:00,spring,No,Yes,Clear,5.0,4.0,50,3.2,1.0, note: re-entered"),
    (12, "   "),
]


def _lines(spark, upload_id=7, uploaded_at=T0, lines=LINES):
    rows = [(upload_id, "uploads/a.csv", n, text, uploaded_at) for n, text in lines]
    return spark.createDataFrame(rows, "upload_id long, file_name string, line_no int, line string, "
                                       "uploaded_at timestamp_ntz")


def test_every_data_line_is_either_parsed_or_quarantined_with_the_first_reason(spark):
    judged = {r.line_no: r.reason for r in judge_lines(_lines(spark)).collect()}
    assert judged == {2: None, 3: None, 5: "field_count", 6: "bad_id", 7: "bad_timestamp", 8: "bad_measure",
                      9: "bad_demand", 10: "bad_demand", 11: "field_count"}
    parsed = {r.line_no: r for r in parsed_uploads(_lines(spark)).collect()}
    assert parsed[3].weather == "Light rain" and parsed[3].temp is None and parsed[3].humidity == 70.0
    assert parsed[2].ts == dt.datetime(2017, 3, 1, 10) and parsed[2].demand == 1.25
    quarantined = {r.line_no: r.line for r in quarantined_uploads(_lines(spark)).collect()}
    assert set(quarantined) == {5, 6, 7, 8, 9, 10, 11}
    assert not any(line.endswith("\r") for line in quarantined.values())


def test_appending_uploads_twice_adds_no_rows(spark, fresh_dir):
    path = f"{fresh_dir}/rows"
    first = append_new_uploads(spark, parsed_uploads(_lines(spark)), path).count()
    second = append_new_uploads(spark, parsed_uploads(_lines(spark)), path).count()
    assert first == second == 2


def _readings(spark):
    rows = [
        (11, 5, 201, "2017-03-01 10:00:00", "spring", "No", "Yes", "Clear", 1.0, 1.0, 40.0, 1.0, 9.0,
         dt.datetime(2017, 3, 1, 10, 5)),
        (20, 5, 201, "bad", "spring", "No", "Yes", "Clear", float("nan"), 1.0, 40.0, 1.0, 3.0,
         dt.datetime(2017, 3, 1, 11, 5)),
        (12, 5, 201, "2017-03-01 11:00:00", "spring", "No", "Yes", "Clear", 1.0, 1.0, 40.0, 1.0, 7.0, T0),
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_upsert_keeps_the_latest_version_and_is_idempotent(spark, fresh_dir):
    target, ledger = f"{fresh_dir}/curated", f"{fresh_dir}/ledger"
    lines = _lines(spark)
    once = {r.id: (r.demand, r.source) for r in merge_uploads(spark, _readings(spark), lines, target, ledger).collect()}
    # id 11: the upload is later than the feed; id 12: same version time, the upload wins the tie.
    assert once == {11: (1.25, "upload"), 12: (0.5, "upload"), 20: (3.0, "feed")}
    again = merge_uploads(spark, _readings(spark), lines, target, ledger)
    assert {r.id: (r.demand, r.source) for r in again.collect()} == once
    # The same file uploaded again later, under a new upload id, changes nothing but the version.
    later = _lines(spark, upload_id=8, uploaded_at=T0 + dt.timedelta(days=1))
    third = merge_uploads(spark, _readings(spark), later, target, ledger)
    assert {r.id: (r.demand, r.source) for r in third.collect()} == once
    assert third.where(F.col("id") == 11).first().version_at == T0 + dt.timedelta(days=1)


def test_random_lines_agree_with_an_independent_parse(spark, fresh_dir):
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    from demandlake.plans.corrections import INGEST_UPLOAD_FILES_SQL, UPLOAD_QUARANTINE_SQL
    from tests.oracle import assert_same_rows, duck

    # Made-up field values, good and bad, for random correction lines.
    pools = {
        "id": ["101", " 102", "103 ", "x104", "", "1.5", "-7"],
        "station_id": ["5", "6", "", "s7"],
        "city_id": ["201", "202", "2o3"],
        "timestamp": ["2017-03-01 10:00:00", " 2017-03-02 11:00:00 ", "2017-03-01", "2017-02-30 10:00:00",
                      "2017-03-01T10:00:00", ""],
        "season": ["spring", '"summer"', " autumn ", ""],
        "holiday": ["No", "Yes", '"No"'],
        "workingday": ["Yes", "No", ""],
        "weather": ["Clear", '"Light rain"', " Mist ", "", '"Cloudy"'],
        "temp": ["5.0", "", "-3", "warm", "1e1", ".5"],
        "temp_feel": ["4.0", "", "n/a"],
        "humidity": ["50", "", "70.5"],
        "windspeed": ["3.2", "", "-0.0"],
        "demand": ["1.25", "0", "-1", "n/a", "", "2.", '"3.5"'],
    }
    rng = np.random.default_rng(7)
    lines = []
    for n in range(2, 400):
        fields = [str(rng.choice(v)) for v in pools.values()]
        extra = rng.integers(0, 10)
        if extra == 0:
            fields = fields[:-1]
        elif extra == 1:
            fields = fields + ["note"]
        text = ",".join(fields) + ("\r" if rng.integers(0, 2) else "")
        lines.append((n, "" if rng.integers(0, 40) == 0 else text))
    table = pa.table({
        "upload_id": pa.array([1] * (len(lines) + 1), pa.int64()),
        "file_name": ["made-up.csv"] * (len(lines) + 1),
        "line_no": pa.array([1] + [n for n, _ in lines], pa.int32()),
        "line": ["id,station_id,..."] + [t for _, t in lines],
        "uploaded_at": pa.array([T0] * (len(lines) + 1), pa.timestamp("us")),
    })
    root = os.path.join(fresh_dir, "uploads")
    os.makedirs(root)
    pq.write_table(table, os.path.join(root, "upload_lines.parquet"))
    lines_df = spark.read.parquet(os.path.join(root, "upload_lines.parquet"))
    con = duck(root)
    assert_same_rows([tuple(r) for r in parsed_uploads(lines_df).collect()], con.sql(INGEST_UPLOAD_FILES_SQL).fetchall())
    assert_same_rows([tuple(r) for r in quarantined_uploads(lines_df).collect()],
                     con.sql(UPLOAD_QUARANTINE_SQL).fetchall())


def test_a_stop_between_the_upsert_and_the_ledger_is_absorbed_on_rerun(spark, fresh_dir):
    from demandlake.operators.upsert import read_table_rows, upsert
    from demandlake.plans.corrections import feed_candidates, upload_candidates, version_order

    target, ledger = f"{fresh_dir}/curated", f"{fresh_dir}/ledger"
    lines = _lines(spark)
    # The first run stops after upserting the uploads, before recording them in the ledger.
    upsert(spark, target, feed_candidates(_readings(spark)), "id", version_order())
    upsert(spark, target, upload_candidates(parsed_uploads(lines)), "id", version_order())
    stopped = sorted(tuple(r) for r in read_table_rows(spark, target).collect())
    rerun = merge_uploads(spark, _readings(spark), lines, target, ledger)
    assert sorted(tuple(r) for r in rerun.collect()) == stopped
