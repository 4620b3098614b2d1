"""Parsing and validating uploaded CSV correction files.

Operators upload CSV files of corrections and late readings; each line of a
file is one row of ``upload_lines``. Parsing stays in JVM expressions so it
runs inside whole-stage code generation on every executor:

* one trailing carriage return is removed from each line;
* line 1 of an upload is the header (possibly behind a byte-order mark) and
  blank lines carry nothing; both are skipped;
* a data line is split on commas outside double quotes, and a field wrapped
  in quotes is unwrapped (a doubled quote inside stands for one quote);
* each line is judged by the checks below, in order, and the first failing
  check is its quarantine reason.

Checks, in order: ``field_count`` (exactly 13 fields), ``bad_id`` (id,
station_id, city_id integers), ``bad_timestamp`` (trimmed text a real
``yyyy-MM-dd HH:mm:ss``), ``bad_measure`` (temp, temp_feel, humidity,
windspeed empty or a number), ``bad_demand`` (demand a number of 0 or more).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.text import trimmed
from demandlake.functions.labels import clean_text
from demandlake.functions.timestamps import parse_hour
from demandlake.sources.schemas import MEASURES, UPLOAD_COLUMNS

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

REASONS = ("field_count", "bad_id", "bad_timestamp", "bad_measure", "bad_demand")

PARSED_COLUMNS = ["upload_id", "line_no", "id", "station_id", "city_id", "ts", "season", "holiday", "workingday",
                  "weather", *MEASURES, "demand", "uploaded_at"]


def _unquote(field: Column) -> Column:
    t = trimmed(field)
    quoted = t.rlike(r'^".*"$')
    inner = F.regexp_replace(F.regexp_extract(t, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _integer(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def _number(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every non-header, non-blank line with its parsed fields and ``reason`` (NULL when valid).

    Output columns: upload_id, line_no, line (without the trailing carriage
    return), uploaded_at, the typed fields of :data:`PARSED_COLUMNS` and reason.
    """
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    rows = lines.select("upload_id", "line_no", "uploaded_at", body.alias("line"))
    rows = rows.where((F.col("line_no") != 1) & (trimmed(F.col("line")) != ""))
    # The quote-aware split looks ahead to the end of the line at every comma;
    # lines without quotes take the plain comma split.
    quoted_split = F.split(F.col("line"), _SPLIT_OUTSIDE_QUOTES, -1)
    plain_split = F.split(F.col("line"), ",", -1)
    rows = rows.withColumn("_f", F.when(F.col("line").contains('"'), quoted_split).otherwise(plain_split))
    # Fields, typed values and the verdict are separate projections: each is
    # used several times, and keeping them apart keeps the generated code small.
    rows = rows.select(
        "*", *[_unquote(F.try_element_at("_f", F.lit(i + 1))).alias(f"_raw_{name}")
               for i, name in enumerate(UPLOAD_COLUMNS)],
    )
    field = {name: F.col(f"_raw_{name}") for name in UPLOAD_COLUMNS}
    typed = {
        "id": _integer(field["id"]),
        "station_id": _integer(field["station_id"]),
        "city_id": _integer(field["city_id"]),
        "ts": parse_hour(field["timestamp"]),
        **{c: clean_text(field[c]) for c in ("season", "holiday", "workingday", "weather")},
        **{m: _number(field[m]) for m in MEASURES},
        "demand": _number(field["demand"]),
    }
    rows = rows.select(
        "upload_id", "line_no", "line", "uploaded_at", F.size("_f").alias("_n_fields"),
        *[v.alias(f"_{k}") for k, v in typed.items()],
        *[(trimmed(field[m]) == "").alias(f"_empty_{m}") for m in MEASURES],
    )
    measure_ok = F.lit(True)
    for m in MEASURES:
        measure_ok = measure_ok & (F.col(f"_empty_{m}") | F.col(f"_{m}").isNotNull())
    reason = (
        F.when(F.col("_n_fields") != len(UPLOAD_COLUMNS), F.lit("field_count"))
        .when(F.col("_id").isNull() | F.col("_station_id").isNull() | F.col("_city_id").isNull(), F.lit("bad_id"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(~measure_ok, F.lit("bad_measure"))
        .when(F.col("_demand").isNull() | (F.col("_demand") < 0), F.lit("bad_demand"))
    )
    # The verdict and the typed fields come out of a one-row generator: a
    # filter on them then stays above it, so each line is split and parsed
    # once, instead of the parse being inlined into the pushed-down filter.
    verdict = F.struct(*[F.col(f"_{k}").alias(k) for k in typed], reason.alias("reason"))
    return rows.select("upload_id", "line_no", "line", "uploaded_at", F.inline(F.array(verdict)))


def parsed_uploads(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines, one per (upload_id, line_no)."""
    return judge_lines(lines).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined_uploads(lines: DataFrame) -> DataFrame:
    """Invalid data lines with the first failing check: upload_id, line_no, line, reason."""
    return judge_lines(lines).where(F.col("reason").isNotNull()).select("upload_id", "line_no", "line", "reason")
