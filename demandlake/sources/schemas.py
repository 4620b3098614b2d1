"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable whatever the files hold and
lets the Parquet reader prune columns without inferring anything.
"""

from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("holiday", T.StringType()),
        T.StructField("workingday", T.StringType()),
        T.StructField("weather", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("temp_feel", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

STATUS_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("effective_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "station_status_changes": STATUS_CHANGES_SCHEMA,
}

# The four measured weather columns; they contain NULL and NaN gaps.
MEASURES = ("temp", "temp_feel", "humidity", "windspeed")

# The four categorical columns of a reading.
CATEGORICALS = ("season", "holiday", "workingday", "weather")

# The columns of an uploaded correction file, in header order.
UPLOAD_COLUMNS = (
    "id", "station_id", "city_id", "timestamp", "season", "holiday", "workingday",
    "weather", "temp", "temp_feel", "humidity", "windspeed", "demand",
)
