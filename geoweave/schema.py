"""Column names and schemas of the hotel and weather tables."""

from __future__ import annotations

from pyspark.sql import types as T

HOTEL_COLUMNS = ["id", "name", "country", "city", "address", "latitude", "longitude"]

# The hotel feed binds CSV fields to these columns by position.
HOTEL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
    ]
)
HOTEL_DDL = (
    "id BIGINT, name STRING, country STRING, city STRING, address STRING, "
    "latitude FLOAT, longitude FLOAT"
)

WEATHER_COLUMNS = [
    "lat", "lng", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "year", "month", "day", "ingested_at",
]
DATE_COLUMNS = ["year", "month", "day"]

DAILY_COLUMNS = ["year", "month", "day", "geohash", "avgTempF", "avgTempC"]

# Rows of the enriched output: hotel columns, then the day and its averages.
RESULT_COLUMNS = HOTEL_COLUMNS + ["year", "month", "day", "avgTempF", "avgTempC"]
RESULT_SCHEMA = T.StructType(
    list(HOTEL_SCHEMA.fields)
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("avgTempF", T.DoubleType()),
        T.StructField("avgTempC", T.DoubleType()),
    ]
)
