"""Trip layouts, declared as data.

Two raw layouts reach the jobs: the 12-column legacy quarterly layout and
the 13-column modern layout. Both map onto one 16-column canonical trip
schema; enrichment appends six derived columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the legacy 12-column layout, in file order.
LEGACY_COLUMNS = (
    "trip_id", "start_time", "end_time", "bikeid", "tripduration",
    "from_station_id", "from_station_name", "to_station_id",
    "to_station_name", "usertype", "gender", "birthyear",
)

# Column names of the modern 13-column layout, in file order.
MODERN_COLUMNS = (
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name",
    "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual",
)

# Column names of the station lists that come with trip files.
STATION_LIST_COLUMNS = ("id", "name", "latitude", "longitude", "dpcapacity", "online_date")

LEGACY_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("bikeid", T.LongType()),
    T.StructField("tripduration", T.StringType()),
    T.StructField("from_station_id", T.LongType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("to_station_id", T.LongType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
])

MODERN_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("ended_at", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.LongType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
])

# One row per change delivered about a ride, with the ride as it then stood.
RIDE_FEED_SCHEMA = T.StructType([
    T.StructField("feed_no", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("change", T.StringType()),
    MODERN_SCHEMA["ride_id"],
    T.StructField("rider_id", T.LongType()),
    *MODERN_SCHEMA.fields[1:],
])

CANONICAL_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
    T.StructField("tripduration", T.DoubleType()),
])

CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL_SCHEMA.fields)

ENRICHED_SCHEMA = T.StructType(CANONICAL_SCHEMA.fields + [
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
])

ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_SCHEMA.fields)

STATION_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("dock_count", T.IntegerType()),
    T.StructField("online_date", T.DateType()),
])
