"""Trips and stations from the records of careless archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.harmonize import harmonize_legacy, harmonize_modern, typed_legacy, typed_modern
from spokes.schema import LEGACY_COLUMNS, MODERN_COLUMNS, STATION_LIST_COLUMNS

TRIP_LAYOUTS = {"legacy": LEGACY_COLUMNS, "modern": MODERN_COLUMNS}
STATION_LAYOUTS = {"stations": STATION_LIST_COLUMNS}
PLACE = ("archive", "member", "record_no")


def good_trips(records: DataFrame) -> DataFrame:
    """Canonical trips, with their place, from the records that have all fields."""
    good = records.where("record_no is not null and problem is null")
    legacy = harmonize_legacy(typed_legacy(good.where("layout = 'legacy'"), PLACE), PLACE)
    return legacy.unionByName(harmonize_modern(typed_modern(good.where("layout = 'modern'"), PLACE), PLACE))


def newest_stations(records: DataFrame, archives: DataFrame) -> DataFrame:
    """A station directory from the station lists in ``archives``.

    All values of a station come from its newest record: the latest archive, then
    the greatest archive and member path, then the last in the member. NULLs are not
    filled from older ones. As for all strict reading, a list with an uneven record
    gives nothing.
    """
    uneven = F.max("problem").over(Window.partitionBy("archive", "member"))
    times = archives.select(F.col("path").alias("archive"), "modified_at")
    whole = F.when(F.col("id").rlike(r"^[+-]?\d+\z"), F.col("id").try_cast("bigint"))
    entries = (records.where("record_no is not null").withColumn("uneven", uneven).where("uneven is null")
               .withColumn("station_id", whole).where("station_id is not null").join(times, "archive"))
    values = F.struct(F.col("name").alias("station_name"), F.col("latitude").try_cast("double").alias("latitude"),
                      F.col("longitude").try_cast("double").alias("longitude"), F.col("dpcapacity").try_cast("int").alias("dock_count"),
                      F.try_to_date("online_date", "M/d/yyyy").alias("online_date"))
    newest = F.max_by(values, F.struct("modified_at", "archive", "member", "record_no")).alias("newest")
    return (entries.groupBy("station_id").agg(newest, F.count("*").alias("list_entries"))
            .select("station_id", "newest.*", "list_entries"))
