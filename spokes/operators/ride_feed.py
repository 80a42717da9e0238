"""Rides from a feed of changes: new, corrected and withdrawn ones.

Among the rows of one ride the highest feed number is the newest, whichever
arrives first. That choice does not depend on the order or the number of times
in which rows are added, so deliveries can be applied in any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import great_circle_km, parse_wallclock
from spokes.operators.harmonize import harmonize_modern
from spokes.operators.quality import ONE_DAY_SECONDS
from spokes.schema import MODERN_COLUMNS, RIDE_FEED_SCHEMA

WITHDRAWN = "withdraw"
# Straight-line speed above which a trip cannot be a ride.
MAX_SPEED_KMH = 40


def newest_changes(feed: DataFrame) -> DataFrame:
    """The newest row of each ride, withdrawals included."""
    rest = [c for c in RIDE_FEED_SCHEMA.names if c != "ride_id"]
    newest = F.max_by(F.struct(*rest), "feed_no").alias("row")
    return feed.groupBy("ride_id").agg(newest).select("ride_id", "row.*").select(*RIDE_FEED_SCHEMA.names)


def standing_rides(newest: DataFrame) -> DataFrame:
    """The rides that are not withdrawn, in the modern layout with rider and delivery.

    All values are those of the newest row; its NULLs are never filled from older ones.
    """
    return newest.where(F.col("change") != WITHDRAWN).select(*MODERN_COLUMNS, "rider_id", "delivered_at")


def speed_outliers(rides: DataFrame) -> DataFrame:
    """Rides with an implausible speed or duration, with the first reason that applies.

    'clock_error': no positive duration; 'too_fast': above ``MAX_SPEED_KMH`` in a
    straight line; 'lost_bike': longer than a day. Rides without a duration are
    left out; those without positions can still be a clock error or a lost bike.
    """
    seconds = F.col("tripduration")
    reason = (F.when(seconds <= 0, "clock_error").when(F.col("speed_kmh") > MAX_SPEED_KMH, "too_fast")
              .when(seconds > ONE_DAY_SECONDS, "lost_bike"))
    return (harmonize_modern(rides)
            .withColumn("distance_km", great_circle_km("start_lat", "start_lng", "end_lat", "end_lng"))
            .withColumn("speed_kmh", F.when(seconds > 0, F.col("distance_km") / (seconds / 3600)))
            .select("ride_id", F.col("start_station_id").cast("bigint"), F.col("end_station_id").cast("bigint"),
                    "tripduration", "distance_km", "speed_kmh", reason.alias("reason"))
            .where("reason is not null"))


def cohort_retention(rides: DataFrame) -> DataFrame:
    """How many members of each week's newcomers ride again, week by week.

    Members are counted once a week. Weeks are named by their Monday.
    """
    week = F.trunc(F.to_date(parse_wallclock("started_at")), "week").alias("ride_week")
    weeks = (rides.where((F.col("member_casual") == "member") & F.col("rider_id").isNotNull())
             .select("rider_id", week).where("ride_week is not null").distinct())
    first = F.min("ride_week").over(Window.partitionBy("rider_id")).alias("cohort_week")
    active = weeks.select("rider_id", "ride_week", first).groupBy("cohort_week", "ride_week").agg(F.count("*").alias("active_riders"))
    # Every rider of a cohort rides in its first week.
    size = F.max(F.when(F.col("ride_week") == F.col("cohort_week"), F.col("active_riders"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", "ride_week", (F.date_diff("ride_week", "cohort_week") / 7).cast("int").alias("weeks_since"),
                    "cohort_size", "active_riders", (F.col("active_riders") / F.col("cohort_size")).alias("retention")))
