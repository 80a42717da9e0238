"""Where bikes stand between trips, and when stations run out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.bikes import legacy_bike_trips
from spokes.schema import LEGACY_COLUMNS


def with_next(rows: DataFrame, key: str, at: str, order: list[str]) -> DataFrame:
    """``rows`` with ``next``: the time ``at`` of the following row of the same ``key``.

    Rows are ordered within each day. A day's last row looks the next day up among
    one summary row per day, so no task holds all rows of a key.
    """
    rows = rows.withColumn("day", F.to_date(at))
    days = (rows.groupBy(key, "day").agg(F.min(at).alias("first"))
            .select(key, "day", F.lead("first").over(Window.partitionBy(key).orderBy("day")).alias("next_day")))
    in_day = F.lead(at).over(Window.partitionBy(key, "day").orderBy(*order))
    return (rows.withColumn("next", in_day).join(days, [key, "day"])
            .withColumn("next", F.coalesce("next", "next_day")).drop("day", "next_day"))


def bike_stands(legacy: DataFrame) -> DataFrame:
    """(station_id, since, until): the times at which a bike stood at a station.

    ``since`` is NULL where a bike stood before its first trip, ``until`` after its
    last one. A bike that starts again at or before its trip's end stands nowhere in
    between. Exact repeated rows count once; trips without bike, start or end, or with
    an end before the start, are left out.
    """
    order = ["started_at", "ride_id", "ended_at", "start_station_id", "end_station_id"]
    trips = (legacy_bike_trips(legacy.where("bikeid is not null").dropDuplicates(LEGACY_COLUMNS))
             .where("ended_at >= started_at").select("bikeid", *order))
    first = (trips.groupBy("bikeid").agg(F.min(F.struct(*order)).alias("trip"))
             .select(F.col("trip.start_station_id").alias("station_id"), F.lit(None).cast("timestamp_ntz").alias("since"),
                     F.col("trip.started_at").alias("until")))
    later = (with_next(trips, "bikeid", "started_at", order)
             .select(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("since"), F.col("next").alias("until"))
             .where("until is null or until > since"))
    return first.unionByName(later).where("station_id is not null")


def stockouts(stands: DataFrame) -> DataFrame:
    """(station_id, empty_from, empty_to): when no bike stood at a station that had one before.

    Arrivals and departures are added up by second first, so a station's day has at
    most 86,400 of them to run through. What stands there at midnight is carried over
    from sums by day. ``empty_to`` is NULL if no bike comes again.
    """
    # A bike that stood there from the beginning arrives before all days.
    moves = F.inline(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
                             F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))))
    changes = (stands.select("station_id", (F.col("until").isNull()).alias("stays"), moves)
               .where("step = 1 or not stays")
               .groupBy("station_id", "at").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("at")))
    before = Window.partitionBy("station_id").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy("station_id", "day").agg(F.sum("step").alias("net"))
               .select("station_id", "day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried")))
    standing = F.col("carried") + F.sum("step").over(Window.partitionBy("station_id", "day").orderBy("at"))
    # From here on each station's rows take turns: it runs out, a bike comes, it runs out.
    turns = (changes.where("at is not null and step <> 0").join(carried, ["station_id", "day"])
             .select("station_id", "at", "step", standing.alias("n")).where("n = 0 or n = step"))
    return (with_next(turns, "station_id", "at", ["at"]).where("n = 0")
            .select("station_id", F.col("at").alias("empty_from"), F.col("next").alias("empty_to")))
