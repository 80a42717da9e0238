"""Ride figures that can be published without showing what single riders did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.harmonize import harmonize_modern
from spokes.workspace import shared_root

LEAST_RIDERS = 5
# From the finest to the coarsest: what a line's rides have in common.
LEVELS = {
    "pair_day": ["day", "start_station_id", "end_station_id"],
    "station_day": ["day", "start_station_id"],
    "station_month": ["month", "start_station_id"],
}
WITHHELD = "withheld"


def open_ride_lines(rides: DataFrame, least_riders: int = LEAST_RIDERS) -> DataFrame:
    """(level, period_start, start_station_id, end_station_id, rides, avg_trip_duration).

    Rides with a start time, in the modern layout with ``rider_id``, are published at
    the finest level at which at least ``least_riders`` different riders share their
    line; each ride counts in one line only. A NULL station is a station of its own,
    and rides without a rider add none. The line 'withheld' counts the rides that no
    level could publish; it is there even if there are none.
    """
    shared_root(rides.sparkSession)  # names the checkpoint folder
    left = (harmonize_modern(rides, keep=["rider_id"]).where("started_at is not null")
            .withColumn("day", F.to_date("started_at"))
            .groupBy("day", "start_station_id", "end_station_id", "rider_id")
            .agg(F.count("*").alias("rides"), F.sum("tripduration").alias("seconds"), F.count("tripduration").alias("timed"))
            .withColumn("month", F.trunc("day", "month")).checkpoint())
    lines = []
    for level, keys in LEVELS.items():
        groups = left.groupBy(*keys).agg(F.count_distinct("rider_id").alias("riders"), *[F.sum(c).alias(c) for c in ("rides", "seconds", "timed")])
        end = F.col("end_station_id") if "end_station_id" in keys else F.lit(None).cast("string")
        lines.append(groups.where(F.col("riders") >= least_riders).select(
            F.lit(level).alias("level"), F.col(keys[0]).alias("period_start"), "start_station_id", end.alias("end_station_id"), "rides",
            F.when(F.col("timed") > 0, F.col("seconds") / F.col("timed")).alias("avg_trip_duration")))
        few = groups.where(F.col("riders") < least_riders).select(*[F.col(k).alias(f"few_{k}") for k in keys])
        left = left.join(few, [F.col(k).eqNullSafe(F.col(f"few_{k}")) for k in keys], "left_semi").checkpoint()
    none = F.lit(None)
    lines.append(left.agg(F.coalesce(F.sum("rides"), F.lit(0)).alias("rides")).select(
        F.lit(WITHHELD).alias("level"), none.cast("date").alias("period_start"), none.cast("string").alias("start_station_id"),
        none.cast("string").alias("end_station_id"), "rides", none.cast("double").alias("avg_trip_duration")))
    return reduce(DataFrame.unionByName, lines)
