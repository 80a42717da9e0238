"""Per-bike analytics over legacy trips (the layout that records bike ids):
utilization and relocations between consecutive trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import parse_printed_number, parse_wallclock
from spokes.schema import LEGACY_COLUMNS


def legacy_bike_trips(legacy: DataFrame, keep=()) -> DataFrame:
    """Legacy rows with bike id, parsed times and duration, canonical ids;
    columns named in ``keep`` follow unchanged."""
    return legacy.select(
        F.col("bikeid"),
        F.col("trip_id").cast("string").alias("ride_id"),
        parse_wallclock("start_time").alias("started_at"),
        parse_wallclock("end_time").alias("ended_at"),
        F.col("from_station_id").cast("string").alias("start_station_id"),
        F.col("to_station_id").cast("string").alias("end_station_id"),
        parse_printed_number("tripduration").alias("tripduration"),
        *keep,
    )


def bike_utilization(legacy: DataFrame) -> DataFrame:
    """Per bike: trips, total ride seconds, active days, first and last start."""
    t = legacy_bike_trips(legacy).where(F.col("bikeid").isNotNull())
    return (t.groupBy("bikeid")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("tripduration").alias("total_duration"),
                 F.count_distinct(F.to_date("started_at")).alias("active_days"),
                 F.min("started_at").alias("first_start"),
                 F.max("started_at").alias("last_start")))


def bike_relocations(legacy: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next starts away from where the
    previous ended: the bike was moved between them.

    Exact repeated raw rows count once. Each bike's trips are ordered by
    start, ride id text, then end (then station ids, so rows that still tie
    give identical pairs).

    The pairing is split so that no task holds a bike's whole history:
    within each (bike, start day) a window pairs consecutive trips; the
    first trip of a bike-day takes its predecessor from the last trip of
    the bike's previous active day, found by a per-bike window over one
    summary row per bike-day (bounded by days, not trips).
    """
    # One shuffle by (bike, day): the exact-row dedup (the day is a function
    # of the start text, so adding it to the key changes nothing), the
    # in-day window and the day summaries all reuse that partitioning.
    keyed = (legacy.where(F.col("bikeid").isNotNull())
             .withColumn("_day", F.to_date(parse_wallclock("start_time")))
             .where(F.col("_day").isNotNull())
             .repartition("bikeid", "_day"))
    deduped = keyed.dropDuplicates([*LEGACY_COLUMNS, "_day"])
    t = legacy_bike_trips(deduped, keep=("_day",))
    order = [F.col("started_at").asc(), F.col("ride_id").asc(), F.col("ended_at").asc_nulls_first(),
             F.col("start_station_id").asc_nulls_first(), F.col("end_station_id").asc_nulls_first()]
    in_day = Window.partitionBy("bikeid", "_day").orderBy(*order)
    numbered = t.select(
        "bikeid", "_day", "ride_id", "started_at", "start_station_id",
        F.row_number().over(in_day).alias("_n"),
        F.lag("ride_id").over(in_day).alias("prior_ride_id"),
        F.lag("end_station_id").over(in_day).alias("from_station_id"),
        F.lag("ended_at").over(in_day).alias("_prev_end"),
    )
    # The last trip of each bike-day under the same order; NULLs sort first
    # inside the ordering struct, as in the window order above.
    rank_key = F.struct("started_at", "ride_id", "ended_at", "start_station_id", "end_station_id")
    day_last = (t.groupBy("bikeid", "_day")
                .agg(F.max_by(F.struct("ride_id", "end_station_id", "ended_at"), rank_key).alias("_last")))
    by_day = Window.partitionBy("bikeid").orderBy("_day")
    carried = day_last.select("bikeid", "_day", F.lag("_last").over(by_day).alias("_prev"))
    firsts = (numbered.where(F.col("_n") == 1).drop("prior_ride_id", "from_station_id", "_prev_end")
              .join(carried, ["bikeid", "_day"])
              .select("bikeid", "ride_id", "started_at", "start_station_id",
                      F.col("_prev.ride_id").alias("prior_ride_id"),
                      F.col("_prev.end_station_id").alias("from_station_id"),
                      F.col("_prev.ended_at").alias("_prev_end")))
    rest = numbered.where(F.col("_n") > 1).select(
        "bikeid", "ride_id", "started_at", "start_station_id", "prior_ride_id", "from_station_id", "_prev_end")
    paired = firsts.unionByName(rest)
    return (paired.where(F.col("from_station_id").isNotNull() & F.col("start_station_id").isNotNull()
                         & (F.col("from_station_id") != F.col("start_station_id")))
            .select("bikeid", "prior_ride_id", F.col("ride_id").alias("next_ride_id"), "from_station_id",
                    F.col("start_station_id").alias("to_station_id"),
                    F.timestamp_diff("SECOND", F.col("_prev_end"), F.col("started_at")).alias("gap_seconds")))
