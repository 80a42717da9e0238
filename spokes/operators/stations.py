"""Station analytics: origin-destination pairs, round trips, daily flow,
first and last use, monthly pivots, name variants, unknown ids, positions
from the station directory, distances and dock pressure.

Station ids are decimal text in canonical trips; where they meet the
station directory (numeric ids) they are compared as numbers. The
directory is a small dimension, broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import great_circle_km, rider_class
from spokes.operators.grouped import count_by, grouped_stats, top_n_per_group
from spokes.operators.small_side import broadcast_if_small


def station_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (start id, end id), names ignored."""
    both = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return grouped_stats(both, ["start_station_id", "end_station_id"]).select(
        "start_station_id", "end_station_id", "trip_count", "avg_trip_duration")


def top_station_pairs_per_month(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest (start id, end id) pairs of each calendar month."""
    kept = trips.where(F.col("year").isNotNull() & F.col("start_station_id").isNotNull()
                       & F.col("end_station_id").isNotNull())
    counts = count_by(kept, ["year", "month", "start_station_id", "end_station_id"])
    order = [F.col("trip_count").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    return top_n_per_group(counts, ["year", "month"], order, n).select(
        "year", "month", "rank", "start_station_id", "end_station_id", "trip_count")


def round_trips_per_station(trips: DataFrame) -> DataFrame:
    """Trips, trips returning to their start and the round-trip share per station."""
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("end_station_id") == F.col("start_station_id")).alias("round_trips"))
            .withColumn("round_trip_share", F.col("round_trips") / F.col("trips")))


def station_net_flow_per_day(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per (date, station).

    Departures count at (start_date, start id), arrivals at (end_date, end
    id). Each trip yields up to two tagged ends, aggregated in one shuffle.
    """
    ends = trips.select(
        F.explode(F.array(
            F.struct(F.col("start_date").alias("flow_date"), F.col("start_station_id").alias("station_id"),
                     F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("end_date").alias("flow_date"), F.col("end_station_id").alias("station_id"),
                     F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )).alias("e")
    ).select("e.*").where(F.col("flow_date").isNotNull() & F.col("station_id").isNotNull())
    return (ends.groupBy("flow_date", "station_id")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("net_flow", F.col("arrivals") - F.col("departures")))


def station_first_last_seen(trips: DataFrame) -> DataFrame:
    """Per start station: trips, first and last start, distinct names."""
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.min("started_at").alias("first_start"),
                 F.max("started_at").alias("last_start"),
                 F.count_distinct("start_station_name").alias("name_count")))


def month_labels(first: str, last: str) -> list[tuple[int, int]]:
    """(year, month) pairs from ``first`` to ``last`` ('YYYY-MM'), inclusive."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def station_month_pivot(trips: DataFrame, first_month: str = "2019-09",
                        last_month: str = "2020-03") -> DataFrame:
    """One row per start station with a trip-count column per month.

    The month columns are fixed by the parameters, so the pivot is a single
    conditional aggregate with no extra pass to discover pivot values.
    Trips in other months count in ``total_trips`` only.
    """
    kept = trips.where(F.col("start_station_id").isNotNull() & F.col("start_date").isNotNull())
    cols = [
        F.count_if((F.col("year") == y) & (F.col("month") == m)).alias(f"trips_{y:04d}_{m:02d}")
        for y, m in month_labels(first_month, last_month)
    ]
    return kept.groupBy("start_station_id").agg(*cols, F.count(F.lit(1)).alias("total_trips"))


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Station ids used under two or more exact names, start and end uses.

    (id, name) uses are counted first, so the names list per id holds only
    distinct names, never one entry per trip.
    """
    uses = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("name")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("name")),
    )).alias("u")).select("u.*").where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
    per_name = uses.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("station_id")
            .agg(F.array_sort(F.collect_list("name")).alias("names"),
                 F.count(F.lit(1)).cast("int").alias("name_count"),
                 F.sum("n").alias("uses"))
            .where(F.col("name_count") >= 2))


def unknown_station_ids(trip_ends: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids on trip ends that the directory lacks.

    ``trip_ends`` has one row per trip end: ``station_id`` (bigint) and
    ``started_at`` (the trip's parsed start). Ends are counted per id before
    the anti-join, so the join sees one row per distinct id.
    """
    per_id = (trip_ends.where(F.col("station_id").isNotNull())
              .groupBy("station_id")
              .agg(F.count(F.lit(1)).alias("trip_ends"), F.min("started_at").alias("first_seen")))
    known = broadcast_if_small(stations.select("station_id").where(F.col("station_id").isNotNull()))
    return per_id.join(known, "station_id", "left_anti")


def _directory_positions(stations: DataFrame) -> DataFrame:
    return broadcast_if_small(stations.select("station_id", "latitude", "longitude"))


def fill_legacy_coordinates(legacy_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Canonical legacy trips with start and end positions from the directory.

    Two left joins against the broadcast directory keep every trip row;
    positions are NULL for NULL or unlisted ids.
    """
    pos = _directory_positions(stations)
    s = pos.select(F.col("station_id").alias("_sid"), F.col("latitude").alias("_slat"),
                   F.col("longitude").alias("_slng"))
    e = pos.select(F.col("station_id").alias("_eid"), F.col("latitude").alias("_elat"),
                   F.col("longitude").alias("_elng"))
    t = (legacy_trips
         .join(s, F.col("start_station_id").try_cast("bigint") == F.col("_sid"), "left")
         .join(e, F.col("end_station_id").try_cast("bigint") == F.col("_eid"), "left"))
    return (t.withColumn("start_lat", F.col("_slat")).withColumn("start_lng", F.col("_slng"))
            .withColumn("end_lat", F.col("_elat")).withColumn("end_lng", F.col("_elng"))
            .drop("_sid", "_slat", "_slng", "_eid", "_elat", "_elng"))


def trip_distance_stats(trips: DataFrame) -> DataFrame:
    """Trips, total and mean great-circle km per (year, month, rider class).

    Expects positions on every trip (legacy ones filled from the directory);
    trips missing any coordinate or a year are dropped.
    """
    kept = trips.where(F.col("year").isNotNull() & F.col("start_lat").isNotNull()
                       & F.col("start_lng").isNotNull() & F.col("end_lat").isNotNull()
                       & F.col("end_lng").isNotNull())
    return (kept.select("year", "month", rider_class("member_casual").alias("rider_class"),
                        great_circle_km("start_lat", "start_lng", "end_lat", "end_lng").alias("km"))
            .groupBy("year", "month", "rider_class")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("km").alias("total_km"))
            .withColumn("avg_km", F.col("total_km") / F.col("trips")))


def station_capacity_pressure(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per dock per (start date, station) for stations with docks.

    Departures are counted per (date, id) first; only those aggregates meet
    the broadcast directory.
    """
    deps = (trips.where(F.col("start_date").isNotNull() & F.col("start_station_id").isNotNull())
            .groupBy("start_date", F.col("start_station_id").try_cast("bigint").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("departures"))
            .where(F.col("station_id").isNotNull()))
    docks = broadcast_if_small(stations.where(F.col("dock_count") > 0).select("station_id", "dock_count"))
    return (deps.join(docks, "station_id")
            .select("start_date", "station_id", "departures", "dock_count",
                    (F.col("departures") / F.col("dock_count")).alias("departures_per_dock")))


def rebalancing_needs(trips: DataFrame) -> DataFrame:
    """Typical hourly imbalance of each station, for planning bike moves.

    Per (station, hour of day): departures (trips starting there in that
    hour), arrivals (trips ending there in that hour) over the whole data,
    and the mean daily net outflow = (departures - arrivals) / the number
    of distinct start dates in the data. Positive values mean the station
    empties in that hour and needs bikes brought in beforehand.
    """
    days = trips.select(F.count_distinct("start_date")).scalar()
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.hour("started_at").alias("hour"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.hour("ended_at").alias("hour"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*").where(F.col("station_id").isNotNull() & F.col("hour").isNotNull())
    return (ends.groupBy("station_id", "hour")
            .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("avg_daily_net_outflow", (F.col("departures") - F.col("arrivals")) / days))



def station_peak_hours(trips: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest departure hours (0-23 of the start) of each start
    station, over the whole data; ties go to the earlier hour."""
    started = trips.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
    counts = count_by(started.select("start_station_id", F.hour("started_at").alias("hour")),
                      ["start_station_id", "hour"], "departures")
    return top_n_per_group(counts, ["start_station_id"], [F.col("departures").desc(), F.col("hour").asc()], n)
