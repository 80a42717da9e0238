"""How many bikes are out at once, and which station a free bike stands nearest to."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import great_circle_km
from spokes.functions.columns import EARTH_RADIUS_KM
from spokes.workspace import shared_root


def peak_trips_per_day(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the first such moment.

    A trip is under way from its start up to, not at, its end; others than those that
    end after they start do not count. Starts and ends are added up by second, so a
    day has at most 86,400 changes to run through, whatever the number of trips. What
    is still out at midnight is carried from day to day, also over days without any
    start or end.
    """
    changes = (trips.where("ended_at > started_at")
               .select(F.inline(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("step")),
                                        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("step")))))
               .groupBy("at").agg(F.sum("step").alias("step")).withColumn("use_date", F.to_date("at")))
    # One row per date.
    by_date = Window.orderBy("first")
    days = (changes.groupBy(F.col("use_date").alias("first")).agg(F.sum("step").alias("net"))
            .withColumn("after", F.sum("net").over(by_date)).withColumn("next", F.lead("first").over(by_date)))
    dates = F.explode(F.sequence("first", F.coalesce(F.date_sub("next", 1), "first"))).alias("use_date")
    carried = days.select("first", "net", "after", dates).select(
        "use_date", F.when(F.col("use_date") == F.col("first"), F.col("after") - F.col("net")).otherwise(F.col("after")).alias("carried"))
    midnights = carried.select(F.col("use_date").cast("timestamp_ntz").alias("at"), F.lit(0).cast("bigint").alias("step"), "use_date")
    under_way = F.col("carried") + F.sum("step").over(Window.partitionBy("use_date").orderBy("at"))
    return (changes.unionByName(midnights).join(carried, "use_date").select("use_date", "at", under_way.alias("n"))
            .groupBy("use_date").agg(F.min(F.struct((-F.col("n")).alias("less"), "at")).alias("top"))
            .select("use_date", (-F.col("top.less")).alias("peak_trips"), F.col("top.at").alias("peak_at"))
            .where("peak_trips > 0"))


def _cell(lat: Column, lng: Column, size: float) -> list[Column]:
    """The cube of edge ``size`` (in Earth radii) that a point of the globe lies in."""
    phi, lam = F.radians(lat), F.radians(lng)
    return [F.floor(x / size) for x in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def nearest_stations(places: DataFrame, stations: DataFrame, first_km: float = 1.0) -> DataFrame:
    """(lat, lng, station_id, distance_km): the nearest station to each distinct place.

    Space is cut into cubes, and a place meets only stations in its own and the 26
    cubes around it. Any station outside is farther away than a cube's edge, so a
    nearer one that was found is the nearest of all. Other places go on with cubes
    four times as large. Cubes, unlike degrees, need no care at poles and date line.
    Among equally near stations the smallest id wins; without any station
    both values are NULL.
    """
    shared_root(places.sparkSession)  # names the checkpoint folder
    listed = stations.where("latitude is not null and longitude is not null").select("station_id", "latitude", "longitude")
    left, found, size = places.select("lat", "lng").distinct(), None, first_km / EARTH_RADIUS_KM
    names = ["x", "y", "z"]
    around = F.explode(F.array(*[F.struct(*[F.lit(k).alias(f"d{n}") for k, n in zip(step, names)]) for step in product((-1, 0, 1), repeat=3)]))
    while True:
        held = (listed.select("*", *[c.alias(n) for c, n in zip(_cell(F.col("latitude"), F.col("longitude"), size), names)], around.alias("d"))
                .select("station_id", "latitude", "longitude", *[(F.col(n) + F.col(f"d.d{n}")).alias(n) for n in names]))
        km = great_circle_km("lat", "lng", "latitude", "longitude").alias("distance_km")
        met = (left.select("lat", "lng", *[c.alias(n) for c, n in zip(_cell(F.col("lat"), F.col("lng"), size), names)]).join(held, names, "left")
               .groupBy("lat", "lng").agg(F.min(F.when(F.col("station_id").isNotNull(), F.struct(km, "station_id"))).alias("best"))
               .select("lat", "lng", "best.station_id", "best.distance_km").checkpoint())
        if size >= 2:  # every place met every station
            return met if found is None else found.unionByName(met)
        sure = F.coalesce(F.col("distance_km") <= size * EARTH_RADIUS_KM, F.lit(False))
        found = met.where(sure) if found is None else found.unionByName(met.where(sure))
        left, size = met.where(~sure), size * 4
        if left.isEmpty():
            return found


def free_ride_ends(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Ride starts and ends away from a dock, each with its nearest station.

    Exact repeated rides count once.
    """
    ends = F.inline(F.array(*[F.struct(F.lit(end).alias("ride_end"), F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"),
                                       F.col(f"{end}_station_id").alias("docked")) for end in ("start", "end")]))
    free = rides.distinct().select("ride_id", ends).where("docked is null and lat is not null and lng is not null").drop("docked")
    return free.join(nearest_stations(free, stations), ["lat", "lng"], "left").select(
        "ride_id", "ride_end", "lat", "lng", "station_id", "distance_km")
