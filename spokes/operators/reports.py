"""The six trip reports, each a lazy function of enriched trips or of their sums.

* average trip duration per start date
* trips per start date
* the busiest start station of each calendar month
* the three busiest start stations on each of the trailing fifteen dates
* duration and trip count by gender
* the ages with the longest and shortest mean durations

A station is the pair (id, name), compared exactly, so a renamed station
counts twice and a NULL name is a value of its own. Ties are broken by
station id in text order, then name with NULLs last, so every report is
deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.grouped import (
    SECONDS,
    TIMED,
    TRIPS,
    both_extremes,
    count_by,
    grouped_stats,
    mean_duration,
    sums_by,
    top_n_per_group,
    trailing_range,
)

# Gender values counted by the gender report; matched exactly.
REPORTED_GENDERS = ("Male", "Female")
# Plausible rider ages, inclusive.
MIN_AGE, MAX_AGE = 16, 100
# Fewest trips an age needs to be reported.
MIN_TRIPS_PER_AGE = 10

STATION_KEYS = ("start_station_id", "start_station_name")


def _station_order():
    return [F.col("station_count").desc(), F.col("start_station_id").asc(),
            F.col("start_station_name").asc_nulls_last()]


def avg_duration_per_day(trips: DataFrame) -> DataFrame:
    """start_date, avg_trip_duration; NULL date is a group; sorted by date."""
    return (trips.groupBy("start_date")
            .agg(mean_duration(trips).alias("avg_trip_duration"))
            .orderBy("start_date"))


def trips_per_day(trips: DataFrame) -> DataFrame:
    """start_date, trip_count; counts sum to the input rows; sorted by date."""
    return count_by(trips, ["start_date"]).orderBy("start_date")


def station_counts_per_month(trips: DataFrame) -> DataFrame:
    """Trips per (year, month, start station id, name), NULL id dropped."""
    return count_by(trips.where(F.col("start_station_id").isNotNull()),
                    ["year", "month", *STATION_KEYS], "station_count")


def top_station_per_month(trips: DataFrame) -> DataFrame:
    """The busiest start station of each (year, month), sorted by year, month."""
    counts = station_counts_per_month(trips)
    return (top_n_per_group(counts, ["year", "month"], _station_order(), 1)
            .select("year", "month", *STATION_KEYS, "station_count")
            .orderBy("year", "month"))


def top_stations_trailing(trips: DataFrame, n: int = 3, days: int = 14) -> DataFrame:
    """The ``n`` busiest start stations on each date of the trailing range.

    The latest date is taken over all trips before stations are filtered,
    then dates from latest - ``days`` through latest are kept.
    """
    recent = trailing_range(trips, "start_date", days).where(F.col("start_station_id").isNotNull())
    counts = count_by(recent, ["start_date", *STATION_KEYS], "station_count")
    return (top_n_per_group(counts, ["start_date"], _station_order(), n)
            .select("start_date", *STATION_KEYS, "station_count", "rank")
            .orderBy("start_date", "rank"))


def duration_by_gender(trips: DataFrame) -> DataFrame:
    """Mean duration and trips for exactly 'Male' / 'Female', longest first."""
    return (grouped_stats(trips.where(F.col("gender").isin(*REPORTED_GENDERS)), ["gender"])
            .select("gender", "avg_trip_duration", "trip_count")
            .orderBy(F.col("avg_trip_duration").desc_nulls_last(), "gender"))


def duration_by_age(trips: DataFrame) -> DataFrame:
    """Mean duration and trips per age 16..100 with at least 10 trips."""
    plausible = trips.where(F.col("age").between(MIN_AGE, MAX_AGE))
    return (grouped_stats(plausible, ["age"], min_count=MIN_TRIPS_PER_AGE)
            .select("age", "avg_trip_duration", "trip_count"))


def age_duration_extremes(trips: DataFrame, k: int = 10) -> DataFrame:
    """Ten ages with the longest and ten with the shortest mean duration."""
    return both_extremes(duration_by_age(trips), "avg_trip_duration", k, "age")


# Report folder name -> report function, in the order the run-all job writes them.
REPORTS = {
    "average_trip_duration_per_day": avg_duration_per_day,
    "trips_per_day": trips_per_day,
    "most_popular_starting_station_per_month": top_station_per_month,
    "top_3_stations_last_two_weeks": top_stations_trailing,
    "gender_trip_duration_analysis": duration_by_gender,
    "top_ages_longest_shortest_trips": age_duration_extremes,
}


def report_sums(trips: DataFrame, *by: str) -> DataFrame:
    """All that the six reports need of enriched trips, in one pass over them, for each value of ``by``.

    ``part`` tells the sums of each date and station from those of each gender and
    age. Their number is bounded by the calendar and the stations, and sums of
    several tables, or of what a delivery changes, can be added up.
    """
    keys = ("part", "start_date", *STATION_KEYS, "gender", "age")
    kinds = {f.name: f.dataType for f in trips.schema}
    wanted = {"day": ("start_date", *STATION_KEYS), "rider": ("gender", "age")}
    parts = F.inline(F.array(*[F.struct(F.lit(part).alias("part"), *[
        (F.col(c) if c in columns else F.lit(None)).cast(kinds[c]).alias(c) for c in keys[1:]]) for part, columns in wanted.items()]))
    have = [c for c in (TRIPS, TIMED, SECONDS, "tripduration") if c in trips.columns]
    return sums_by(trips.select(*by, *have, parts), *by, *keys)


def report_sums_total(*sums: DataFrame) -> DataFrame:
    """Sums of several tables added up, without groups that have no trips left."""
    keys = ("part", "start_date", *STATION_KEYS, "gender", "age")
    rows = reduce(DataFrame.unionByName, [s.select(*keys, TRIPS, TIMED, SECONDS) for s in sums])
    return sums_by(rows, *keys).where(F.col(TRIPS) > 0)


def of_part(sums: DataFrame, report: str) -> DataFrame:
    """The sums that a report reads, with the calendar columns."""
    part = "rider" if report in ("gender_trip_duration_analysis", "top_ages_longest_shortest_trips") else "day"
    return sums.where(F.col("part") == part).withColumns({"year": F.year("start_date"), "month": F.month("start_date")})
