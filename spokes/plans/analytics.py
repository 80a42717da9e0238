"""Jobs for calendar, rider, station and bike analytics over the trip tables.

Every job reads the tables in ``data_dir`` and returns a lazy DataFrame;
the ``*_SQL`` constants state the same result for DuckDB over the raw
tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import bikes as B
from spokes.operators import calendar as C
from spokes.operators import stations as S
from spokes.operators.enrich import enrich_trips
from spokes.operators.harmonize import harmonize_legacy, harmonize_modern, stack_trips
from spokes.plans.common import (
    ENRICHED_TRIPS_SQL,
    canonical_with_source,
    enriched_from_tables,
)
from spokes.sources.tables import read_legacy, read_modern, read_stations

_RIDER_CLASS_SQL = (
    "CASE WHEN member_casual IN ('Subscriber', 'member') THEN 'member' "
    "WHEN member_casual IN ('Customer', 'casual') THEN 'casual' END"
)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration by weekday (1 = Monday) and hour of day."""
    return C.weekday_hour_profile(enriched_from_tables(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = ENRICHED_TRIPS_SQL + """
SELECT CAST(isodow(started_at) AS INTEGER) AS weekday, CAST(hour(started_at) AS INTEGER) AS hour,
       count(*) AS trip_count, avg(tripduration) AS avg_trip_duration
FROM enriched WHERE started_at IS NOT NULL GROUP BY 1, 2
"""


def member_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member, casual and other trips per day with the member share."""
    return C.member_share_per_day(enriched_from_tables(spark, data_dir))


MEMBER_SHARE_PER_DAY_SQL = ENRICHED_TRIPS_SQL + f"""
, d AS (
  SELECT start_date,
    count(*) FILTER (WHERE ({_RIDER_CLASS_SQL}) = 'member') AS member_trips,
    count(*) FILTER (WHERE ({_RIDER_CLASS_SQL}) = 'casual') AS casual_trips,
    count(*) FILTER (WHERE ({_RIDER_CLASS_SQL}) IS NULL) AS other_trips
  FROM enriched WHERE start_date IS NOT NULL GROUP BY start_date
)
SELECT *, CASE WHEN member_trips + casual_trips > 0
               THEN CAST(member_trips AS DOUBLE) / (member_trips + casual_trips) END AS member_share
FROM d
"""


def duration_by_rider_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and mean duration for members and casual riders."""
    return C.duration_by_rider_class(enriched_from_tables(spark, data_dir))


DURATION_BY_RIDER_CLASS_SQL = ENRICHED_TRIPS_SQL + f"""
SELECT year, month, {_RIDER_CLASS_SQL} AS rider_class, count(*) AS trip_count,
       avg(tripduration) AS avg_trip_duration
FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2, 3
"""


def rideable_type_mix_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per bike type and month with their share of the month."""
    return C.rideable_type_mix_per_month(enriched_from_tables(spark, data_dir))


RIDEABLE_TYPE_MIX_PER_MONTH_SQL = ENRICHED_TRIPS_SQL + """
, c AS (SELECT year, month, rideable_type, count(*) AS trip_count
        FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY year, month) AS share FROM c
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration, active stations and active days per month."""
    return C.monthly_summary(enriched_from_tables(spark, data_dir))


MONTHLY_SUMMARY_SQL = ENRICHED_TRIPS_SQL + """
SELECT year, month, count(*) AS trip_count, avg(tripduration) AS avg_trip_duration,
       count(DISTINCT start_station_id) AS start_stations, count(DISTINCT start_date) AS active_days
FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2
"""


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with the trailing seven-day total and mean."""
    return C.rolling_trips(enriched_from_tables(spark, data_dir), 7)


ROLLING_7DAY_TRIPS_SQL = ENRICHED_TRIPS_SQL + """
, daily AS (SELECT start_date, count(*) AS trip_count FROM enriched
            WHERE start_date IS NOT NULL GROUP BY 1)
SELECT d.start_date, d.trip_count, CAST(sum(p.trip_count) AS BIGINT) AS trips_7day,
       sum(p.trip_count) / 7.0 AS avg_7day
FROM daily d JOIN daily p
  ON p.start_date BETWEEN CAST(d.start_date - INTERVAL 6 DAY AS DATE) AND d.start_date
GROUP BY 1, 2
"""


def long_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of very short, long and multi-day trips."""
    return C.long_trips_per_day(enriched_from_tables(spark, data_dir))


LONG_TRIPS_PER_DAY_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_date, count(*) AS trip_count,
       count(*) FILTER (WHERE tripduration < 60) AS under_minute,
       count(*) FILTER (WHERE tripduration > 3600) AS over_hour,
       count(*) FILTER (WHERE tripduration > 86400) AS over_day
FROM enriched WHERE start_date IS NOT NULL GROUP BY 1
"""


def trip_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date span and NULL counts of each source layout."""
    return C.trip_date_range(enrich_trips(canonical_with_source(spark, data_dir)))


TRIP_DATE_RANGE_SQL = ENRICHED_TRIPS_SQL + """
, tagged AS (SELECT 'legacy' AS source, CAST(started_at AS DATE) AS start_date, tripduration FROM legacy
             UNION ALL
             SELECT 'modern', CAST(started_at AS DATE), tripduration FROM modern)
SELECT source, count(*) AS trip_rows, min(start_date) AS first_start_date,
       max(start_date) AS last_start_date,
       count(*) FILTER (WHERE start_date IS NULL) AS null_start_rows,
       count(*) FILTER (WHERE tripduration IS NULL) AS null_duration_rows
FROM tagged GROUP BY source
"""


def duration_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration by ten-year age band and gender group."""
    return C.duration_by_age_band(enriched_from_tables(spark, data_dir))


DURATION_BY_AGE_BAND_SQL = ENRICHED_TRIPS_SQL + """
SELECT CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' ||
       CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) AS age_band,
       CASE WHEN gender IN ('Male', 'Female') THEN gender ELSE 'unknown' END AS gender_group,
       count(*) AS trip_count, avg(tripduration) AS avg_trip_duration
FROM enriched WHERE age BETWEEN 16 AND 100 GROUP BY 1, 2
"""


def trips_rollup_month_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration by month and rider class with subtotals."""
    return C.trips_rollup_month_class(enriched_from_tables(spark, data_dir))


TRIPS_ROLLUP_MONTH_CLASS_SQL = ENRICHED_TRIPS_SQL + f"""
, c AS (SELECT *, {_RIDER_CLASS_SQL} AS rider_class FROM enriched WHERE year IS NOT NULL)
SELECT CASE GROUPING(year, month, rider_class) WHEN 0 THEN 'detail' WHEN 1 THEN 'month'
            ELSE 'total' END AS level,
       year, month, rider_class, count(*) AS trip_count, avg(tripduration) AS avg_trip_duration
FROM c GROUP BY GROUPING SETS ((year, month, rider_class), (year, month), ())
"""


def station_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration per origin-destination station pair."""
    return S.station_pair_counts(enriched_from_tables(spark, data_dir))


STATION_PAIR_COUNTS_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_station_id, end_station_id, count(*) AS trip_count, avg(tripduration) AS avg_trip_duration
FROM enriched WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2
"""


def top_station_pairs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest station pairs of each month."""
    return S.top_station_pairs_per_month(enriched_from_tables(spark, data_dir))


TOP_STATION_PAIRS_PER_MONTH_SQL = ENRICHED_TRIPS_SQL + """
, c AS (SELECT year, month, start_station_id, end_station_id, count(*) AS trip_count FROM enriched
        WHERE year IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
        ORDER BY trip_count DESC, start_station_id, end_station_id) AS INTEGER) AS rank FROM c)
SELECT year, month, rank, start_station_id, end_station_id, trip_count FROM r WHERE rank <= 10
"""


def round_trips_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips returning to their start station, per station."""
    return S.round_trips_per_station(enriched_from_tables(spark, data_dir))


ROUND_TRIPS_PER_STATION_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_station_id, count(*) AS trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       CAST(count(*) FILTER (WHERE end_station_id = start_station_id) AS DOUBLE) / count(*) AS round_trip_share
FROM enriched WHERE start_station_id IS NOT NULL GROUP BY 1
"""


def station_net_flow_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return S.station_net_flow_per_day(enriched_from_tables(spark, data_dir))


STATION_NET_FLOW_PER_DAY_SQL = ENRICHED_TRIPS_SQL + """
, ends AS (
  SELECT start_date AS flow_date, start_station_id AS station_id, 1 AS dep, 0 AS arr FROM enriched
  WHERE start_date IS NOT NULL AND start_station_id IS NOT NULL
  UNION ALL
  SELECT end_date, end_station_id, 0, 1 FROM enriched
  WHERE end_date IS NOT NULL AND end_station_id IS NOT NULL
)
SELECT flow_date, station_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM ends GROUP BY 1, 2
"""


def station_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last use of each start station and its name count."""
    return S.station_first_last_seen(enriched_from_tables(spark, data_dir))


STATION_FIRST_LAST_SEEN_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_station_id, count(*) AS trip_count, min(started_at) AS first_start,
       max(started_at) AS last_start, count(DISTINCT start_station_name) AS name_count
FROM enriched WHERE start_station_id IS NOT NULL GROUP BY 1
"""


def station_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station, trips in each month Sep 2019 - Mar 2020 and in total."""
    return S.station_month_pivot(enriched_from_tables(spark, data_dir), "2019-09", "2020-03")


STATION_MONTH_PIVOT_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_station_id,
  count(*) FILTER (WHERE year = 2019 AND month = 9) AS trips_2019_09,
  count(*) FILTER (WHERE year = 2019 AND month = 10) AS trips_2019_10,
  count(*) FILTER (WHERE year = 2019 AND month = 11) AS trips_2019_11,
  count(*) FILTER (WHERE year = 2019 AND month = 12) AS trips_2019_12,
  count(*) FILTER (WHERE year = 2020 AND month = 1) AS trips_2020_01,
  count(*) FILTER (WHERE year = 2020 AND month = 2) AS trips_2020_02,
  count(*) FILTER (WHERE year = 2020 AND month = 3) AS trips_2020_03,
  count(*) AS total_trips
FROM enriched WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1
"""


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids seen under more than one exact name."""
    return S.station_name_variants(enriched_from_tables(spark, data_dir))


STATION_NAME_VARIANTS_SQL = ENRICHED_TRIPS_SQL + """
, uses AS (
  SELECT start_station_id AS station_id, start_station_name AS name FROM canonical
  UNION ALL SELECT end_station_id, end_station_name FROM canonical
), kept AS (SELECT * FROM uses WHERE station_id IS NOT NULL AND name IS NOT NULL)
SELECT station_id, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS name_count,
       count(*) AS uses
FROM kept GROUP BY station_id HAVING count(DISTINCT name) >= 2
"""


def _raw_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    from spokes.functions import parse_wallclock

    legacy = read_legacy(spark, data_dir)
    modern = read_modern(spark, data_dir)
    ls = parse_wallclock("start_time")
    ms = parse_wallclock("started_at")
    return (legacy.select(F.col("from_station_id").alias("station_id"), ls.alias("started_at"))
            .unionByName(legacy.select(F.col("to_station_id").alias("station_id"), ls.alias("started_at")))
            .unionByName(modern.select(F.col("start_station_id").alias("station_id"), ms.alias("started_at")))
            .unionByName(modern.select(F.col("end_station_id").alias("station_id"), ms.alias("started_at"))))


def unknown_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids on trips but not in the station directory."""
    return S.unknown_station_ids(_raw_trip_ends(spark, data_dir), read_stations(spark, data_dir))


UNKNOWN_STATION_IDS_SQL = ENRICHED_TRIPS_SQL + """
, ends AS (
  SELECT TRY_CAST(start_station_id AS BIGINT) AS station_id, started_at FROM legacy
  UNION ALL
  SELECT TRY_CAST(end_station_id AS BIGINT), started_at FROM legacy
  UNION ALL
  SELECT start_station_id, started_ts FROM modern_parsed
  UNION ALL
  SELECT end_station_id, started_ts FROM modern_parsed
)
SELECT station_id, count(*) AS trip_ends, min(started_at) AS first_seen FROM ends
WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM station_directory WHERE station_id IS NOT NULL)
GROUP BY station_id
"""


def _legacy_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fill_legacy_coordinates(harmonize_legacy(read_legacy(spark, data_dir)),
                                     read_stations(spark, data_dir))


def fill_legacy_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy trips with start and end positions from the station directory."""
    return _legacy_with_positions(spark, data_dir).select(
        "ride_id", "start_station_id", "start_lat", "start_lng", "end_station_id", "end_lat", "end_lng")


FILL_LEGACY_COORDINATES_SQL = ENRICHED_TRIPS_SQL + """
SELECT l.ride_id, l.start_station_id, s.latitude AS start_lat, s.longitude AS start_lng,
       l.end_station_id, e.latitude AS end_lat, e.longitude AS end_lng
FROM legacy l
LEFT JOIN station_directory s ON TRY_CAST(l.start_station_id AS BIGINT) = s.station_id
LEFT JOIN station_directory e ON TRY_CAST(l.end_station_id AS BIGINT) = e.station_id
"""


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly straight-line distance by rider class (legacy positions from the directory)."""
    trips = enrich_trips(stack_trips(_legacy_with_positions(spark, data_dir),
                                     harmonize_modern(read_modern(spark, data_dir))))
    return S.trip_distance_stats(trips)


TRIP_DISTANCE_STATS_SQL = ENRICHED_TRIPS_SQL + f"""
, pos AS (
  SELECT CAST(l.started_at AS DATE) AS d, l.member_casual, s.latitude AS lat1, s.longitude AS lng1,
         e.latitude AS lat2, e.longitude AS lng2
  FROM legacy l
  LEFT JOIN station_directory s ON TRY_CAST(l.start_station_id AS BIGINT) = s.station_id
  LEFT JOIN station_directory e ON TRY_CAST(l.end_station_id AS BIGINT) = e.station_id
  UNION ALL
  SELECT CAST(started_at AS DATE), member_casual, start_lat, start_lng, end_lat, end_lng FROM modern
), km AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    {_RIDER_CLASS_SQL} AS rider_class,
    2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
      + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lng2) - radians(lng1)) / 2), 2))))) AS km
  FROM pos WHERE d IS NOT NULL AND lat1 IS NOT NULL AND lng1 IS NOT NULL
    AND lat2 IS NOT NULL AND lng2 IS NOT NULL
)
SELECT year, month, rider_class, count(*) AS trips, sum(km) AS total_km, sum(km) / count(*) AS avg_km
FROM km GROUP BY 1, 2, 3
"""


def station_capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per dock per station and day."""
    return S.station_capacity_pressure(enriched_from_tables(spark, data_dir), read_stations(spark, data_dir))


STATION_CAPACITY_PRESSURE_SQL = ENRICHED_TRIPS_SQL + """
, deps AS (SELECT start_date, TRY_CAST(start_station_id AS BIGINT) AS station_id, count(*) AS departures
           FROM enriched WHERE start_date IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2)
SELECT d.start_date, d.station_id, d.departures, s.dock_count,
       CAST(d.departures AS DOUBLE) / s.dock_count AS departures_per_dock
FROM deps d JOIN station_directory s ON d.station_id = s.station_id WHERE s.dock_count > 0
"""


def bike_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, ride time, active days, first and last use of each bike."""
    return B.bike_utilization(read_legacy(spark, data_dir))


_LEGACY_BIKE_SQL = r"""
, bt AS (
  SELECT bikeid, CAST(trip_id AS VARCHAR) AS ride_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS started_at,
    CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') END AS ended_at,
    CAST(from_station_id AS VARCHAR) AS start_station_id, CAST(to_station_id AS VARCHAR) AS end_station_id,
    TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) AS tripduration
  FROM SRC
)
"""

BIKE_UTILIZATION_SQL = ENRICHED_TRIPS_SQL + _LEGACY_BIKE_SQL.replace("SRC", "legacy_trips") + """
SELECT bikeid, count(*) AS trip_count, sum(tripduration) AS total_duration,
       count(DISTINCT CAST(started_at AS DATE)) AS active_days,
       min(started_at) AS first_start, max(started_at) AS last_start
FROM bt WHERE bikeid IS NOT NULL GROUP BY bikeid
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes moved between trips: next start differs from previous end."""
    return B.bike_relocations(read_legacy(spark, data_dir))


BIKE_RELOCATIONS_SQL = ENRICHED_TRIPS_SQL + _LEGACY_BIKE_SQL.replace(
    "SRC", "(SELECT DISTINCT * FROM legacy_trips)") + """
, o AS (
  SELECT bikeid,
    lag(ride_id) OVER w AS prior_ride_id, ride_id AS next_ride_id,
    lag(end_station_id) OVER w AS from_station_id, start_station_id AS to_station_id,
    lag(ended_at) OVER w AS prev_end, started_at
  FROM bt WHERE bikeid IS NOT NULL AND started_at IS NOT NULL
  WINDOW w AS (PARTITION BY bikeid ORDER BY started_at, ride_id, ended_at NULLS FIRST,
                                 start_station_id NULLS FIRST, end_station_id NULLS FIRST)
)
SELECT bikeid, prior_ride_id, next_ride_id, from_station_id, to_station_id,
       date_diff('second', prev_end, started_at) AS gap_seconds
FROM o WHERE from_station_id IS NOT NULL AND to_station_id IS NOT NULL AND from_station_id <> to_station_id
"""


def station_rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily net outflow of each station by hour of day."""
    return S.rebalancing_needs(enriched_from_tables(spark, data_dir))


STATION_REBALANCING_NEEDS_SQL = ENRICHED_TRIPS_SQL + """
, ends AS (
  SELECT start_station_id AS station_id, CAST(hour(started_at) AS INTEGER) AS hour, 1 AS dep, 0 AS arr
  FROM enriched
  UNION ALL
  SELECT end_station_id, CAST(hour(ended_at) AS INTEGER), 0, 1 FROM enriched
), days AS (SELECT count(DISTINCT start_date) AS n FROM enriched)
SELECT station_id, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dep) - sum(arr) AS DOUBLE) / (SELECT n FROM days) AS avg_daily_net_outflow
FROM ends WHERE station_id IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
"""



def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest departure hours of each start station."""
    return S.station_peak_hours(enriched_from_tables(spark, data_dir), 3)


STATION_PEAK_HOURS_SQL = ENRICHED_TRIPS_SQL + """
, c AS (SELECT start_station_id, CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS departures
        FROM enriched WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY start_station_id ORDER BY departures DESC, hour)
                     AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""
