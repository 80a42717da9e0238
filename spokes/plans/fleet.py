"""Jobs about the size and the whereabouts of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators.docks import bike_stands, stockouts
from spokes.operators.fleet import free_ride_ends, peak_trips_per_day
from spokes.operators.quality import dedup_trips
from spokes.plans.common import ENRICHED_TRIPS_SQL, canonical_from_tables
from spokes.schema import MODERN_COLUMNS
from spokes.sources.tables import read_legacy, read_modern, read_stations


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once on each day, to size the fleet."""
    return peak_trips_per_day(dedup_trips(canonical_from_tables(spark, data_dir)))


# Counts the trips around every start and every midnight one by one.
PEAK_BIKES_IN_USE_SQL = ENRICHED_TRIPS_SQL + """
, trips AS (SELECT started_at, ended_at FROM (SELECT DISTINCT * FROM canonical) WHERE ended_at > started_at),
moments AS (
  SELECT started_at AS moment FROM trips
  UNION SELECT unnest(generate_series(date_trunc('day', started_at), ended_at - INTERVAL 1 SECOND, INTERVAL 1 DAY)) FROM trips
), levels AS (
  SELECT moment, count(*) AS n FROM moments JOIN trips ON started_at <= moment AND ended_at > moment GROUP BY moment
)
SELECT CAST(moment AS DATE) AS use_date, n AS peak_trips, moment AS peak_at FROM levels
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


def locate_free_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest listed station to every ride start and end away from a dock."""
    return free_ride_ends(read_modern(spark, data_dir).select(*MODERN_COLUMNS), read_stations(spark, data_dir))


# Measures the distance to every station.
LOCATE_FREE_BIKES_SQL = """
WITH rides AS (SELECT DISTINCT * FROM modern_rides),
ends AS (
  SELECT ride_id, 'start' AS ride_end, start_lat AS lat, start_lng AS lng FROM rides WHERE start_station_id IS NULL
  UNION ALL SELECT ride_id, 'end', end_lat, end_lng FROM rides WHERE end_station_id IS NULL
), free AS (SELECT *, row_number() OVER () AS n FROM ends WHERE lat IS NOT NULL AND lng IS NOT NULL),
measured AS (
  SELECT free.*, station_id, 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(latitude - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lng) / 2), 2)))) AS distance_km
  FROM free LEFT JOIN (SELECT * FROM station_directory WHERE latitude IS NOT NULL AND longitude IS NOT NULL) ON true
)
SELECT ride_id, ride_end, lat, lng, station_id, distance_km FROM measured
QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance_km, station_id) = 1
"""


def station_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The times at which a station had run out of bikes, following every bike from dock to dock."""
    return stockouts(bike_stands(read_legacy(spark, data_dir)))


# Looks for another bike at the station at each departure from it.
STATION_STOCKOUTS_SQL = r"""
WITH trips AS (
  SELECT bikeid, CAST(trip_id AS VARCHAR) AS ride_id, CAST(from_station_id AS VARCHAR) AS start_id, CAST(to_station_id AS VARCHAR) AS end_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS started_at,
    CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') END AS ended_at
  FROM (SELECT DISTINCT * FROM legacy_trips)
), ordered AS (
  SELECT *, row_number() OVER w AS n, lead(started_at) OVER w AS next_start FROM trips WHERE bikeid IS NOT NULL AND ended_at >= started_at
  WINDOW w AS (PARTITION BY bikeid ORDER BY started_at, ride_id, ended_at, start_id NULLS FIRST, end_id NULLS FIRST)
), stands AS (
  SELECT start_id AS station_id, CAST('-infinity' AS TIMESTAMP) AS since, started_at AS until FROM ordered WHERE n = 1 AND start_id IS NOT NULL
  UNION ALL SELECT end_id, ended_at, coalesce(next_start, CAST('infinity' AS TIMESTAMP)) FROM ordered
  WHERE end_id IS NOT NULL AND coalesce(next_start > ended_at, true)
), departures AS (SELECT DISTINCT station_id, until AS empty_from FROM stands WHERE until < CAST('infinity' AS TIMESTAMP))
SELECT station_id, empty_from, min(since) FILTER (since > empty_from) AS empty_to
FROM departures JOIN stands USING (station_id) GROUP BY station_id, empty_from
HAVING count(*) FILTER (since <= empty_from AND until > empty_from) = 0
"""
