"""Table-level building blocks shared by the jobs in ``spokes.plans``.

Each job is a function ``job(spark, data_dir)`` that reads the trip tables
from ``data_dir`` and returns a lazy DataFrame. The SQL constants are the
same computations written for DuckDB over the raw tables (registered as
views under their table names); the tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators.enrich import enrich_trips
from spokes.operators.harmonize import canonical_trips
from spokes.sources.tables import read_legacy, read_modern

# DuckDB: the canonical trips over legacy_trips and modern_rides, then the
# enriched trips. Query SQL below starts from this WITH list.
ENRICHED_TRIPS_SQL = r"""
WITH legacy AS (
  SELECT
    CAST(trip_id AS VARCHAR) AS ride_id,
    'classic_bike' AS rideable_type,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS started_at,
    CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') END AS ended_at,
    from_station_name AS start_station_name,
    CAST(from_station_id AS VARCHAR) AS start_station_id,
    to_station_name AS end_station_name,
    CAST(to_station_id AS VARCHAR) AS end_station_id,
    CAST(NULL AS DOUBLE) AS start_lat,
    CAST(NULL AS DOUBLE) AS start_lng,
    CAST(NULL AS DOUBLE) AS end_lat,
    CAST(NULL AS DOUBLE) AS end_lng,
    usertype AS member_casual,
    gender,
    CAST(birthyear AS INTEGER) AS birthyear,
    TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) AS tripduration
  FROM legacy_trips
),
modern_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S') END AS started_ts,
    CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(ended_at, '%Y-%m-%d %H:%M:%S') END AS ended_ts
  FROM modern_rides
),
modern AS (
  SELECT
    ride_id, rideable_type,
    started_ts AS started_at, ended_ts AS ended_at,
    start_station_name, CAST(start_station_id AS VARCHAR) AS start_station_id,
    end_station_name, CAST(end_station_id AS VARCHAR) AS end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual,
    CAST(NULL AS VARCHAR) AS gender,
    CAST(NULL AS INTEGER) AS birthyear,
    CAST(date_diff('second', started_ts, ended_ts) AS DOUBLE) AS tripduration
  FROM modern_parsed
),
canonical AS (
  SELECT * FROM legacy UNION ALL SELECT * FROM modern
),
enriched AS (
  SELECT *,
    CAST(started_at AS DATE) AS start_date,
    CAST(ended_at AS DATE) AS end_date,
    CAST(month(started_at) AS INTEGER) AS month,
    CAST(year(started_at) AS INTEGER) AS year,
    CAST(day(started_at) AS INTEGER) AS day,
    CAST(2019 - birthyear AS INTEGER) AS age
  FROM canonical
)
"""


def canonical_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips over the legacy and modern tables in ``data_dir``."""
    return canonical_trips(read_legacy(spark, data_dir), read_modern(spark, data_dir))


def enriched_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips over the legacy and modern tables in ``data_dir``."""
    return enrich_trips(canonical_from_tables(spark, data_dir))


def canonical_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips with a ``source`` column: 'legacy' or 'modern'."""
    from pyspark.sql import functions as F

    from spokes.operators.harmonize import harmonize_legacy, harmonize_modern

    legacy = harmonize_legacy(read_legacy(spark, data_dir)).withColumn("source", F.lit("legacy"))
    modern = harmonize_modern(read_modern(spark, data_dir)).withColumn("source", F.lit("modern"))
    return legacy.unionByName(modern)
