"""Jobs for harmonization, enrichment and the six trip reports.

Every job reads the two trip tables in ``data_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import harmonize as H
from spokes.operators import reports as R
from spokes.operators.grouped import trailing_range
from spokes.plans.common import ENRICHED_TRIPS_SQL, canonical_from_tables, enriched_from_tables
from spokes.sources.tables import read_legacy, read_modern

_CANONICAL_LIST = (
    "ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
    "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, "
    "member_casual, gender, birthyear, tripduration"
)


def harmonize_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy trips mapped onto the canonical schema."""
    return H.harmonize_legacy(read_legacy(spark, data_dir))


HARMONIZE_LEGACY_SQL = ENRICHED_TRIPS_SQL + "SELECT * FROM legacy"


def harmonize_modern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modern rides mapped onto the canonical schema."""
    return H.harmonize_modern(read_modern(spark, data_dir))


HARMONIZE_MODERN_SQL = ENRICHED_TRIPS_SQL + "SELECT * FROM modern"


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_id and wall-clock duration of every modern ride."""
    return H.trip_duration(read_modern(spark, data_dir))


TRIP_DURATION_SQL = ENRICHED_TRIPS_SQL + "SELECT ride_id, tripduration FROM modern"


def canonical_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts stacked in the canonical schema, every row kept."""
    return canonical_from_tables(spark, data_dir)


CANONICAL_TRIPS_SQL = ENRICHED_TRIPS_SQL + "SELECT * FROM canonical"


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips with calendar columns and rider age."""
    return enriched_from_tables(spark, data_dir)


ENRICH_TRIPS_SQL = ENRICHED_TRIPS_SQL + "SELECT * FROM enriched"


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count per start date (NULL date included), sorted by date."""
    return R.trips_per_day(enriched_from_tables(spark, data_dir))


TRIPS_PER_DAY_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_date, count(*) AS trip_count FROM enriched
GROUP BY start_date ORDER BY start_date NULLS FIRST
"""


def avg_duration_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per start date, sorted by date."""
    return R.avg_duration_per_day(enriched_from_tables(spark, data_dir))


AVG_DURATION_PER_DAY_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_date, avg(tripduration) AS avg_trip_duration FROM enriched
GROUP BY start_date ORDER BY start_date NULLS FIRST
"""


def station_counts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (year, month, start station id, name)."""
    return R.station_counts_per_month(enriched_from_tables(spark, data_dir))


STATION_COUNTS_PER_MONTH_SQL = ENRICHED_TRIPS_SQL + """
SELECT year, month, start_station_id, start_station_name, count(*) AS station_count
FROM enriched WHERE start_station_id IS NOT NULL
GROUP BY year, month, start_station_id, start_station_name
"""


def top_station_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest start station of each calendar month."""
    return R.top_station_per_month(enriched_from_tables(spark, data_dir))


TOP_STATION_PER_MONTH_SQL = ENRICHED_TRIPS_SQL + """
, counts AS (
  SELECT year, month, start_station_id, start_station_name, count(*) AS station_count
  FROM enriched WHERE start_station_id IS NOT NULL
  GROUP BY year, month, start_station_id, start_station_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY station_count DESC,
    start_station_id ASC, start_station_name ASC NULLS LAST) AS rn
  FROM counts
)
SELECT year, month, start_station_id, start_station_name, station_count
FROM ranked WHERE rn = 1 ORDER BY year NULLS FIRST, month NULLS FIRST
"""


def trailing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips of the last fifteen start dates of the data."""
    return trailing_range(enriched_from_tables(spark, data_dir), "start_date", 14)


TRAILING_TRIPS_SQL = ENRICHED_TRIPS_SQL + """
SELECT * FROM enriched
WHERE start_date >= (SELECT max(start_date) FROM enriched) - INTERVAL 14 DAY
"""


def top_stations_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest start stations on each of the last fifteen dates."""
    return R.top_stations_trailing(enriched_from_tables(spark, data_dir))


TOP_STATIONS_TRAILING_SQL = ENRICHED_TRIPS_SQL + """
, recent AS (
  SELECT * FROM enriched
  WHERE start_date >= CAST((SELECT max(start_date) FROM enriched) - INTERVAL 14 DAY AS DATE)
    AND start_station_id IS NOT NULL
), counts AS (
  SELECT start_date, start_station_id, start_station_name, count(*) AS station_count
  FROM recent GROUP BY start_date, start_station_id, start_station_name
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY start_date ORDER BY station_count DESC,
    start_station_id ASC, start_station_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM counts
)
SELECT start_date, start_station_id, start_station_name, station_count, rank
FROM ranked WHERE rank <= 3 ORDER BY start_date, rank
"""


def duration_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and trips for male and female riders."""
    return R.duration_by_gender(enriched_from_tables(spark, data_dir))


DURATION_BY_GENDER_SQL = ENRICHED_TRIPS_SQL + """
SELECT gender, avg(tripduration) AS avg_trip_duration, count(*) AS trip_count
FROM enriched WHERE gender IN ('Male', 'Female')
GROUP BY gender ORDER BY avg_trip_duration DESC NULLS LAST, gender
"""


def duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and trips per plausible age with enough trips."""
    return R.duration_by_age(enriched_from_tables(spark, data_dir))


DURATION_BY_AGE_SQL = ENRICHED_TRIPS_SQL + """
SELECT age, avg(tripduration) AS avg_trip_duration, count(*) AS trip_count
FROM enriched WHERE age BETWEEN 16 AND 100
GROUP BY age HAVING count(*) >= 10
"""


def age_duration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten ages with the longest and ten with the shortest mean duration."""
    return R.age_duration_extremes(enriched_from_tables(spark, data_dir))


AGE_DURATION_EXTREMES_SQL = ENRICHED_TRIPS_SQL + """
, by_age AS (
  SELECT age, avg(tripduration) AS avg_trip_duration, count(*) AS trip_count
  FROM enriched WHERE age BETWEEN 16 AND 100
  GROUP BY age HAVING count(*) >= 10
)
SELECT * FROM (SELECT *, 'longest' AS category FROM by_age
               ORDER BY avg_trip_duration DESC NULLS LAST, age LIMIT 10)
UNION ALL
SELECT * FROM (SELECT *, 'shortest' AS category FROM by_age
               ORDER BY avg_trip_duration ASC NULLS LAST, age LIMIT 10)
"""
