"""Jobs over the feed of new, corrected and withdrawn rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import ride_feed as R
from spokes.operators.open_data import WITHHELD, open_ride_lines
from spokes.sinks.ride_table import apply_deliveries, current_rides, fold
from spokes.sinks.versions import complete, latest_version, new_version
from spokes.sources.tables import read_ride_feed
from spokes.workspace import run_folder

# DuckDB: the rides that stand after all deliveries, with parsed times.
RIDES_OF_FEED_SQL = r"""
WITH newest AS (
  SELECT * FROM ride_feed QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY feed_no DESC) = 1
), rides AS (
  SELECT *,
    CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S') END AS started_ts,
    CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(ended_at, '%Y-%m-%d %H:%M:%S') END AS ended_ts
  FROM newest WHERE change <> 'withdraw'
)
"""


def merge_ride_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ride table, built from all deliveries so far."""
    folder = run_folder(spark, "ride_table")
    apply_deliveries(read_ride_feed(spark, data_dir), folder)
    fold(spark, folder)
    return current_rides(spark, folder)


MERGE_RIDE_FEED_SQL = RIDES_OF_FEED_SQL + """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
       start_lat, start_lng, end_lat, end_lng, member_casual, rider_id, delivered_at FROM rides
"""


def rides_of_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.standing_rides(R.newest_changes(read_ride_feed(spark, data_dir)))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides too fast, too long or ended before they began: clock errors and lost bikes."""
    return R.speed_outliers(rides_of_feed(spark, data_dir))


TRIP_SPEED_OUTLIERS_SQL = RIDES_OF_FEED_SQL + """
, measured AS (
  SELECT ride_id, start_station_id, end_station_id, CAST(date_diff('second', started_ts, ended_ts) AS DOUBLE) AS tripduration,
    CASE WHEN start_lat + start_lng + end_lat + end_lng IS NOT NULL THEN 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(end_lat - start_lat) / 2), 2)
      + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2)))) END AS distance_km
  FROM rides
), timed AS (
  SELECT *, CASE WHEN tripduration > 0 THEN distance_km / (tripduration / 3600) END AS speed_kmh FROM measured
)
SELECT * FROM (SELECT *, CASE WHEN tripduration <= 0 THEN 'clock_error' WHEN speed_kmh > 40 THEN 'too_fast'
                              WHEN tripduration > 86400 THEN 'lost_bike' END AS reason FROM timed)
WHERE reason IS NOT NULL
"""


def rider_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members keep riding, week by week, after the week of their first ride."""
    return R.cohort_retention(rides_of_feed(spark, data_dir))


RIDER_COHORT_RETENTION_SQL = RIDES_OF_FEED_SQL + """
, weeks AS (
  SELECT DISTINCT rider_id, CAST(date_trunc('week', started_ts) AS DATE) AS ride_week FROM rides
  WHERE rider_id IS NOT NULL AND member_casual = 'member' AND started_ts IS NOT NULL
), cohorts AS (SELECT rider_id, min(ride_week) AS cohort_week FROM weeks GROUP BY rider_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ride_week, CAST(date_diff('day', cohort_week, ride_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(*) AS active_riders, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (rider_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, ride_week, cohort_size
"""


def publish_lines(lines: DataFrame, root: str) -> str:
    """Write the published lines as headed CSV to a new version under ``root``, which replaces earlier ones."""
    folder = new_version(root)
    lines.where(F.col("level") != WITHHELD).write.option("header", True).csv(folder)
    complete(lines.sparkSession, folder)
    return folder


def publish_open_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride figures as open data, each with at least five riders behind it, and how many rides are withheld."""
    root = run_folder(spark, "open_rides")
    lines = open_ride_lines(rides_of_feed(spark, data_dir))
    publish_lines(lines, root)
    published = spark.read.schema(lines.schema).option("header", True).csv(latest_version(spark, root))
    return published.unionByName(lines.where(F.col("level") == WITHHELD))


PUBLISH_OPEN_RIDES_SQL = RIDES_OF_FEED_SQL + """
, started AS (
  SELECT CAST(started_ts AS DATE) AS day, CAST(date_trunc('month', started_ts) AS DATE) AS month, rider_id,
    CAST(start_station_id AS VARCHAR) AS start_id, CAST(end_station_id AS VARCHAR) AS end_id, date_diff('second', started_ts, ended_ts) AS seconds
  FROM rides WHERE started_ts IS NOT NULL
), a AS (SELECT *, count(DISTINCT rider_id) OVER (PARTITION BY day, start_id, end_id) >= 5 AS out FROM started),
b AS (SELECT * REPLACE (count(DISTINCT rider_id) OVER (PARTITION BY day, start_id) >= 5 AS out) FROM a WHERE NOT out),
c AS (SELECT * REPLACE (count(DISTINCT rider_id) OVER (PARTITION BY month, start_id) >= 5 AS out) FROM b WHERE NOT out)
SELECT 'pair_day' AS level, day AS period_start, start_id AS start_station_id, end_id AS end_station_id, count(*) AS rides,
       avg(seconds) AS avg_trip_duration FROM a WHERE out GROUP BY day, start_id, end_id
UNION ALL SELECT 'station_day', day, start_id, NULL, count(*), avg(seconds) FROM b WHERE out GROUP BY day, start_id
UNION ALL SELECT 'station_month', month, start_id, NULL, count(*), avg(seconds) FROM c WHERE out GROUP BY month, start_id
UNION ALL SELECT 'withheld', NULL, NULL, NULL, count(*), NULL FROM c WHERE NOT out
"""
