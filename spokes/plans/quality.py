"""Data-quality jobs: rule counts, a quarantine split written as two
tables, repeated trip ids and exact-row dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import quality as Q
from spokes.plans.common import ENRICHED_TRIPS_SQL, canonical_from_tables, canonical_with_source, enriched_from_tables
from spokes.sources.tables import read_legacy, read_modern, read_stations
from spokes.workspace import job_folder


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips breaking each data-quality rule."""
    return Q.trip_quality_report(enriched_from_tables(spark, data_dir), read_stations(spark, data_dir))


TRIP_QUALITY_REPORT_SQL = ENRICHED_TRIPS_SQL + """
, known AS (SELECT DISTINCT station_id FROM station_directory WHERE station_id IS NOT NULL)
SELECT 'start_unparsed' AS rule, count(*) FILTER (WHERE started_at IS NULL) AS failing_rows FROM enriched
UNION ALL SELECT 'end_unparsed', count(*) FILTER (WHERE ended_at IS NULL) FROM enriched
UNION ALL SELECT 'duration_missing', count(*) FILTER (WHERE tripduration IS NULL) FROM enriched
UNION ALL SELECT 'duration_negative', count(*) FILTER (WHERE tripduration < 0) FROM enriched
UNION ALL SELECT 'duration_over_day', count(*) FILTER (WHERE tripduration > 86400) FROM enriched
UNION ALL SELECT 'start_station_missing', count(*) FILTER (WHERE start_station_id IS NULL) FROM enriched
UNION ALL SELECT 'end_station_missing', count(*) FILTER (WHERE end_station_id IS NULL) FROM enriched
UNION ALL SELECT 'station_unknown', count(*) FILTER (WHERE
    (start_station_id IS NOT NULL AND TRY_CAST(start_station_id AS BIGINT) NOT IN (SELECT station_id FROM known))
    OR (end_station_id IS NOT NULL AND TRY_CAST(end_station_id AS BIGINT) NOT IN (SELECT station_id FROM known)))
  FROM enriched
UNION ALL SELECT 'age_implausible', count(*) FILTER (WHERE age IS NOT NULL AND (age < 16 OR age > 100)) FROM enriched
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM canonical) - (SELECT count(*) FROM (SELECT DISTINCT * FROM canonical))
"""


def split_quarantine(spark: SparkSession, trips: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write clean trips and quarantined trips (with ``reason``) under ``out_dir``.

    One pass tags every row and writes it into a ``quality`` partition
    ('clean' or 'quarantine'), so the input is read once and the two
    tables are the two partition folders. The write replaces earlier
    contents, so a rerun leaves no duplicates. Returns the two tables as
    read back (a partition filter selects each folder).
    """
    tagged = Q.tag_quarantine(trips).withColumn(
        "quality", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    tagged.write.mode("overwrite").partitionBy("quality").parquet(out_dir)
    back = spark.read.schema(tagged.schema).parquet(out_dir)
    clean = back.where(F.col("quality") == "clean").drop("quality", "reason")
    quarantined = back.where(F.col("quality") == "quarantine").drop("quality")
    return clean, quarantined


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined trips (source, ride_id, reason); clean ones are written beside them."""
    out = job_folder(spark, "quarantine_bad_trips", data_dir)
    _, quarantined = split_quarantine(spark, canonical_with_source(spark, data_dir), out)
    return quarantined.select("source", "ride_id", "reason")


QUARANTINE_BAD_TRIPS_SQL = ENRICHED_TRIPS_SQL + """
, tagged AS (SELECT 'legacy' AS source, * FROM legacy UNION ALL SELECT 'modern', * FROM modern)
SELECT source, ride_id,
  CASE WHEN started_at IS NULL THEN 'start_unparsed'
       WHEN ended_at IS NULL THEN 'end_unparsed'
       WHEN tripduration IS NULL THEN 'duration_missing'
       WHEN tripduration < 0 THEN 'duration_negative'
       WHEN start_station_id IS NULL THEN 'start_station_missing' END AS reason
FROM tagged
WHERE started_at IS NULL OR ended_at IS NULL OR tripduration IS NULL OR tripduration < 0
   OR start_station_id IS NULL
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids on several raw rows, exact repeats told from id reuse."""
    return (Q.duplicate_ids(read_legacy(spark, data_dir), "trip_id", "legacy")
            .unionByName(Q.duplicate_ids(read_modern(spark, data_dir), "ride_id", "modern")))


DUPLICATE_TRIPS_SQL = """
WITH l AS (SELECT trip_id, count(*) AS n FROM legacy_trips
           GROUP BY trip_id, start_time, end_time, bikeid, tripduration, from_station_id, from_station_name,
                    to_station_id, to_station_name, usertype, gender, birthyear),
m AS (SELECT ride_id, count(*) AS n FROM modern_rides
      GROUP BY ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
               end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual)
SELECT 'legacy' AS source, CAST(trip_id AS VARCHAR) AS id, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows FROM l GROUP BY trip_id HAVING sum(n) >= 2
UNION ALL
SELECT 'modern', ride_id, CAST(sum(n) AS BIGINT), count(*) FROM m GROUP BY ride_id HAVING sum(n) >= 2
"""


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips with exact repeated rows collapsed."""
    return Q.dedup_trips(canonical_from_tables(spark, data_dir))


DEDUP_TRIPS_SQL = ENRICHED_TRIPS_SQL + "SELECT DISTINCT * FROM canonical"
