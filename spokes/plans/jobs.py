"""Run-all and publishing jobs: the six reports written as CSV folders from
the trip tables or from the zip drops, the partitioned trip table, and a
report round trip through CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.operators.enrich import enrich_trips
from spokes.operators.reports import REPORTS
from spokes.operators import reports as R
from spokes.plans.common import ENRICHED_TRIPS_SQL, enriched_from_tables
from spokes.sinks.writers import publish_partitioned, read_report, save_report
from spokes.sources.tables import read_archives
from spokes.workspace import job_folder, run_folder

# Files for the sums of the reports: at most a few million rows, for any number of trips.
SUM_FILES = 8

RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def write_reports(spark: SparkSession, trips: DataFrame, out_dir: str, stage_dir: str) -> DataFrame:
    """Compute the six reports from enriched ``trips`` and save each under
    ``out_dir/<report>``; returns (report, rows).

    One pass over the trips adds up what the reports need, by date and station and
    by gender and age. Only these sums are written, under ``stage_dir``; no trip is.
    Every write replaces its folder, so a rerun gives identical reports.
    """
    sums = R.report_sums(trips)
    sums.coalesce(SUM_FILES).write.mode("overwrite").parquet(f"{stage_dir}/sums")
    return report_folders(spark, spark.read.schema(sums.schema).parquet(f"{stage_dir}/sums"), out_dir)


def report_folders(spark: SparkSession, sums: DataFrame, out_dir: str, parallel: int = 6) -> DataFrame:
    """Save the six reports of ``report_sums`` under ``out_dir``; (report, rows).

    The six writes are submitted from ``parallel`` driver threads: each is
    an independent Spark job whose last stages are small, so running them
    side by side keeps the executors busy instead of idling between jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, build = item
        return name, save_report(build(R.of_part(sums, name)), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(write, REPORTS.items()))
    return spark.createDataFrame(rows, RUN_SUMMARY_SCHEMA)


def run_reports_from_raw(spark: SparkSession, raw_tables, out_dir: str) -> DataFrame:
    """Run-all over raw tables of either layout (e.g. one per CSV file).

    Each table is mapped by the layout its column names reveal, the mapped
    tables are stacked (an unknown layout is rejected, naming its missing
    columns), enriched, and the six reports written. With no tables it
    writes nothing and returns an empty summary.
    """
    from spokes.operators.harmonize import harmonize, stack_trips

    tables = list(raw_tables)
    if not tables:
        return spark.createDataFrame([], RUN_SUMMARY_SCHEMA)
    trips = enrich_trips(stack_trips(*[harmonize(t) for t in tables]))
    return write_reports(spark, trips, out_dir, f"{out_dir}/_stage")


def run_reports_from_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Harmonize, stack and enrich both trip tables, then write the six reports."""
    return write_reports(spark, enriched_from_tables(spark, data_dir), out_dir, f"{out_dir}/_stage")


def run_reports_from_published(spark: SparkSession, table_path: str, out_dir: str) -> DataFrame:
    """The six reports over a trip table written by ``publish_partitioned``."""
    return write_reports(spark, spark.read.parquet(table_path), out_dir, f"{out_dir}/_stage")


def reports_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-all over the trip tables, into this job's folder in the shared work area."""
    return run_reports_from_tables(spark, data_dir, job_folder(spark, "reports_from_tables", data_dir))


REPORTS_FROM_TABLES_SQL = ENRICHED_TRIPS_SQL + """
, by_age AS (
  SELECT age FROM enriched WHERE age BETWEEN 16 AND 100 GROUP BY age HAVING count(*) >= 10
), recent AS (
  SELECT DISTINCT start_date, start_station_id, start_station_name FROM enriched
  WHERE start_date >= CAST((SELECT max(start_date) FROM enriched) - INTERVAL 14 DAY AS DATE)
    AND start_station_id IS NOT NULL
)
SELECT 'average_trip_duration_per_day' AS report, (SELECT count(DISTINCT coalesce(CAST(start_date AS VARCHAR), '~')) FROM enriched) AS rows
UNION ALL SELECT 'trips_per_day', (SELECT count(DISTINCT coalesce(CAST(start_date AS VARCHAR), '~')) FROM enriched)
UNION ALL SELECT 'most_popular_starting_station_per_month',
  (SELECT count(*) FROM (SELECT DISTINCT year, month FROM enriched WHERE start_station_id IS NOT NULL))
UNION ALL SELECT 'top_3_stations_last_two_weeks',
  (SELECT coalesce(sum(least(n, 3)), 0) FROM (SELECT start_date, count(*) AS n FROM recent GROUP BY start_date))
UNION ALL SELECT 'gender_trip_duration_analysis',
  (SELECT count(DISTINCT gender) FROM enriched WHERE gender IN ('Male', 'Female'))
UNION ALL SELECT 'top_ages_longest_shortest_trips', (SELECT 2 * least(count(*), 10) FROM by_age)
"""


def run_reports_from_archives(spark: SparkSession, archives: DataFrame, out_dir: str) -> DataFrame:
    """Read every zip drop, record the load summary, write the six reports.

    The archive scan runs once and is written under ``out_dir/_stage``;
    the load summary (one row per selected member and per unreadable
    archive, with its error) is saved as ``out_dir/_load_summary`` and the
    trips of readable known-layout members feed the reports. Corrupt
    archives and bad members are skipped, never fatal.
    """
    from spokes.plans.archives import ingest_archives

    stage = f"{out_dir}/_stage"
    canonical, summary = ingest_archives(spark, archives, stage)
    save_report(summary.orderBy("archive", "member"), f"{out_dir}/_load_summary", count_rows=False)
    return write_reports(spark, enrich_trips(canonical.drop("archive", "member")), out_dir, stage)


def reports_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-all over the zip drops of ``trip_archives``."""
    out = job_folder(spark, "reports_from_archives", data_dir)
    return run_reports_from_archives(spark, read_archives(spark, data_dir), out)


def publish_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched trips partitioned by start date; rows per partition."""
    path = job_folder(spark, "publish_trip_table", data_dir) + "/trips"
    trips = enriched_from_tables(spark, data_dir)
    publish_partitioned(trips, path, "start_date")
    return (spark.read.schema(trips.schema).parquet(path).groupBy("start_date")
            .agg(F.count(F.lit(1)).alias("rows")))


PUBLISH_TRIP_TABLE_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_date, count(*) AS rows FROM enriched GROUP BY start_date
"""

TRIPS_PER_DAY_REPORT_SCHEMA = T.StructType([
    T.StructField("start_date", T.DateType()),
    T.StructField("trip_count", T.LongType()),
])


def save_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """trips_per_day saved twice to a fresh folder as CSV and read back."""
    folder = run_folder(spark, "save_report_csv") + "/trips_per_day"
    report = R.trips_per_day(enriched_from_tables(spark, data_dir))
    save_report(report, folder, count_rows=False)
    save_report(report, folder, count_rows=False)
    return read_report(spark, folder, TRIPS_PER_DAY_REPORT_SCHEMA)


SAVE_REPORT_CSV_SQL = ENRICHED_TRIPS_SQL + """
SELECT start_date, count(*) AS trip_count FROM enriched GROUP BY start_date
"""
