"""The six trip reports, kept current as deliveries change rides.

The reports only need sums, and sums can be changed by what a delivery adds and
takes away. So a delivery costs work for its own rides, not for all trips:

    <root>/base/<version>          sums of the trips that never change
    <root>/effects/delivered_at=.. what each delivery adds to the sums and takes away
    <root>/rides                   the ride table, to know what a changed ride was before
    <root>/reports/<version>/...   the six reports, in a new version after each run

Effects are stored before the ride table takes a delivery in. A run that stopped in
between goes on where it was, and a delivery that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.operators import reports as R
from spokes.operators.enrich import enrich_trips
from spokes.operators.grouped import SECONDS, TIMED, TRIPS
from spokes.operators.harmonize import harmonize_modern
from spokes.operators.ride_feed import WITHDRAWN
from spokes.plans.common import ENRICHED_TRIPS_SQL, enriched_from_tables
from spokes.plans.jobs import report_folders
from spokes.schema import MODERN_COLUMNS, RIDE_FEED_SCHEMA
from spokes.sinks.ride_table import apply_deliveries, deliveries_of, newest_stored
from spokes.sinks.versions import complete, latest_version, new_version
from spokes.sources.tables import read_ride_feed
from spokes.workspace import path_exists, run_folder

SUMS = (TRIPS, TIMED, SECONDS)
EFFECTS_SCHEMA = T.StructType([T.StructField(c, kind) for c, kind in (
    ("delivered_at", T.TimestampNTZType()), ("part", T.StringType()), ("start_date", T.DateType()), ("start_station_id", T.StringType()),
    ("start_station_name", T.StringType()), ("gender", T.StringType()), ("age", T.IntegerType()),
    (TRIPS, T.LongType()), (TIMED, T.LongType()), (SECONDS, T.DoubleType()))])


def delivery_effects(changes: DataFrame) -> DataFrame:
    """What each delivery adds to the reports' sums and takes away, from the changes of rides.

    After a delivery a ride stands as its newest change so far says. Where that is
    another change than before, the old ride is taken away and the new one added.
    """
    so_far = Window.partitionBy("ride_id").orderBy("delivered_at")
    stands = F.max_by(F.struct("feed_no", "change", *MODERN_COLUMNS[1:]), "feed_no").over(so_far).alias("now")
    states = changes.select("ride_id", "delivered_at", stands).distinct().withColumn("before", F.lag("now").over(so_far))
    steps = F.inline(F.array(F.struct(F.col("now").alias("ride"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("ride"), F.lit(-1).alias("sign"))))
    rides = (states.where(~F.col("now.feed_no").eqNullSafe(F.col("before.feed_no"))).select("ride_id", "delivered_at", steps)
             .where(F.col("ride.change") != WITHDRAWN).select("ride_id", "ride.*", "delivered_at", "sign"))
    trips = enrich_trips(harmonize_modern(rides, ("delivered_at", "sign"))).withColumns({
        TRIPS: F.col("sign").cast("bigint"), TIMED: F.when(F.col("tripduration").isNotNull(), F.col("sign")).otherwise(0).cast("bigint"),
        SECONDS: F.coalesce(F.col("sign") * F.col("tripduration"), F.lit(0.0))})
    return R.report_sums(trips, "delivered_at")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/effects"
    return (spark.read.schema(EFFECTS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], EFFECTS_SCHEMA))


def refresh_reports(trips: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Brings the reports in ``root`` up to date with the deliveries of ``feed``; returns ``changed_figures``.

    ``trips`` are the enriched trips that never change; only the first run reads them.
    """
    spark = trips.sparkSession
    if latest_version(spark, f"{root}/base") is None:
        version = new_version(f"{root}/base")
        R.report_sums(trips).write.parquet(f"{version}/sums")
        complete(spark, version)
    new = feed.select(*RIDE_FEED_SCHEMA.names).where(~F.col("delivered_at").isin(deliveries_of(_stored(spark, root))))
    times = deliveries_of(new)
    if times:
        before = newest_stored(spark, f"{root}/rides").join(new.select("ride_id").distinct(), "ride_id", "left_semi")
        effects = delivery_effects(before.select(*new.columns).unionByName(new)).where(F.col("delivered_at").isin(times))
        # A row for each delivery, also for one without any effect.
        seen = spark.createDataFrame([(t, "seen") for t in times], "delivered_at timestamp_ntz, part string")
        (effects.unionByName(seen, allowMissingColumns=True).select(*EFFECTS_SCHEMA.names).hint("rebalance", "delivered_at")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivered_at").parquet(f"{root}/effects"))
    apply_deliveries(feed, f"{root}/rides")
    version = new_version(f"{root}/reports")
    report_folders(spark, R.report_sums_total(_base(spark, root), _stored(spark, root)), version)
    complete(spark, version)
    return changed_figures(spark, root)


def _base(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{latest_version(spark, f'{root}/base')}/sums")


def changed_figures(spark: SparkSession, root: str) -> DataFrame:
    """Every daily trip count or mean duration that a delivery changed, before and after it."""
    def by_date(sums: DataFrame, *keys: str) -> DataFrame:
        return sums.where("part = 'day'").groupBy(*keys, "start_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])

    changes = by_date(_stored(spark, root), "delivered_at").where(" or ".join(f"{c} <> 0" for c in SUMS))
    steps = changes.unionByName(by_date(_base(spark, root)).withColumn("delivered_at", F.lit(None).cast("timestamp_ntz")))
    so_far = Window.partitionBy("start_date").orderBy(F.col("delivered_at").asc_nulls_first())
    after = steps.select("delivered_at", "start_date", *SUMS, *[F.sum(c).over(so_far).alias(f"{c}_after") for c in SUMS])

    def figures(when: str, column) -> list:
        mean = F.when(column(TIMED) > 0, column(SECONDS) / column(TIMED))
        return [column(TRIPS).alias(f"trips_{when}"), mean.alias(f"avg_{when}")]

    before, now = figures("before", lambda c: F.col(f"{c}_after") - F.col(c)), figures("after", lambda c: F.col(f"{c}_after"))
    return after.where("delivered_at is not null").select("delivered_at", "start_date", before[0], now[0], before[1], now[1])


def refresh_trip_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all deliveries into the reports and lists each published daily figure that one changed."""
    return refresh_reports(enriched_from_tables(spark, data_dir), read_ride_feed(spark, data_dir), run_folder(spark, "refreshed_reports"))


# Counts all trips anew after every delivery.
REFRESH_TRIP_REPORTS_SQL = ENRICHED_TRIPS_SQL + r"""
, deliveries AS (SELECT DISTINCT delivered_at FROM ride_feed),
standing AS (
  SELECT d.delivered_at, f.* EXCLUDE (delivered_at) FROM deliveries d JOIN ride_feed f ON f.delivered_at <= d.delivered_at
  QUALIFY row_number() OVER (PARTITION BY d.delivered_at, ride_id ORDER BY feed_no DESC) = 1
), timed AS (
  SELECT delivered_at, CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ended_at, '%Y-%m-%d %H:%M:%S') END AS e
  FROM standing WHERE change <> 'withdraw'
), parts AS (
  SELECT delivered_at, CAST(s AS DATE) AS start_date, count(*) AS n, count(date_diff('second', s, e)) AS t, sum(date_diff('second', s, e)) AS d FROM timed GROUP BY 1, 2
  UNION ALL SELECT delivered_at, start_date, n, t, d FROM deliveries,
    (SELECT start_date, count(*) AS n, count(tripduration) AS t, sum(tripduration) AS d FROM enriched GROUP BY 1)
), dates AS (SELECT DISTINCT start_date FROM parts), first AS (
  SELECT NULL AS delivered_at, start_date, count(*) AS n, count(tripduration) AS t, coalesce(sum(tripduration), 0) AS d FROM enriched GROUP BY 2
), grid AS (
  SELECT delivered_at, start_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS n, coalesce(sum(t), 0) AS t, coalesce(sum(d), 0) AS d
  FROM (SELECT * FROM parts UNION ALL SELECT delivered_at, start_date, 0, 0, 0 FROM deliveries, dates UNION ALL
        SELECT * FROM first UNION ALL SELECT NULL, start_date, 0, 0, 0 FROM dates) GROUP BY 1, 2
), steps AS (
  SELECT *, lag(n) OVER w AS n0, lag(t) OVER w AS t0, lag(d) OVER w AS d0 FROM grid
  WINDOW w AS (PARTITION BY start_date ORDER BY delivered_at NULLS FIRST)
)
SELECT delivered_at, start_date, n0 AS trips_before, n AS trips_after, CASE WHEN t0 > 0 THEN d0 / t0 END AS avg_before, CASE WHEN t > 0 THEN d / t END AS avg_after
FROM steps WHERE delivered_at IS NOT NULL AND (n <> n0 OR t <> t0 OR d <> d0)
"""
