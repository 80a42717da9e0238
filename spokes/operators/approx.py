"""Approximate summaries and sampling over trips.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``); both
merge partial sketches map-side, so a group of any size is summarized
without ever gathering its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import parse_wallclock, rider_class

# Sketch accuracy for quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of distinct-count estimates.
DISTINCT_RSD = 0.01


def median_duration_per_day(trips: DataFrame) -> DataFrame:
    """Exact trips and approximate median duration per start date."""
    return (trips.where(F.col("start_date").isNotNull())
            .groupBy("start_date")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.percentile_approx("tripduration", 0.5, QUANTILE_ACCURACY).alias("median_duration")))


def distinct_bikes_per_month(legacy: DataFrame) -> DataFrame:
    """Exact trips and approximate distinct bikes per start (year, month)."""
    t = legacy.select("bikeid", parse_wallclock("start_time").alias("started_at")).where(
        F.col("bikeid").isNotNull() & F.col("started_at").isNotNull())
    return (t.groupBy(F.year("started_at").alias("year"), F.month("started_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("bikeid", DISTINCT_RSD).alias("bikes")))


def station_heavy_hitters(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Start stations with at least ``share`` of their month's trips.

    Counts per (month, station) come from one map-side-combined aggregate,
    which is exact and already small (stations x months), so no sketch is
    needed; month totals come from a window over those aggregated rows.
    """
    counts = (trips.where(F.col("year").isNotNull() & F.col("start_station_id").isNotNull())
              .groupBy("year", "month", "start_station_id")
              .agg(F.count(F.lit(1)).alias("est_trips")))
    total = F.sum("est_trips").over(Window.partitionBy("year", "month"))
    return (counts.withColumn("_n", total)
            .where(F.col("est_trips") >= F.lit(share) * F.col("_n"))
            .drop("_n"))


def stratified_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each trip with a year kept independently with probability ``fraction``.

    Every month is sampled at the same rate, so each month's share of the
    sample follows its share of the trips. A hash of the trip and ``seed``
    decides, so the same trips give the same sample however their files are
    laid out. Copies of one trip are decided one by one.
    """
    columns = ["ride_id", "year", "month", "start_station_id", "member_casual", "tripduration"]
    counted = trips.where(F.col("year").isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns, "_copy"), F.lit(1 << 30)) / (1 << 30)
    return copies.where(draw < fraction).select(*columns)


def duration_quantiles_by_class(trips: DataFrame) -> DataFrame:
    """Exact trips and approximate p50, p90 and p99 duration per
    (year, month, rider class)."""
    q = F.percentile_approx("tripduration", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY)
    return (trips.where(F.col("year").isNotNull())
            .withColumn("rider_class", rider_class("member_casual"))
            .groupBy("year", "month", "rider_class")
            .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q"))
            .select("year", "month", "rider_class", "trip_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
