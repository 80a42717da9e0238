"""Time-based trip analytics over enriched trips: weekday and hour
profiles, daily rider mix, trailing totals, outlier durations and
monthly summaries.

All are one grouped aggregate (map-side combined) unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import age_band, rider_class
from spokes.operators.grouped import grouped_stats
from spokes.operators.reports import MAX_AGE, MIN_AGE, REPORTED_GENDERS


def with_rider_class(trips: DataFrame) -> DataFrame:
    return trips.withColumn("rider_class", rider_class("member_casual"))


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (weekday 1=Mon..7=Sun, hour 0..23)."""
    started = trips.where(F.col("started_at").isNotNull())
    keyed = started.select(
        (F.weekday("started_at") + 1).alias("weekday"),
        F.hour("started_at").alias("hour"),
        "tripduration",
    )
    return grouped_stats(keyed, ["weekday", "hour"]).select(
        "weekday", "hour", "trip_count", "avg_trip_duration")


def member_share_per_day(trips: DataFrame) -> DataFrame:
    """Member, casual and unclassified trips per start date and member share."""
    c = rider_class("member_casual")
    daily = (trips.where(F.col("start_date").isNotNull())
             .groupBy("start_date")
             .agg(F.count_if(c == "member").alias("member_trips"),
                  F.count_if(c == "casual").alias("casual_trips"),
                  F.count_if(c.isNull()).alias("other_trips")))
    classified = F.col("member_trips") + F.col("casual_trips")
    return daily.withColumn(
        "member_share",
        F.when(classified > 0, F.col("member_trips") / classified))


def duration_by_rider_class(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (year, month, rider class)."""
    dated = with_rider_class(trips.where(F.col("year").isNotNull()))
    return grouped_stats(dated, ["year", "month", "rider_class"]).select(
        "year", "month", "rider_class", "trip_count", "avg_trip_duration")


def rideable_type_mix_per_month(trips: DataFrame) -> DataFrame:
    """Trips per (year, month, bike type) and their share of the month.

    The month totals come from a window over the already aggregated rows
    (a handful per month), partitioned by month.
    """
    counts = (trips.where(F.col("year").isNotNull())
              .groupBy("year", "month", "rideable_type")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    month_total = F.sum("trip_count").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("trip_count") / month_total)


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Per (year, month): trips, mean duration, distinct start stations and days."""
    return (trips.where(F.col("year").isNotNull())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.avg("tripduration").alias("avg_trip_duration"),
                 F.count_distinct("start_station_id").alias("start_stations"),
                 F.count_distinct("start_date").alias("active_days")))


def rolling_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips with the trailing ``days``-day total and mean.

    Each day's count is sent to the ``days`` dates it contributes to and
    summed there, so the trailing totals are a distributed aggregate
    rather than one global ordered window; calendar days without trips
    add nothing.
    """
    daily = (trips.where(F.col("start_date").isNotNull())
             .groupBy("start_date").agg(F.count(F.lit(1)).alias("trip_count")))
    spread = (daily.select("start_date", "trip_count",
                           F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"))
              .select(F.date_add("start_date", F.col("offset")).alias("start_date"),
                      F.col("trip_count").alias("contribution")))
    window_sum = spread.groupBy("start_date").agg(F.sum("contribution").alias(f"trips_{days}day"))
    return (daily.join(window_sum, "start_date", "left")
            .select("start_date", "trip_count", f"trips_{days}day",
                    (F.col(f"trips_{days}day") / F.lit(float(days))).alias(f"avg_{days}day")))


def long_trips_per_day(trips: DataFrame) -> DataFrame:
    """Per start date: trips, under a minute, over an hour and over a day."""
    d = F.col("tripduration")
    return (trips.where(F.col("start_date").isNotNull())
            .groupBy("start_date")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.count_if(d < 60).alias("under_minute"),
                 F.count_if(d > 3600).alias("over_hour"),
                 F.count_if(d > 86400).alias("over_day")))


def trip_date_range(trips: DataFrame, sources=("legacy", "modern")) -> DataFrame:
    """Per source: rows, first and last start date, NULL dates and durations.

    Expects a ``source`` column on the enriched trips. Every name in
    ``sources`` gets a row, with zero counts when that source is empty.
    """
    stats = (trips.groupBy("source")
             .agg(F.count(F.lit(1)).alias("trip_rows"),
                  F.min("start_date").alias("first_start_date"),
                  F.max("start_date").alias("last_start_date"),
                  F.count_if(F.col("start_date").isNull()).alias("null_start_rows"),
                  F.count_if(F.col("tripduration").isNull()).alias("null_duration_rows")))
    names = trips.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    zero = F.lit(0).cast("bigint")
    return (names.join(stats, "source", "left")
            .select("source", F.coalesce("trip_rows", zero).alias("trip_rows"),
                    "first_start_date", "last_start_date",
                    F.coalesce("null_start_rows", zero).alias("null_start_rows"),
                    F.coalesce("null_duration_rows", zero).alias("null_duration_rows")))


def duration_by_age_band(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (ten-year age band, gender group)."""
    plausible = trips.where(F.col("age").between(MIN_AGE, MAX_AGE)).select(
        age_band("age").alias("age_band"),
        F.when(F.col("gender").isin(*REPORTED_GENDERS), F.col("gender"))
        .otherwise(F.lit("unknown")).alias("gender_group"),
        "tripduration")
    return grouped_stats(plausible, ["age_band", "gender_group"]).select(
        "age_band", "gender_group", "trip_count", "avg_trip_duration")


def trips_rollup_month_class(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (year, month, rider class), with one
    subtotal per month and a grand total, in one grouping-sets aggregate.

    ``level`` tells the rows apart ('detail', 'month', 'total'), since a
    detail row's rider class can itself be NULL. A row that counts as no
    trip is added, so that the total is there even without trips.
    """
    columns = ("year", "month", "rider_class", "tripduration")
    dated = with_rider_class(trips.where(F.col("year").isNotNull())).select(*columns, F.lit(1).alias("_n"))
    no_trip = trips.sparkSession.range(1).select(*[F.lit(None).cast(dated.schema[c].dataType).alias(c) for c in columns], F.lit(0).alias("_n"))
    agg = dated.union(no_trip).groupingSets(
        [["year", "month", "rider_class"], ["year", "month"], []],
        "year", "month", "rider_class",
    ).agg(F.grouping_id().alias("_gid"),
          F.sum("_n").alias("trip_count"),
          F.avg("tripduration").alias("avg_trip_duration"))
    level = (F.when(F.col("_gid") == 0, F.lit("detail"))
             .when(F.col("_gid") == 1, F.lit("month"))
             .otherwise(F.lit("total")))
    return (agg.select(level.alias("level"), "year", "month", "rider_class", "trip_count", "avg_trip_duration")
            .where("trip_count > 0 or level = 'total'"))
