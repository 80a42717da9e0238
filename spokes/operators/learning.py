"""Learning jobs on trips, built on Spark ML (JVM-side, distributed
training and scoring): a member/casual classifier, a trip-duration
regression, a weekday-profile demand forecast and station zones.

Features come from column expressions only; categorical columns are
indexed and one-hot encoded inside the pipeline, with unseen values kept
in a spare slot so scoring never fails on a new station.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import great_circle_km, rider_class
from spokes.schema import CANONICAL_COLUMNS

# First day of the scoring period; earlier trips train the models.
DEFAULT_TEST_START = "2020-03-01"


def _categorical(columns):
    idx = StringIndexer(inputCols=columns, outputCols=[f"{c}_idx" for c in columns], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in columns],
                        outputCols=[f"{c}_vec" for c in columns], handleInvalid="keep")
    return [idx, enc], [f"{c}_vec" for c in columns]


def ride_features(rides: DataFrame) -> DataFrame:
    """Numeric and categorical features of canonical rides."""
    d = F.col("tripduration")
    km = great_circle_km("start_lat", "start_lng", "end_lat", "end_lng")
    return rides.select(
        "*",
        F.hour("started_at").cast("string").alias("f_hour"),
        (F.weekday("started_at") + 1).cast("string").alias("f_weekday"),
        F.log1p(F.greatest(F.coalesce(d, F.lit(0.0)), F.lit(0.0))).alias("f_log_duration"),
        F.when(d < 0, 1.0).otherwise(0.0).alias("f_negative"),
        F.when(d.isNull(), 1.0).otherwise(0.0).alias("f_no_duration"),
        F.when(F.col("start_station_id") == F.col("end_station_id"), 1.0).otherwise(0.0).alias("f_round_trip"),
        F.coalesce(km, F.lit(0.0)).alias("f_km"),
        F.when(km.isNull(), 1.0).otherwise(0.0).alias("f_no_position"),
        F.coalesce(F.col("rideable_type"), F.lit("?")).alias("f_type"),
        F.coalesce(F.col("start_station_id"), F.lit("?")).alias("f_start"),
        F.coalesce(F.col("end_station_id"), F.lit("?")).alias("f_end"),
        F.hour("started_at").cast("double").alias("f_hour_n"),
        F.when(F.weekday("started_at") >= 5, 1.0).otherwise(0.0).alias("f_weekend"),
        F.when(F.col("rideable_type") == "electric_bike", 1.0).otherwise(0.0).alias("f_electric"),
    )


def member_type_classifier(rides: DataFrame, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """Train on labelled rides before ``test_start``; score the rest.

    Rides are canonical modern rides; exact repeated rows count once and
    only rides labelled exactly 'member' or 'casual' with a parsed start
    are used. Logistic regression on a compact numeric description of the
    ride (log duration, distance, round trip, weekend, hour, electric bike,
    missing position or duration): per-station indicators overfit when a
    period holds few rides per station, and add nothing at scale that
    distance and round-trip flags do not already carry.
    """
    labelled = (rides.select(*CANONICAL_COLUMNS).distinct()
                .where(F.col("member_casual").isin("member", "casual") & F.col("started_at").isNotNull())
                .withColumn("y", F.when(F.col("member_casual") == "member", 1.0).otherwise(0.0)))
    feats = ride_features(labelled)
    assemble = VectorAssembler(
        inputCols=["f_log_duration", "f_negative", "f_no_duration", "f_round_trip", "f_km",
                   "f_no_position", "f_hour_n", "f_weekend", "f_electric"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.0)
    start = F.to_date(F.lit(test_start))
    train = feats.where(F.to_date("started_at") < start)
    test = feats.where(F.to_date("started_at") >= start)
    model = Pipeline(stages=[assemble, lr]).fit(train)
    scored = model.transform(test)
    p = vector_to_array("probability")[1]
    return scored.select(
        "ride_id", F.col("member_casual").alias("label"), p.alias("member_probability"),
        F.when(p >= 0.5, F.lit("member")).otherwise(F.lit("casual")).alias("predicted"))


def trip_duration_regression(trips: DataFrame, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """Predict trip duration from what is known when a trip starts.

    Robust (Huber) linear regression of log duration on hour, weekday,
    rider class, bike type, gender group and age; trained on trips starting
    before ``test_start`` with durations of 60 s to one day, applied to the
    rest. The Huber loss keeps stray multi-hour trips from pulling the fit,
    close to the absolute error in log space the predictions are measured
    by. Per-station terms are left out: with few trips per station and
    period they overfit. The end of the trip is never a feature.

    Trips that agree in all features and in duration train as one row with
    their number as its weight, so the passes of the fit neither read the
    trips again nor grow with trips of a kind already seen.
    """
    kept = trips.where(F.col("start_date").isNotNull() & F.col("tripduration").between(60, 86400))
    feats = kept.select(
        "ride_id", "start_date", "tripduration",
        F.hour("started_at").cast("string").alias("f_hour"),
        (F.weekday("started_at") + 1).cast("string").alias("f_weekday"),
        F.coalesce(rider_class("member_casual"), F.lit("?")).alias("f_class"),
        F.coalesce(F.col("rideable_type"), F.lit("?")).alias("f_type"),
        F.when(F.col("gender").isin("Male", "Female"), F.col("gender")).otherwise(F.lit("?")).alias("f_gender"),
        F.when(F.col("age").between(16, 100), F.col("age").cast("double")).otherwise(F.lit(0.0)).alias("f_age"),
        F.when(F.col("age").between(16, 100), 0.0).otherwise(1.0).alias("f_no_age"),
    )
    stages, vecs = _categorical(["f_hour", "f_weekday", "f_class", "f_type", "f_gender"])
    assemble = VectorAssembler(inputCols=vecs + ["f_age", "f_no_age"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="y", weightCol="n", maxIter=100, regParam=0.001, loss="huber")
    start = F.to_date(F.lit(test_start))
    train = (feats.where(F.col("start_date") < start).drop("ride_id", "start_date")
             .groupBy(*[c for c in feats.columns if c.startswith("f_")], "tripduration").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("y", F.log("tripduration")).persist())
    test = feats.where(F.col("start_date") >= start)
    model = Pipeline(stages=stages + [assemble, lr]).fit(train)
    train.unpersist()
    return model.transform(test).select(
        "ride_id", F.col("tripduration").alias("actual_duration"),
        F.exp("prediction").alias("predicted_duration"))


def daily_demand_forecast(trips: DataFrame, horizon_days: int = 7, history_weeks: int = 4) -> DataFrame:
    """Forecast daily departures per start station for the ``horizon_days``
    after the last start date, as the station's mean departures on the same
    weekday over the last ``history_weeks`` weeks (days without trips count
    as zero).

    Every station with a trip in those weeks has one row per forecast day.
    One grouped aggregate over the trailing weeks counts each station's
    weekdays, from which its days are then read off.
    """
    latest = trips.select(F.max("start_date")).scalar()
    first = F.date_sub(latest, 7 * history_weeks - 1)
    recent = trips.where(F.col("start_date").between(first, latest) & F.col("start_station_id").isNotNull())
    # Days from the latest date on to the trip's weekday: 1 to 7.
    ahead = F.pmod(F.datediff("start_date", latest) - 1, F.lit(7)) + 1
    stations = recent.withColumn("_ahead", ahead).groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.array(*[F.count_if(F.col("_ahead") == k) for k in range(1, 8)]).alias("_trips"))
    day = F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    trips_then = F.element_at("_trips", (F.pmod(F.col("_day") - 1, F.lit(7)) + 1).cast("int"))
    return (stations.withColumn("_day", day).withColumn("forecast_date", F.date_add(latest, F.col("_day")))
            .select("station_id", "forecast_date", (F.weekday("forecast_date") + 1).alias("weekday"),
                    (trips_then / F.lit(float(history_weeks))).alias("predicted_departures")))


def station_clusters(stations: DataFrame, rides: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Zones of stations by position and usage (k-means).

    Usage is each station's departures in ``rides`` (log-scaled); position
    and usage are standardized before clustering. Stations without a
    position are left out.
    """
    deps = (rides.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").cast("bigint").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("departures")))
    placed = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .join(deps, "station_id", "left")
              .withColumn("departures", F.coalesce("departures", F.lit(0)).cast("bigint"))
              .withColumn("f_usage", F.log1p(F.col("departures").cast("double"))))
    assemble = VectorAssembler(inputCols=["latitude", "longitude", "f_usage"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assemble, scale, km]).fit(placed)
    return model.transform(placed).select(
        "station_id", "station_name", "latitude", "longitude", "departures", F.col("cluster").cast("int"))
