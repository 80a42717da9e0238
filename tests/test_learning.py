"""Learning jobs measured on held-out March 2020 rides, and the forecast and
zones checked against direct computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from conftest import scale_dir
from spokes.operators.learning import trip_duration_regression
from spokes.plans import learning
from spokes.plans.common import enriched_from_tables


def auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    y = np.asarray(labels)
    pos, neg = y.sum(), len(y) - y.sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_member_classifier_beats_majority(spark):
    data_dir = scale_dir("sf0.01")
    scored = learning.member_type_classifier(spark, data_dir).toPandas()
    assert len(scored) > 0
    assert scored.member_probability.between(0, 1).all()
    assert ((scored.member_probability >= 0.5) == (scored.predicted == "member")).all()
    from spokes.operators.harmonize import harmonize_modern
    from spokes.sources.tables import read_modern

    train = (harmonize_modern(read_modern(spark, data_dir)).distinct()
             .where(F.col("member_casual").isin("member", "casual") & (F.to_date("started_at") < "2020-03-01")))
    majority = train.groupBy("member_casual").count().orderBy(F.desc("count")).first()[0]
    accuracy = (scored.label == scored.predicted).mean()
    assert accuracy >= (scored.label == majority).mean() - 0.01
    assert auc((scored.label == "member").astype(int), scored.member_probability) >= 0.65


def test_duration_regression_beats_median(spark):
    data_dir = scale_dir("sf0.01")
    pred = learning.trip_duration_regression(spark, data_dir).toPandas()
    assert (pred.predicted_duration > 0).all()
    train = enriched_from_tables(spark, data_dir).where(
        F.col("start_date").isNotNull() & F.col("tripduration").between(60, 86400)
        & (F.col("start_date") < "2020-03-01"))
    median = train.select(F.median("tripduration")).first()[0]
    model = np.mean(np.abs(np.log(pred.predicted_duration) - np.log(pred.actual_duration)))
    base = np.mean(np.abs(np.log(median) - np.log(pred.actual_duration)))
    assert model <= 0.98 * base


def test_duration_regression_trains_on_each_kind_of_trip_once(spark, monkeypatch):
    trips = enriched_from_tables(spark, scale_dir("sf0.001"))
    rows, fit = [], LinearRegression.fit
    monkeypatch.setattr(LinearRegression, "fit", lambda self, df, *a: rows.append(df.count()) or fit(self, df, *a))
    once = trip_duration_regression(trips).toPandas().drop_duplicates().set_index("ride_id").predicted_duration
    many = trip_duration_regression(trips.crossJoin(spark.range(5))).toPandas()
    assert rows[0] == rows[1] > 0 and len(many) > len(once)
    assert np.allclose(np.log(many.predicted_duration), np.log(once.groupby(level=0).first().reindex(many.ride_id)), atol=0.01)


def test_forecast_is_weekday_mean_of_last_four_weeks(spark):
    data_dir = scale_dir("sf0.001")
    trips = enriched_from_tables(spark, data_dir)
    latest = trips.select(F.max("start_date")).first()[0]
    rows = trips.where(F.col("start_station_id").isNotNull()).select("start_station_id", "start_date").collect()
    import datetime as dt

    counts = {}
    for r in rows:
        if r.start_date is not None and latest - dt.timedelta(days=27) <= r.start_date <= latest:
            key = (r.start_station_id, (latest - r.start_date).days % 7)
            counts[key] = counts.get(key, 0) + 1
    got = learning.daily_demand_forecast(spark, data_dir).collect()
    assert got and all(latest < r.forecast_date <= latest + dt.timedelta(days=7) for r in got)
    for r in got:
        back = (r.forecast_date - latest).days % 7
        assert r.predicted_departures == counts.get((r.station_id, (7 - back) % 7), 0) / 4
        assert r.weekday == r.forecast_date.isoweekday()
    every_day = {(station, latest + dt.timedelta(days=k)) for station, _ in counts for k in range(1, 8)}
    assert {(r.station_id, r.forecast_date) for r in got} == every_day and len(got) == len(every_day)


def test_station_zones_cover_placed_stations(spark):
    data_dir = scale_dir("sf0.001")
    zones = learning.station_clusters(spark, data_dir).toPandas()
    stations = spark.read.parquet(f"{data_dir}/station_directory.parquet")
    placed = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert len(zones) == placed and zones.station_id.is_unique
    assert zones.cluster.between(0, 7).all() and zones.cluster.nunique() > 1
