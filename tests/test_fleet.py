"""Bikes in use and nearest stations, over made-up trips and places."""

from __future__ import annotations

import datetime as dt

import numpy as np

from spokes.operators.fleet import nearest_stations, peak_trips_per_day


def test_peak_over_several_days(spark):
    trips = [("02 10:00:00", "02 11:00:00"), ("02 10:30:00", "02 10:45:00"), ("02 10:45:00", "02 12:00:00"),  # one ends as the other starts
             ("02 23:00:00", "06 00:00:00"),                                                                  # out over days without a start
             ("05 08:00:00", "05 08:00:00"), ("05 09:00:00", "05 08:00:00"), ("05 09:00:00", None),           # never under way
             ("05 23:59:59", "06 00:00:01"), ("09 00:00:00", "09 00:00:05")]
    rows = [tuple(t and dt.datetime.fromisoformat(f"2020-01-{t}") for t in trip) for trip in trips]
    got = peak_trips_per_day(spark.createDataFrame(rows, "started_at timestamp_ntz, ended_at timestamp_ntz"))
    assert sorted((r.use_date.day, r.peak_trips, r.peak_at.strftime("%d %H:%M:%S")) for r in got.collect()) == [
        (2, 2, "02 10:30:00"), (3, 1, "03 00:00:00"), (4, 1, "04 00:00:00"), (5, 2, "05 23:59:59"), (6, 1, "06 00:00:00"), (9, 1, "09 00:00:00")]


def test_nearest_station_anywhere_on_the_globe(spark):
    rng = np.random.default_rng(1)
    near = [(i, *(rng.normal(0, 0.05, 2) + (40, -3)).tolist()) for i in range(100)]
    far = [(100, 89.9, 10.0), (101, 89.9, -170.0), (102, 0.0, 179.99), (103, 0.0, -60.0), (5000, *near[7][1:]), (3, None, 1.0)]
    places = [(*(rng.normal(0, 0.1, 2) + (40, -3)).tolist(),) for _ in range(200)]
    places += [(90.0, 0.0), (0.0, -179.99), (-89.0, 3.0), (0.0, 0.0), near[7][1:], near[7][1:]]
    got = nearest_stations(spark.createDataFrame(places, "lat double, lng double"),
                           spark.createDataFrame(near + far, "station_id bigint, latitude double, longitude double")).collect()

    def km(lat, lng, la, ln):
        a, b, c, d = map(np.radians, (lat, lng, la, ln))
        return 2 * 6371.0088 * np.arcsin(np.sqrt(np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2))

    want = {p: min((km(*p, la, ln), i) for i, la, ln in near + far if la is not None) for p in places}
    assert len(got) == len(want)
    for row in got:
        distance, station = want[row.lat, row.lng]
        assert row.station_id == station and abs(row.distance_km - distance) < 1e-6
    none = nearest_stations(spark.createDataFrame([(1.0, 2.0)], "lat double, lng double"),
                            spark.createDataFrame([], "station_id bigint, latitude double, longitude double"))
    assert [tuple(r) for r in none.collect()] == [(1.0, 2.0, None, None)]
