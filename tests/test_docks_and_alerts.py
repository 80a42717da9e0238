"""Empty stations, open ride figures and overdue bikes, over rides made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from spokes.operators.docks import bike_stands, stockouts
from spokes.operators.open_data import open_ride_lines
from spokes.schema import LEGACY_SCHEMA, MODERN_SCHEMA


def legacy(spark, trips):
    rows = [{"trip_id": i, "bikeid": bike, "start_time": f"2019-10-{start}", "end_time": end and f"2019-10-{end}",
             "from_station_id": a, "to_station_id": b} for i, (bike, start, end, a, b) in enumerate(trips)]
    return spark.createDataFrame([tuple(r.get(c) for c in LEGACY_SCHEMA.names) for r in rows], LEGACY_SCHEMA)


def found(df):
    return sorted((r.station_id, r.empty_from.strftime("%d %H:%M"), r.empty_to and r.empty_to.strftime("%d %H:%M")) for r in df.collect())


def test_station_runs_out_and_is_filled_again(spark):
    trips = [(1, "01 10:00:00", "01 11:00:00", 7, 8),
             (1, "04 09:00:00", "04 09:30:00", 8, 7),   # leaves 8 empty, fills 7 days later
             (2, "04 12:00:00", "04 12:30:00", 8, 9)]   # stood at 8 from the beginning, so only now 8 is empty
    assert found(stockouts(bike_stands(legacy(spark, trips)))) == [("7", "01 10:00", "04 09:30"), ("8", "04 12:00", None)]


def test_bike_that_comes_in_the_same_second_leaves_no_gap(spark):
    trips = [(1, "01 10:00:00", "01 11:00:00", 7, 8), (2, "01 09:00:00", "01 10:00:00", 9, 7),
             (3, "02 08:00:00", None, 8, 9), (None, "02 08:00:00", "02 09:00:00", 8, 9), (3, "02 08:00:00", "02 07:00:00", 8, 9)]
    assert found(stockouts(bike_stands(legacy(spark, trips)))) == [("9", "01 09:00", None)]


def test_bike_that_leaves_at_its_arrival_never_stands(spark):
    trips = [(1, "01 10:00:00", "01 11:00:00", 7, 8), (1, "01 11:00:00", "01 12:00:00", 8, None)]
    assert found(stockouts(bike_stands(legacy(spark, trips)))) == [("7", "01 10:00", None)]


def test_no_trips_no_stockouts(spark):
    assert stockouts(bike_stands(legacy(spark, []))).count() == 0


def rides(spark, rows):
    schema = StructType([*MODERN_SCHEMA.fields, StructField("rider_id", LongType())])
    made = [{"ride_id": str(i), "started_at": f"2020-{day} 10:00:00", "ended_at": f"2020-{day} 10:01:00",
             "start_station_id": a, "end_station_id": b, "rider_id": rider} for i, (day, a, b, rider) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in made], schema)


def test_lines_have_enough_riders_and_each_ride_counts_once(spark):
    rows = [("01-05", 1, 2, r) for r in (1, 2, 3, 4, 5, 5, None)]             # five riders: by pair
    rows += [("01-05", 1, 3, r) for r in (1, 2, 3)] + [("01-05", 1, None, r) for r in (4, 5)]  # five only together: by station
    rows += [("01-06", 1, 2, r) for r in (1, 2, 3)] + [("01-20", 1, 2, r) for r in (3, 4, 5)]   # five within the month
    rows += [("02-01", 1, 2, 1)] * 9 + [("02-01", None, 2, None)] * 6          # one rider or none: withheld
    got = {tuple(r) for r in open_ride_lines(rides(spark, rows)).collect()}
    assert got == {("pair_day", dt.date(2020, 1, 5), "1", "2", 7, 60.0), ("station_day", dt.date(2020, 1, 5), "1", None, 5, 60.0),
                   ("station_month", dt.date(2020, 1, 1), "1", None, 6, 60.0), ("withheld", None, None, None, 15, None)}


def test_without_rides_nothing_is_withheld(spark):
    assert [tuple(r) for r in open_ride_lines(rides(spark, [])).collect()] == [("withheld", None, None, None, 0, None)]


EVENTS = [("A", "taken", "01 10", 5), ("A", "taken", "01 10", 3), ("A", "taken", "01 10", None), ("B", "taken", "01 11", None),
          ("C", "returned", "01 12", None), ("B", "returned", "02 11", None),        # back after exactly a day: in time
          ("C", "taken", "01 13", 1), ("A", "taken", "02 12", 9), ("D", "taken", "02 12", 4), ("A", "returned", "03 09", None),
          ("A", "returned", "03 12", None), ("E", "taken", "03 12", 4)]             # repeated; E's day is not over
