"""Reports over six made-up trips, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from spokes.plans import analytics, learning, quality
from spokes.schema import LEGACY_SCHEMA, MODERN_SCHEMA, STATION_DIRECTORY_SCHEMA

SHORT = (2, "2019-11-04 09:00:00", "2019-11-04 09:00:30", 9, "30.0", 58, "Old Quarry", 58, "Old Quarry", "Customer", None, None)
LEGACY = [
    (1, "2019-11-04 08:00:00", "2019-11-04 08:10:00", 9, "600.0", 7, "Harbour Gate", 31, "Mill Lane", "Subscriber", "Female", 1990),
    SHORT,
    SHORT,  # an exact repeat
    (3, "2019-11-10 23:50:00", "2019-11-12 00:50:00", 9, "90,000.0", 58, "Old Quarry", 7, "Harbour Gate", "Subscriber", "Male", 1890),
    (4, "not a time", None, 12, "n/a", None, None, 99, "Nowhere", "Dependent", None, None),
]
# Ends a minute before it starts, at no station.
MODERN = [("R1", "docked_bike", "2019-11-11 10:00:00", "2019-11-11 09:59:00", "Harbour Gate", 7, None, None, None, None, None, None, "member")]
STATIONS = [(7, "Harbour Gate"), (31, "Mill Lane"), (58, "Old Quarry")]


def day(number):
    return dt.date(2019, 11, number)


def write_tables(spark, folder, legacy, modern):
    stations = [(*s, None, None, 10, None) for s in STATIONS]
    for name, rows, schema in (("legacy_trips", legacy, LEGACY_SCHEMA), ("modern_rides", modern, MODERN_SCHEMA),
                               ("station_directory", stations, STATION_DIRECTORY_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("trips")), LEGACY, MODERN)


THIRD = pytest.approx(1 / 3)
EXPECTED = {
    quality.trip_quality_report: [(rule, 1) for rule in (
        "start_unparsed", "end_unparsed", "duration_missing", "duration_negative", "duration_over_day", "start_station_missing",
        "end_station_missing", "station_unknown", "age_implausible", "repeated_row")],
    quality.duplicate_trips: [("legacy", "2", 2, 1)],
    analytics.bike_relocations: [(9, "1", "2", "31", "58", 3000)],
    analytics.rolling_7day_trips: [(day(4), 3, 3, pytest.approx(3 / 7)), (day(10), 1, 4, pytest.approx(4 / 7)), (day(11), 1, 2, pytest.approx(2 / 7))],
    analytics.member_share_per_day: [(day(4), 1, 2, 0, THIRD), (day(10), 1, 0, 0, 1.0), (day(11), 1, 0, 0, 1.0)],
    analytics.long_trips_per_day: [(day(4), 3, 2, 0, 0), (day(10), 1, 0, 1, 1), (day(11), 1, 1, 0, 0)],
    analytics.round_trips_per_station: [("7", 2, 0, 0.0), ("58", 3, 2, pytest.approx(2 / 3))],
    analytics.station_net_flow_per_day: [
        (day(4), "7", 1, 0, -1), (day(4), "31", 0, 1, 1), (day(4), "58", 2, 2, 0),
        (day(10), "58", 1, 0, -1), (day(11), "7", 1, 0, -1), (day(12), "7", 0, 1, 1)],
    analytics.trips_rollup_month_class: [
        ("detail", 2019, 11, "member", 3, 30180.0), ("detail", 2019, 11, "casual", 2, 30.0),
        ("month", 2019, 11, None, 5, 18120.0), ("total", None, None, None, 5, 18120.0)],
    learning.daily_demand_forecast: [  # The 11th is a Monday.
        (station, day(11 + ahead), ahead % 7 + 1, {("7", 7): 0.5, ("58", 7): 0.5, ("58", 6): 0.25}.get((station, ahead), 0.0))
        for station in ("7", "58") for ahead in range(1, 8)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, tables, report):
    got = [tuple(r) for r in report(spark, tables).collect()]
    want = list(EXPECTED[report])
    assert len(got) == len(want) and all(row in got for row in want), got


def test_rollup_without_trips_has_a_total(spark, scratch):
    folder = write_tables(spark, scratch + "/none", [], [])
    assert [tuple(r) for r in analytics.trips_rollup_month_class(spark, folder).collect()] == [("total", None, None, None, 0, None)]
