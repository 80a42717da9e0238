"""Small hand-built trips (made up for the tests) covering the report rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokes.operators import harmonize as H
from spokes.operators import reports as R
from spokes.operators.enrich import enrich_trips
from spokes.schema import CANONICAL_SCHEMA, LEGACY_SCHEMA, MODERN_SCHEMA

STOPS = {7: "Harbour Gate", 31: "Mill Lane", 58: "Old Quarry"}


def ride(number, day, stop, seconds, gender=None, born=None):
    """A made-up ride from ``stop`` that begins at noon."""
    begin = dt.datetime.fromisoformat(f"{day} 12:00:00")
    return (number, str(begin), str(begin + dt.timedelta(seconds=seconds)), 40 + number, f"{seconds}.0",
            stop, STOPS[stop], 7, STOPS[7], "Customer" if gender is None else "Subscriber", gender, born)


AUTUMN = [
    ride(1, "2019-12-03", 7, 420, "Female", 1991),
    ride(2, "2019-12-03", 31, 1260, "Male", 1968),
    ride(3, "2019-12-03", 7, 780, "Female", 1991),
    ride(4, "2019-12-30", 31, 2400),
    ride(5, "2019-12-30", 31, 600, "Male", 2001),
    ride(6, "2019-10-20", 58, 330, "Male", 1968),
]
# Age 20 has twelve rides, age 65 ten, age 59 one too few.
BY_AGE = ([ride(100 + i, "2019-11-11", 58, 300, "Female", 1999) for i in range(12)]
          + [ride(200 + i, "2019-11-12", 58, 200 if i < 5 else 1000, "Male", 1954) for i in range(10)]
          + [ride(300 + i, "2019-11-13", 58, 5000, "Male", 1960) for i in range(9)])


def legacy_rows(spark, rows):
    return spark.createDataFrame(rows, LEGACY_SCHEMA)


def modern_rows(spark, rows):
    return spark.createDataFrame(rows, MODERN_SCHEMA)


def trips_of(spark, rows):
    return enrich_trips(H.harmonize_legacy(legacy_rows(spark, rows)))


def test_ages(spark):
    ages = {r.ride_id: r.age for r in trips_of(spark, AUTUMN).collect()}
    assert ages == {"1": 28, "2": 51, "3": 28, "4": None, "5": 18, "6": 51}


def test_reports_of_few_rides(spark):
    t = trips_of(spark, AUTUMN)
    october, early, late = dt.date(2019, 10, 20), dt.date(2019, 12, 3), dt.date(2019, 12, 30)
    assert {tuple(r) for r in R.avg_duration_per_day(t).collect()} == {(october, 330.0), (early, 820.0), (late, 1500.0)}
    assert {tuple(r) for r in R.trips_per_day(t).collect()} == {(october, 1), (early, 3), (late, 2)}
    assert {tuple(r) for r in R.top_station_per_month(t).collect()} == {
        (2019, 10, "58", "Old Quarry", 1), (2019, 12, "31", "Mill Lane", 3)}
    assert [tuple(r) for r in R.top_stations_trailing(t).collect()] == [(late, "31", "Mill Lane", 2, 1)]
    assert [tuple(r) for r in R.duration_by_gender(t).collect()] == [("Male", 730.0, 3), ("Female", 600.0, 2)]
    assert R.age_duration_extremes(t).count() == 0


def test_ages_with_enough_rides_are_in_both_lists(spark):
    got = {tuple(r[k] for k in ("category", "age", "avg_trip_duration", "trip_count"))
           for r in R.age_duration_extremes(trips_of(spark, BY_AGE)).collect()}
    assert got == {(side, *row) for side in ("longest", "shortest") for row in ((20, 300.0, 12), (65, 600.0, 10))}


def test_printed_durations(spark):
    rows = [(1, "2019-10-01 08:00:00", "2019-10-01 08:10:00", 1, text, 1, "A", 2, "B", "Subscriber", "Male", 1990)
            for text in ("940.0", "2,350.0", "n/a", "NaN", "12d", "Infinity", "5\n")]
    got = [r.tripduration for r in H.harmonize_legacy(legacy_rows(spark, rows)).collect()]
    assert got == [940.0, 2350.0] + [None] * 5


def test_ids_become_text(spark):
    legacy = H.harmonize_legacy(legacy_rows(spark, AUTUMN[:1]))
    modern = H.harmonize_modern(modern_rows(spark, [
        ("EACB19", "docked_bike", "2020-01-01 10:00:00", "2020-01-01 10:05:00", "S", 1, "T", 2,
         41.0, -87.0, 41.1, -87.1, "member")]))
    ids = sorted(r.ride_id for r in H.stack_trips(legacy, modern).collect())
    assert ids == ["1", "EACB19"]


def test_duration_is_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        m = modern_rows(spark, [("X", "docked_bike", "2020-03-08 01:50:00", "2020-03-08 03:10:00", "S", 1, "T", 2,
                                 None, None, None, None, "member")])
        assert H.trip_duration(m).collect()[0].tripduration == 4800.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_junk_time_and_negative_duration(spark):
    m = modern_rows(spark, [
        ("J", "docked_bike", "junk", "2020-01-01 10:00:00", "S", 1, "T", 2, None, None, None, None, "member"),
        ("N", "docked_bike", "2020-01-01 10:01:00", "2020-01-01 10:00:00", "S", 1, "T", 2, None, None, None, None, "member"),
        ("L", "docked_bike", "2020-01-01 10:00:00\n", "2020-01-01 10:09:00", "S", 1, "T", 2, None, None, None, None, "member"),
        ("B", "docked_bike", "2020-02-30 10:00:00", "2020-03-01 10:00:00", "S", 1, "T", 2, None, None, None, None, "member"),
    ])
    t = enrich_trips(H.harmonize_modern(m))
    by_id = {r.ride_id: r for r in t.collect()}
    assert by_id["J"].started_at is None and by_id["J"].start_date is None
    assert by_id["B"].started_at is None and by_id["L"].started_at is None
    assert by_id["N"].tripduration == -60.0
    per_day = {r.start_date: r.trip_count for r in R.trips_per_day(t).collect()}
    assert per_day[None] == 3


def test_gender_exact_match(spark):
    rows = [(i, "2019-10-01 08:00:00", "2019-10-01 08:10:00", 1, "100.0", 1, "A", 2, "B", "Subscriber", g, 1990)
            for i, g in enumerate(["male", "Other", "", None, " Male", "Male"])]
    got = R.duration_by_gender(trips_of(spark, rows)).collect()
    assert [(r.gender, r.trip_count) for r in got] == [("Male", 1)]


def test_mean_skips_null_but_count_keeps_it(spark):
    rows = [(i, "2019-10-01 08:00:00", "2019-10-01 08:10:00", 1, d, 1, "A", 2, "B", "Subscriber", "Male", 1990)
            for i, d in enumerate(["100.0", "300.0", None])]
    r = R.duration_by_gender(trips_of(spark, rows)).collect()[0]
    assert (r.avg_trip_duration, r.trip_count) == (200.0, 3)


def test_trailing_range_is_fifteen_dates(spark):
    rows = [(i, f"{day} 08:00:00", f"{day} 08:10:00", 1, "100.0", 5, "A", 2, "B", "Subscriber", "Male", 1990)
            for i, day in enumerate(["2020-03-16", "2020-03-17", "2020-03-31"])]
    got = [r.start_date for r in R.top_stations_trailing(trips_of(spark, rows)).collect()]
    assert got == [dt.date(2020, 3, 17), dt.date(2020, 3, 31)]


def test_latest_date_with_only_null_station(spark):
    rows = [
        (1, "2020-03-01 08:00:00", "2020-03-01 08:10:00", 1, "100.0", 5, "A", 2, "B", "Subscriber", "Male", 1990),
        (2, "2020-03-20 08:00:00", "2020-03-20 08:10:00", 1, "100.0", None, None, 2, "B", "Subscriber", "Male", 1990),
    ]
    assert R.top_stations_trailing(trips_of(spark, rows)).count() == 0


def test_ties_break_by_station_text_then_name(spark):
    rows = [(i, "2019-10-01 08:00:00", "2019-10-01 08:10:00", 1, "100.0", sid, name, 2, "B", "Subscriber", "Male", 1990)
            for i, (sid, name) in enumerate([(9, "Nine"), (10, "Ten"), (10, None), (9, "Nine"), (10, "Ten"), (10, None)])]
    top = R.top_station_per_month(trips_of(spark, rows)).collect()[0]
    assert (top.start_station_id, top.start_station_name) == ("10", "Ten")
    ranked = [(r.start_station_id, r.start_station_name, r.rank)
              for r in R.top_stations_trailing(trips_of(spark, rows)).collect()]
    assert ranked == [("10", "Ten", 1), ("10", None, 2), ("9", "Nine", 3)]


def test_plausible_ages_with_support(spark):
    rows = []
    n = 0
    for born, count in ((2004, 10), (2003, 10), (1919, 10), (1918, 10), (1989, 9)):
        for _ in range(count):
            n += 1
            rows.append((n, "2019-10-01 08:00:00", "2019-10-01 08:10:00", 1, "100.0", 1, "A", 2, "B",
                         "Subscriber", "Male", born))
    ages = sorted(r.age for r in R.duration_by_age(trips_of(spark, rows)).collect())
    assert ages == [16, 100]


def test_null_mean_ranks_last_at_both_ends(spark):
    rows = []
    for i in range(10):
        rows.append((i, "2019-10-01 08:00:00", "2019-10-01 08:10:00", 1, None, 1, "A", 2, "B", "Subscriber", "Male", 1990))
        rows.append((100 + i, "2019-10-01 08:00:00", "2019-10-01 08:10:00", 1, "50.0", 1, "A", 2, "B", "Subscriber", "Male", 1980))
    got = R.age_duration_extremes(trips_of(spark, rows)).collect()
    for cat in ("longest", "shortest"):
        ages = [r.age for r in got if r.category == cat]
        assert ages == [39, 29]


def test_unknown_layout_passes_through_and_stack_names_missing(spark):
    other = spark.createDataFrame([(1, "x")], "id int, name string")
    assert H.harmonize(other).columns == ["id", "name"]
    with pytest.raises(ValueError, match="ride_id"):
        H.stack_trips(H.harmonize(other))


def test_empty_input_gives_empty_reports(spark):
    empty = enrich_trips(spark.createDataFrame([], CANONICAL_SCHEMA))
    for build in R.REPORTS.values():
        assert build(empty).count() == 0


def test_counts_sum_to_input(spark):
    t = trips_of(spark, AUTUMN + BY_AGE)
    total = R.trips_per_day(t).agg(F.sum("trip_count")).first()[0]
    assert total == t.count()


def test_date_range_lists_an_empty_source(spark):
    from spokes.operators.calendar import trip_date_range

    legacy = H.harmonize_legacy(legacy_rows(spark, AUTUMN)).withColumn("source", F.lit("legacy"))
    rows = {r.source: r for r in trip_date_range(enrich_trips(legacy)).collect()}
    assert rows["legacy"].trip_rows == 6 and rows["modern"].trip_rows == 0
    assert rows["modern"].first_start_date is None
