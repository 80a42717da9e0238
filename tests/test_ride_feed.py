"""The ride table under replayed, late and combined deliveries; rides, riders and
values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, normalize, scale_dir
from spokes.operators.ride_feed import cohort_retention, speed_outliers, standing_rides
from spokes.plans import feed
from spokes.schema import MODERN_COLUMNS, RIDE_FEED_SCHEMA
from spokes.sinks.ride_table import apply_deliveries, current_rides, fold
from spokes.sources.tables import read_ride_feed


def change(number, day, kind, ride, **values):
    row = {"feed_no": number, "delivered_at": dt.datetime(2020, 4, day, 4), "change": kind, "ride_id": ride, **values}
    return tuple(row.get(c) for c in RIDE_FEED_SCHEMA.names)


CHANGES = [
    change(1, 1, "add", "A", member_casual="member", start_station_id=5),
    change(2, 1, "add", "B", member_casual="casual"),
    change(4, 2, "correct", "A", member_casual=None),      # its null is not filled from the older row
    change(5, 2, "withdraw", "B"),
    change(7, 2, "withdraw", "C"),                          # withdrawn before it arrives
    change(6, 3, "add", "C", member_casual="member"),
    change(3, 3, "add", "A", member_casual="casual"),       # older, but delivered later
    change(8, 4, "add", "B", member_casual="member"),       # comes back
]


@pytest.mark.parametrize("order", [[[1, 2, 3, 4]], [[1], [2], [3], [4]], [[1, 2], [2], [1, 3, 2], [4], [4]], [[3], [1], [4, 2]]],
                         ids=["at once", "one by one", "some again", "out of order"])
@pytest.mark.parametrize("merges", [(), (0,), (1, 2)], ids=["never folded", "folded early", "folded twice"])
def test_any_grouping_of_deliveries_gives_the_same_table(spark, scratch, order, merges):
    rows = spark.createDataFrame(CHANGES, RIDE_FEED_SCHEMA)
    for i, days in enumerate(order):
        apply_deliveries(rows.where(f"day(delivered_at) in ({','.join(map(str, days))})"), scratch)
        if i in merges:
            fold(spark, scratch)
    got = {r.ride_id: (r.member_casual, r.start_station_id, r.delivered_at.day) for r in current_rides(spark, scratch).collect()}
    assert got == {"A": (None, None, 2), "B": ("member", None, 4)}


def test_real_deliveries_one_half_after_the_other(spark, scratch):
    rows, middle = read_ride_feed(spark, scale_dir("sf0.001")), "timestamp_ntz'2020-05-10 00:00:00'"
    apply_deliveries(rows.where(f"delivered_at < {middle}"), scratch)
    fold(spark, scratch)
    apply_deliveries(rows, scratch)
    assert_same_rows(current_rides(spark, scratch), scale_dir("sf0.001"), feed.MERGE_RIDE_FEED_SQL)


def rides(spark, *rows):
    names = (*MODERN_COLUMNS, "rider_id", "delivered_at")
    schema = standing_rides(spark.createDataFrame([], RIDE_FEED_SCHEMA)).schema
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def test_first_reason_that_applies(spark):
    day, point = "2020-05-01 ", {"start_lat": 40.0, "start_lng": 0.0, "end_lat": 41.0, "end_lng": 0.0}
    made = rides(spark,
                 {"ride_id": "back in time", "started_at": day + "10:00:00", "ended_at": day + "09:59:59"},
                 {"ride_id": "no time at all", "started_at": day + "10:00:00", "ended_at": day + "10:00:00", **point},
                 {"ride_id": "111 km in an hour", "started_at": day + "10:00:00", "ended_at": day + "11:00:00", **point},
                 {"ride_id": "111 km in 3 hours", "started_at": day + "10:00:00", "ended_at": day + "13:00:00", **point},
                 {"ride_id": "a day", "started_at": day + "10:00:00", "ended_at": "2020-05-02 10:00:00"},
                 {"ride_id": "over a day", "started_at": day + "10:00:00", "ended_at": "2020-05-02 10:00:01"},
                 {"ride_id": "no end", "started_at": day + "10:00:00", "ended_at": day + "10:01:00", **point, "end_lat": None},
                 {"ride_id": "junk", "started_at": "junk", "ended_at": day + "10:00:00", **point})
    assert {r.ride_id: r.reason for r in speed_outliers(made).collect()} == {
        "back in time": "clock_error", "no time at all": "clock_error", "111 km in an hour": "too_fast", "over a day": "lost_bike"}


def test_riders_count_once_a_week_in_the_cohort_of_their_first(spark):
    def ride(rider, day, kind="member"):
        return {"ride_id": f"{rider}{day}", "rider_id": rider, "member_casual": kind, "started_at": f"2020-04-{day:02} 23:59:59"}

    # The 6th is a Monday, the 12th the Sunday after it.
    made = rides(spark, ride(1, 6), ride(1, 12), ride(1, 13), ride(2, 12), ride(2, 27), ride(3, 13), ride(4, 6, "casual"), ride(None, 6))
    got = {(r.cohort_week.day, r.ride_week.day, r.weeks_since, r.cohort_size, r.active_riders, r.retention) for r in cohort_retention(made).collect()}
    assert got == {(6, 6, 0, 2, 2, 1.0), (6, 13, 1, 2, 1, 0.5), (6, 27, 3, 2, 1, 0.5), (13, 13, 0, 1, 1, 1.0)}


def test_same_result_when_rows_are_delivered_twice(spark):
    rows = read_ride_feed(spark, scale_dir("odd"))
    once, twice = (standing_rides(feed.R.newest_changes(x)) for x in (rows, rows.unionByName(rows)))
    assert normalize(once.collect()) == normalize(twice.collect())
