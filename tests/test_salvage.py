"""Careless archives, station lists and the trip store. The zips, trips and stations
with faults are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from collections import Counter

import pytest

from conftest import normalize, scale_dir
from spokes.operators.salvage import STATION_LAYOUTS, newest_stations
from spokes.plans import store
from spokes.schema import MODERN_COLUMNS
from spokes.sources.records import scan_records
from spokes.sources.tables import read_all_archives

HEADER = ",".join(MODERN_COLUMNS)


def zipped(**members: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name.replace("__", "/") + ".csv", text)
    return out.getvalue()


def archives(spark, *rows):
    return spark.createDataFrame([(path, dt.datetime(2020, 1, day), len(content), content) for path, day, content in rows],
                                 "path string, modified_at timestamp_ntz, size_bytes bigint, content binary")


def ride(name: str, station: str = "Main St") -> str:
    return f'{name},docked_bike,2020-01-02 10:00:00,2020-01-02 10:05:00,{station},1,"End, here",2,40,1,40,1,member'


def test_goes_on_after_each_bad_record(spark, scratch):
    text = "\n".join([HEADER, ride("a"), "b,too,short", "", ride("c", "Main, unquoted"), ride("d", '"two\nlines"'), ride("e").replace("40", "x"),
                      '""', ride("a")]) + "\n"
    broken = zipped(trips=text)
    damaged = bytearray(zipped(trips=text * 50))
    damaged[200] ^= 255
    drops = archives(spark, ("one.zip", 1, zipped(trips="﻿" + text, sub__trips=f"{HEADER}\r\n{ride('f')}\r\n", other="x,y\n1,2\n")),
                     ("cut.zip", 1, broken[:100]), ("damaged.zip", 1, bytes(damaged)), ("empty.zip", 1, zipped(trips=HEADER)))
    trips, bad = store.load_archives(drops, scratch)
    assert sorted((r.member, r.record_no, r.ride_id, r.start_station_name, r.start_lat) for r in trips.collect()) == [
        ("sub/trips.csv", 1, "f", "Main St", 40.0), ("trips.csv", 1, "a", "Main St", 40.0), ("trips.csv", 4, "d", "two\nlines", 40.0),
        ("trips.csv", 5, "e", "Main St", None), ("trips.csv", 7, "a", "Main St", 40.0)]
    assert sorted((r.record_no, r.problem) for r in bad.collect()) == [(2, "short"), (3, "long"), (6, "short")]
    counts = spark.read.parquet(f"{scratch}/member_counts").collect()
    assert sorted((r.member, r.good, r.bad) for r in counts) == [("sub/trips.csv", 1, 0), ("trips.csv", 4, 3)]
    assert sorted((r.archive, r.member) for r in spark.read.parquet(f"{scratch}/unreadable").collect()) == [("cut.zip", None), ("damaged.zip", "trips.csv")]


def test_every_record_of_the_partner_is_accounted_for(spark):
    """Good and bad records against a line-by-line reading of all archives."""
    counts = Counter()
    for row in read_all_archives(spark, scale_dir("sf0.01")).collect():
        try:
            with zipfile.ZipFile(io.BytesIO(row.content)) as z:
                for name in [n for n in z.namelist() if n.endswith(".csv") and not n.startswith("__MACOSX")]:
                    header, *rest = csv.reader(io.StringIO(z.read(name).decode("utf-8-sig"), newline=""))
                    if "trip_id" in header or "ride_id" in header:
                        counts.update((len(r) > len(header)) - (len(r) < len(header)) for r in rest if r)
        except zipfile.BadZipFile:
            pass
    got = Counter({None: 0, "long": 1, "short": -1}[r.problem] for r in store.salvage_archives(spark, scale_dir("sf0.01")).select("problem").collect())
    assert got == counts and counts[1] and counts[-1]


def test_newest_record_of_each_station(spark):
    head = "id,name,latitude,longitude,dpcapacity,online_date\n"
    drops = archives(spark, ("b.zip", 2, zipped(s=head + "1,Old,40,1,10,6/1/2015\n2,Two,40,1,10,12/31/2015\n", t=head + "2,Later member,,x,7,2015-01-01\n")),
                     ("a.zip", 3, zipped(s=head + "1,First,40,1,9,6/1/2015\n1,,41,,8,\nS3,No number,1,1,1,\n")),
                     ("c.zip", 1, zipped(s=head + "1,Oldest,40,1,1,6/1/2015\n")))
    got = newest_stations(scan_records(drops, STATION_LAYOUTS), drops)
    assert sorted(tuple(r) for r in got.collect()) == [(1, None, 41.0, None, 8, None, 4), (2, "Later member", None, None, 7, None, 2)]


def test_station_lists_of_the_tables(spark):
    got = store.stations_from_archives(spark, scale_dir("sf0.01")).collect()
    assert len(got) == len({r.station_id for r in got}) > 50 and all(r.online_date for r in got[:5])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_store_accounts_for_every_trip(spark, scratch, scale):
    first = normalize(store.run_trip_store(spark, scale_dir(scale), scratch).collect())
    trips, quarantine = store.store_tables(spark, scratch)
    assert [r[0] for r in first] == ["archive", "feed", "legacy", "modern"]
    for name, rows, repeated, bad, good in first:
        assert rows == repeated + bad + good
        assert trips.where(f"source = '{name}'").count() == good and quarantine.where(f"source = '{name}'").count() == bad
    assert quarantine.where("reason is null").isEmpty() and trips.where("start_date is null").isEmpty()
    # A run that fails on the way leaves the tables as they are; a complete one replaces them.
    with pytest.raises(Exception):
        store.run_trip_store(spark, f"{scratch}/no such folder", scratch)
    assert store.store_tables(spark, scratch)[0].count() == trips.count()
    assert normalize(store.run_trip_store(spark, scale_dir(scale), scratch).collect()) == first
    assert store.store_tables(spark, scratch)[0].count() == trips.count()
