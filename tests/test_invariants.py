"""Results do not depend on session settings or partitioning, and the
report plans stay JVM-side with per-group limits and pruned scans."""

from __future__ import annotations

from conftest import normalize, scale_dir
from spokes.operators import harmonize as H
from spokes.operators import reports as R
from spokes.operators.enrich import enrich_trips
from spokes.plans import core
from spokes.schema import MODERN_SCHEMA
from spokes.sources.tables import read_legacy, read_modern


def all_reports(trips):
    return {name: normalize(build(trips).collect()) for name, build in R.REPORTS.items()}


def test_same_reports_with_ansi_off_and_another_time_zone(spark):
    data_dir = scale_dir("odd")
    base = all_reports(core.enrich_trips(spark, data_dir))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        other = all_reports(core.enrich_trips(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base


def test_repartitioning_changes_nothing(spark):
    data_dir = scale_dir("sf0.001")
    base = all_reports(core.enrich_trips(spark, data_dir))
    legacy = read_legacy(spark, data_dir).repartition(13)
    modern = read_modern(spark, data_dir).repartition(5, "start_station_id")
    assert all_reports(enrich_trips(H.canonical_trips(legacy, modern))) == base


def test_elapsed_time_with_source_zone(spark):
    # A made-up ride over the spring-forward night in Chicago.
    ride = spark.createDataFrame([("X", "docked_bike", "2020-03-08 01:50:00", "2020-03-08 03:10:00", "S", 1,
                                   "T", 2, None, None, None, None, "member")], MODERN_SCHEMA)
    assert H.trip_duration(ride).first().tripduration == 4800.0
    assert H.trip_duration(ride, "America/Chicago").first().tripduration == 1200.0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark):
    trips = core.enrich_trips(spark, scale_dir("sf0.001"))
    for name, build in R.REPORTS.items():
        plan = _plan(build(trips))
        for op in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert op not in plan, (name, op)


def test_top_n_reports_limit_per_group(spark):
    trips = core.enrich_trips(spark, scale_dir("sf0.001"))
    top = R.top_station_per_month(trips)
    trailing = R.top_stations_trailing(trips)
    for df in (top, trailing):
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
            "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_daily_counts_read_only_start_times(spark):
    df = core.trips_per_day(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    scans = [line for line in df._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line]
    assert scans, plan
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert schema.strip() in ("struct<start_time:string>", "struct<started_at:string>"), line
