"""Run-all, publishing and report round trips."""

from __future__ import annotations

import glob
import os

from conftest import normalize, scale_dir
from spokes.operators import reports as R
from spokes.operators.enrich import enrich_trips
from spokes.plans import core, jobs
from spokes.schema import CANONICAL_SCHEMA, ENRICHED_COLUMNS
from spokes.sinks.writers import save_report


def part_files(folder):
    return [f for f in glob.glob(os.path.join(folder, "part-*")) if not f.endswith(".crc")]


def test_reports_from_tables_writes_six_folders(spark, scratch):
    data_dir = scale_dir("sf0.001")
    out = os.path.join(scratch, "reports")
    first = {r.report: r.rows for r in jobs.run_reports_from_tables(spark, data_dir, out).collect()}
    trips = core.enrich_trips(spark, data_dir)
    assert set(first) == set(R.REPORTS)
    for name, build in R.REPORTS.items():
        folder = os.path.join(out, name)
        assert len(part_files(folder)) == 1
        back = spark.read.option("header", True).csv(folder)
        assert back.columns == build(trips).columns
        assert back.count() == first[name] == build(trips).count()
    second = {r.report: r.rows for r in jobs.run_reports_from_tables(spark, data_dir, out).collect()}
    assert second == first
    for name in R.REPORTS:
        assert len(part_files(os.path.join(out, name))) == 1


def test_report_file_keeps_sort_order(spark, scratch):
    data_dir = scale_dir("sf0.001")
    folder = os.path.join(scratch, "daily")
    save_report(R.trips_per_day(core.enrich_trips(spark, data_dir)), folder)
    with open(part_files(folder)[0]) as f:
        lines = f.read().splitlines()
    assert lines[0] == "start_date,trip_count"
    dates = [ln.split(",")[0] for ln in lines[1:]]
    assert dates[0] == "" and dates[1:] == sorted(dates[1:])


def test_empty_input_gives_headed_reports(spark, scratch):
    empty = enrich_trips(spark.createDataFrame([], CANONICAL_SCHEMA))
    out = os.path.join(scratch, "empty")
    rows = {r.report: r.rows for r in jobs.write_reports(spark, empty, out, out + "/_stage").collect()}
    assert set(rows.values()) == {0}
    for name, build in R.REPORTS.items():
        files = part_files(os.path.join(out, name))
        assert len(files) == 1
        with open(files[0]) as f:
            assert f.read().splitlines() == [",".join(build(empty).columns)]


def test_reports_from_archives_counts(spark):
    rows = {r.report: r.rows for r in jobs.reports_from_archives(spark, scale_dir("sf0.001")).collect()}
    assert set(rows) == set(R.REPORTS) and rows["trips_per_day"] > 0


def test_published_table_reads_back_exactly(spark):
    data_dir = scale_dir("odd")
    first = normalize(jobs.publish_trip_table(spark, data_dir).collect())
    again = normalize(jobs.publish_trip_table(spark, data_dir).collect())
    assert first == again
    from spokes.workspace import job_folder

    table = spark.read.parquet(job_folder(spark, "publish_trip_table", data_dir) + "/trips")
    assert normalize(table.select(*ENRICHED_COLUMNS).collect()) == normalize(
        core.enrich_trips(spark, data_dir).collect())


def test_inferred_csv_harmonizes_like_the_table(spark, scratch):
    from spokes.operators.harmonize import harmonize
    from spokes.sources.csv_files import read_csv_inferred
    from spokes.sources.tables import read_modern

    data_dir = scale_dir("sf0.001")
    folder = os.path.join(scratch, "modern_csv")
    (read_modern(spark, data_dir).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    got = harmonize(read_csv_inferred(spark, folder))
    want = core.harmonize_modern(spark, data_dir)
    assert normalize(got.collect()) == normalize(
        want.selectExpr(*[f"nullif({c}, '') AS {c}" if t == "string" else c
                          for c, t in want.dtypes]).collect())


def test_run_all_over_raw_tables(spark, scratch):
    from spokes.sources.tables import read_legacy, read_modern

    data_dir = scale_dir("sf0.001")
    assert jobs.run_reports_from_raw(spark, [], os.path.join(scratch, "none")).count() == 0
    out = os.path.join(scratch, "raw")
    got = {r.report: r.rows for r in jobs.run_reports_from_raw(
        spark, [read_legacy(spark, data_dir), read_modern(spark, data_dir)], out).collect()}
    trips = core.enrich_trips(spark, data_dir)
    assert got == {name: build(trips).count() for name, build in R.REPORTS.items()}


def test_reports_from_published_table(spark, scratch):
    from spokes.sinks.writers import publish_partitioned

    data_dir = scale_dir("sf0.001")
    trips = core.enrich_trips(spark, data_dir)
    table = os.path.join(scratch, "published")
    publish_partitioned(trips, table, "start_date")
    got = {r.report: r.rows for r in jobs.run_reports_from_published(spark, table, os.path.join(scratch, "out")).collect()}
    assert got == {name: build(trips).count() for name, build in R.REPORTS.items()}


def test_quarantine_split_is_complete(spark, scratch):
    from spokes.plans.common import canonical_with_source
    from spokes.plans.quality import split_quarantine

    data_dir = scale_dir("odd")
    trips = canonical_with_source(spark, data_dir)
    clean, quarantined = split_quarantine(spark, trips, os.path.join(scratch, "q"))
    assert clean.count() + quarantined.count() == trips.count()
    assert normalize(clean.unionByName(quarantined.drop("reason")).collect()) == normalize(trips.collect())
    empty = trips.limit(0)
    c, q = split_quarantine(spark, empty, os.path.join(scratch, "q_empty"))
    assert c.count() == 0 and q.count() == 0


def test_command_line_reports(spark, scratch, capsys):
    from spokes import cli

    out = os.path.join(scratch, "cli")
    assert cli.main(["reports", "--tables", scale_dir("sf0.001"), "--out", out]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == set(R.REPORTS)
    for name in R.REPORTS:
        assert len(part_files(os.path.join(out, name))) == 1
