"""Reports kept current by deliveries equal reports computed anew."""

from __future__ import annotations

from conftest import assert_same_rows, normalize, scale_dir
from spokes.operators.enrich import enrich_trips
from spokes.operators.harmonize import harmonize_modern, stack_trips
from spokes.operators.reports import REPORTS
from spokes.plans.common import canonical_from_tables, enriched_from_tables
from spokes.plans.feed import rides_of_feed
from spokes.plans.refresh import REFRESH_TRIP_REPORTS_SQL, changed_figures, refresh_reports
from spokes.sinks.versions import latest_version
from spokes.sinks.writers import read_report
from spokes.sources.tables import read_ride_feed


def test_deliveries_in_parts_and_again(spark, scratch):
    data_dir = scale_dir("sf0.001")
    trips, feed = enriched_from_tables(spark, data_dir), read_ride_feed(spark, data_dir)
    refresh_reports(trips, feed.where("delivered_at < timestamp_ntz'2020-05-05 00:00:00'"), scratch)
    refresh_reports(trips, feed.where("delivered_at > timestamp_ntz'2020-04-20 00:00:00'"), scratch)
    assert_same_rows(changed_figures(spark, scratch), data_dir, REFRESH_TRIP_REPORTS_SQL)
    covered = enrich_trips(stack_trips(canonical_from_tables(spark, data_dir), harmonize_modern(rides_of_feed(spark, data_dir))))
    for name, report in REPORTS.items():
        want = report(covered)
        got = read_report(spark, f"{latest_version(spark, f'{scratch}/reports')}/{name}", want.schema)
        assert normalize(got.collect()) == normalize(want.collect()), name
