"""Every job that has DuckDB SQL returns the same rows as that SQL.

Run over the small scale and over the odd tables (NULLs, repeated rows and
repeated keys), so NULL handling, repeats and tie-breaks are all checked.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, scale_dir
from spokes.plans import analytics, core, feed, fleet, jobs, learning, network, quality, refresh

SQL_JOBS = [
    (core, "harmonize_legacy"), (core, "harmonize_modern"), (core, "trip_duration"),
    (core, "canonical_trips"), (core, "enrich_trips"), (core, "trips_per_day"),
    (core, "avg_duration_per_day"), (core, "station_counts_per_month"),
    (core, "top_station_per_month"), (core, "trailing_trips"), (core, "top_stations_trailing"),
    (core, "duration_by_gender"), (core, "duration_by_age"), (core, "age_duration_extremes"),
    (analytics, "weekday_hour_profile"), (analytics, "member_share_per_day"),
    (analytics, "duration_by_rider_class"), (analytics, "rideable_type_mix_per_month"),
    (analytics, "monthly_summary"), (analytics, "rolling_7day_trips"),
    (analytics, "long_trips_per_day"), (analytics, "trip_date_range"),
    (analytics, "duration_by_age_band"), (analytics, "trips_rollup_month_class"),
    (analytics, "station_pair_counts"), (analytics, "top_station_pairs_per_month"),
    (analytics, "round_trips_per_station"), (analytics, "station_net_flow_per_day"),
    (analytics, "station_first_last_seen"), (analytics, "station_month_pivot"),
    (analytics, "station_name_variants"), (analytics, "unknown_station_ids"),
    (analytics, "fill_legacy_coordinates"), (analytics, "trip_distance_stats"),
    (analytics, "station_capacity_pressure"), (analytics, "bike_utilization"),
    (analytics, "bike_relocations"), (analytics, "station_rebalancing_needs"),
    (analytics, "station_peak_hours"),
    (quality, "trip_quality_report"), (quality, "quarantine_bad_trips"),
    (quality, "duplicate_trips"), (quality, "dedup_trips"),
    (jobs, "publish_trip_table"), (jobs, "save_report_csv"),
    (learning, "daily_demand_forecast"), (network, "station_components"),
    (jobs, "reports_from_tables"),
    (feed, "merge_ride_feed"), (feed, "trip_speed_outliers"), (feed, "rider_cohort_retention"),
    (fleet, "peak_bikes_in_use"), (fleet, "locate_free_bikes"),
    (refresh, "refresh_trip_reports"), (fleet, "station_stockouts"), (feed, "publish_open_rides"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", SQL_JOBS, ids=[n for _, n in SQL_JOBS])
def test_job_matches_sql(spark, module, name, scale):
    data_dir = scale_dir(scale)
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
