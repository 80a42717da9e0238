"""Learning jobs over the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import learning as L
from spokes.operators.harmonize import harmonize_modern
from spokes.plans.common import ENRICHED_TRIPS_SQL, enriched_from_tables
from spokes.sources.tables import read_modern, read_stations


def member_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member probability for March 2020 rides, trained on earlier rides."""
    return L.member_type_classifier(harmonize_modern(read_modern(spark, data_dir)))


def trip_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of March 2020 trips from start-time facts."""
    return L.trip_duration_regression(enriched_from_tables(spark, data_dir))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's daily departures per start station."""
    return L.daily_demand_forecast(enriched_from_tables(spark, data_dir))


DAILY_DEMAND_FORECAST_SQL = ENRICHED_TRIPS_SQL + """
, latest AS (SELECT max(start_date) AS l FROM enriched),
recent AS (
  SELECT start_station_id AS station_id, start_date FROM enriched, latest
  WHERE start_station_id IS NOT NULL AND start_date BETWEEN CAST(l - INTERVAL 27 DAY AS DATE) AND l
), days AS (SELECT CAST(l + k * INTERVAL 1 DAY AS DATE) AS forecast_date FROM latest, range(1, 8) r(k)),
stations AS (SELECT DISTINCT station_id FROM recent)
SELECT s.station_id, forecast_date, CAST(isodow(forecast_date) AS INTEGER) AS weekday,
       count(r.start_date) / 4.0 AS predicted_departures
FROM stations s CROSS JOIN days
LEFT JOIN recent r ON r.station_id = s.station_id AND isodow(r.start_date) = isodow(forecast_date)
GROUP BY ALL
"""


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station zones by position and ride volume."""
    return L.station_clusters(read_stations(spark, data_dir), read_modern(spark, data_dir))
