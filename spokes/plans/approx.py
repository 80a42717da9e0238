"""Jobs for approximate summaries and sampling of the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import approx as X
from spokes.plans.common import enriched_from_tables
from spokes.sources.tables import read_legacy


def approx_median_duration_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and approximate median duration per start date."""
    return X.median_duration_per_day(enriched_from_tables(spark, data_dir))


def approx_distinct_bikes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and approximate distinct bikes per month of the legacy quarter."""
    return X.distinct_bikes_per_month(read_legacy(spark, data_dir))


def approx_station_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start stations holding at least one percent of a month's trips."""
    return X.station_heavy_hitters(enriched_from_tables(spark, data_dir), 0.01)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of trips drawn at the same rate in every month."""
    return X.stratified_sample(enriched_from_tables(spark, data_dir), 0.01, seed=7)


def approx_duration_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 duration per month and rider class."""
    return X.duration_quantiles_by_class(enriched_from_tables(spark, data_dir))
