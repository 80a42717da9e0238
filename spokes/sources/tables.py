"""Readers for the trip tables stored as Parquet.

Each reader takes the folder holding the tables; Parquet gives column
pruning and predicate pushdown for free, so the readers only name the
file and leave projection to the plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEGACY_TABLE = "legacy_trips"
MODERN_TABLE = "modern_rides"
ARCHIVE_TABLE = "trip_archives"
STATION_TABLE = "station_directory"
FEED_TABLE = "ride_feed"
PARTNER_ARCHIVE_TABLE = "partner_archives"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEGACY_TABLE)


def read_modern(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODERN_TABLE)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_TABLE)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_TABLE)


def read_ride_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_TABLE)


def read_all_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our own zip drops and the partner's; no path is in both."""
    return read_archives(spark, data_dir).unionByName(read_table(spark, data_dir, PARTNER_ARCHIVE_TABLE))
