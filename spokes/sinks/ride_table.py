"""The ride table, kept current from deliveries of changes.

Deliveries are stored as they come, each in its own partition, so taking one in
costs no more than the delivery. From time to time ``fold`` merges them into a new
version of the whole table. Readers see that version and the deliveries since.

    <folder>/deliveries/delivered_at=...   changes as delivered
    <folder>/tables/<version>/rides        newest change of each ride, withdrawals included
    <folder>/tables/<version>/deliveries   the deliveries merged into it
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.ride_feed import newest_changes, standing_rides
from spokes.schema import RIDE_FEED_SCHEMA
from spokes.sinks.versions import complete, latest_version, new_version
from spokes.workspace import path_exists


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], RIDE_FEED_SCHEMA)
    return spark.read.schema(RIDE_FEED_SCHEMA).parquet(path).select(*RIDE_FEED_SCHEMA.names)


def deliveries_of(df: DataFrame) -> list:
    """The deliveries that ``df`` has rows of: one value each, few as they come once a day or an hour."""
    return [r[0] for r in df.select("delivered_at").distinct().collect()]


def apply_deliveries(feed: DataFrame, folder: str) -> None:
    """Takes in the deliveries of ``feed`` that the table does not have yet.

    One that is there already changes nothing, not even its files. After a failure
    the same call adds what is missing.
    """
    spark = feed.sparkSession
    known = deliveries_of(_stored(spark, f"{folder}/deliveries"))
    (feed.where(~F.col("delivered_at").isin(known)).select(*RIDE_FEED_SCHEMA.names).hint("rebalance", "delivered_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivered_at").parquet(f"{folder}/deliveries"))


def newest_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The newest change of each ride so far, withdrawals included."""
    changes, version = _stored(spark, f"{folder}/deliveries"), latest_version(spark, f"{folder}/tables")
    if version:
        merged = deliveries_of(spark.read.parquet(f"{version}/deliveries"))
        changes = _stored(spark, f"{version}/rides").unionByName(changes.where(~F.col("delivered_at").isin(merged)))
    return newest_changes(changes)


def fold(spark: SparkSession, folder: str) -> None:
    """Merges all deliveries so far into a new version of the table."""
    version = new_version(f"{folder}/tables")
    merged = spark.createDataFrame([(t,) for t in deliveries_of(_stored(spark, f"{folder}/deliveries"))], "delivered_at timestamp_ntz")
    newest_stored(spark, folder).write.parquet(f"{version}/rides")
    merged.write.parquet(f"{version}/deliveries")
    complete(spark, version)


def current_rides(spark: SparkSession, folder: str) -> DataFrame:
    """The rides as they stand after all deliveries so far, without withdrawn ones."""
    return standing_rides(newest_stored(spark, folder))
