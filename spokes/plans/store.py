"""Jobs that load careless archives and publish one store of all trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.enrich import enrich_trips
from spokes.operators.harmonize import harmonize_legacy, harmonize_modern
from spokes.operators.quality import tag_quarantine
from spokes.operators.salvage import PLACE, STATION_LAYOUTS, TRIP_LAYOUTS, good_trips, newest_stations
from spokes.plans.feed import rides_of_feed
from spokes.schema import CANONICAL_COLUMNS
from spokes.sinks.versions import complete, latest_version, new_version
from spokes.sources.records import scan_records
from spokes.sources.tables import read_all_archives, read_legacy, read_modern
from spokes.workspace import job_folder, run_folder


def load_archives(archives: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Loads the trips of zip archives into ``folder``; returns (good trips, bad records).

    Both carry their archive, member and place. Beside them ``member_counts`` holds the
    good and bad records of each member, ``unreadable`` the archives and members that
    cannot be read, with the error.
    """
    spark = archives.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    records = saved(scan_records(archives, TRIP_LAYOUTS), "records")
    saved(records.where("record_no is not null").groupBy("archive", "member")
          .agg(F.count_if(F.col("problem").isNull()).alias("good"), F.count("problem").alias("bad")), "member_counts")
    saved(records.where("error is not null").select("archive", "member", "error"), "unreadable")
    return saved(good_trips(records), "trips"), saved(records.where("problem is not null").select(*PLACE, "problem"), "bad_records")


def salvage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the zip drops: good trips, and bad records with their place and reason."""
    trips, bad = load_archives(read_all_archives(spark, data_dir), run_folder(spark, "salvage_archives"))
    return trips.withColumn("problem", F.lit(None).cast("string")).unionByName(bad, allowMissingColumns=True).select(
        *PLACE, "problem", *CANONICAL_COLUMNS)


def stations_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current station directory, from the station lists inside the zip drops."""
    archives = read_all_archives(spark, data_dir)
    return newest_stations(scan_records(archives, STATION_LAYOUTS), archives)


def publish_store(spark: SparkSession, sources: Mapping[str, DataFrame], version: str) -> DataFrame:
    """Publishes the canonical trips of all ``sources`` and returns what became of each row.

    Equal rows of a source are one trip; ``copies`` tells how many there were. One
    write sets usable trips, with the columns of ``enrich_trips``, and quarantined ones,
    with the rule they break, apart; both are partitioned by start date. The
    account is counted from what was written.
    """
    trips = [df.select(F.lit(name).alias("source"), *CANONICAL_COLUMNS) for name, df in sources.items()]
    rows = trips[0]
    for other in trips[1:]:
        rows = rows.unionByName(other)
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    outcome = F.when(F.col("reason").isNull(), "published").otherwise("quarantined")
    (enrich_trips(tag_quarantine(distinct)).withColumn("outcome", outcome).hint("rebalance", "outcome", "start_date")
     .write.partitionBy("outcome", "start_date").parquet(f"{version}/trips"))

    def counted(name: str, measure: F.Column, outcome: str | None = None) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("outcome") == outcome, measure) if outcome else measure), F.lit(0)).alias(name)

    written = spark.read.schema("source string, copies bigint, outcome string").parquet(f"{version}/trips")
    names = spark.createDataFrame([(name,) for name in sources], "source string")
    account = names.join(written, "source", "left").groupBy("source").agg(
        counted("input_rows", F.col("copies")), counted("repeated_rows", F.col("copies") - 1),
        counted("quarantined_rows", F.lit(1), "quarantined"), counted("published_rows", F.lit(1), "published"))
    account.write.parquet(f"{version}/account")
    return spark.read.parquet(f"{version}/account")


def store_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(published trips, quarantined trips) of the store's newest complete version."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete trip store in {root}")
    trips = spark.read.parquet(f"{version}/trips")
    return (trips.where("outcome = 'published'").drop("outcome", "reason"),
            trips.where("outcome = 'quarantined'").select("source", "reason", "copies", *CANONICAL_COLUMNS))


def run_trip_store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Loads all sources of ``data_dir`` and publishes them as a new version of the store in ``root``."""
    version = new_version(root)
    salvaged, _ = load_archives(read_all_archives(spark, data_dir), f"{version}/archives")
    account = publish_store(spark, {
        "legacy": harmonize_legacy(read_legacy(spark, data_dir)), "modern": harmonize_modern(read_modern(spark, data_dir)),
        "archive": salvaged, "feed": harmonize_modern(rides_of_feed(spark, data_dir))}, version)
    complete(spark, version)
    return account


def build_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the trips of every source and accounts for each row."""
    return run_trip_store(spark, data_dir, job_folder(spark, "trip_store", data_dir))
