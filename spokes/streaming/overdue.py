"""Alerts about bikes that are still out a day after they were taken.

The stream brings an event when a ride's bike is taken and one when it is
returned. Spark's state keeps the first of each for every ride, so repeated
events change nothing. A micro-batch carries on with the few rides that are
still out, raises the alerts whose time has come and closes those whose bike
is back. Everything is written under the micro-batch's number, so one that is
replayed after a stop replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.streaming.changelog import batch_writer, latest_per_key, read_changes, run_to_end

OVERDUE_AFTER = "24 hours"
EVENT_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("start_station_id", T.LongType()),
])
TAKEN, RETURNED = "taken", "returned"
ALERT_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("taken_at", T.TimestampNTZType()),
    T.StructField("alert_at", T.TimestampNTZType()),
    T.StructField("returned_at", T.TimestampNTZType()),
])
CHANGE_SCHEMA = T.StructType([*(f for f in ALERT_SCHEMA.fields if f.name != "alert_at"), T.StructField("latest", T.TimestampNTZType())])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampNTZType())])
_STILL_OUT = "(returned_at is null or returned_at > alert_at)"


def run_overdue_alerts(events: DataFrame, work_dir: str, after: str = OVERDUE_AFTER) -> None:
    """Raise and close alerts for all ``events`` (``EVENT_SCHEMA``) that have landed.

    The clock is the latest event so far. An alert is raised once the clock reaches
    its time, before the return is known.
    """
    spark = events.sparkSession
    changes, waiting, clocks, alerts = (f"{work_dir}/{name}" for name in ("changes", "waiting", "clocks", "alerts"))
    # Of equal times the smallest station wins; NULL only without any other.
    taken = F.min(F.when(F.col("event") == TAKEN, F.struct("at", F.col("start_station_id").isNull().alias("unknown"), "start_station_id")))
    rides = events.where("at is not null").groupBy("ride_id").agg(
        taken.alias("taken"), F.min(F.when(F.col("event") == RETURNED, F.col("at"))).alias("returned_at"), F.max("at").alias("latest"))

    def follow(batch: DataFrame, batch_id: int) -> None:
        # Written first, so that the state is gone through once.
        batch_writer(changes)(batch.select("ride_id", "taken.start_station_id", F.col("taken.at").alias("taken_at"), "returned_at", "latest"), batch_id)
        batch = read_changes(spark, changes, CHANGE_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
        before = read_changes(spark, clocks, CLOCK_SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        now = max(filter(None, (before, batch.agg(F.max("latest")).first()[0])), default=None)
        batch_writer(clocks)(spark.createDataFrame([(now,)], CLOCK_SCHEMA).coalesce(1), batch_id)
        changed = (batch.where("taken_at is not null")
                   .withColumn("alert_at", F.col("taken_at") + F.expr(f"INTERVAL {after}")).select(*ALERT_SCHEMA.names))
        out = (read_changes(spark, waiting, ALERT_SCHEMA).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
               .join(changed.select("ride_id"), "ride_id", "left_anti"))
        rides = out.unionByName(changed)
        due = F.col("alert_at") <= F.lit(now)
        # A ride whose alert may be out already is written again, whatever changed.
        raised = F.coalesce(F.col("alert_at") <= F.lit(before).cast("timestamp_ntz"), F.lit(False))
        batch_writer(alerts)(rides.where(due & (F.expr(_STILL_OUT) | raised)), batch_id)
        batch_writer(waiting)(rides.where(~due & F.expr(_STILL_OUT)), batch_id)

    run_to_end(rides.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint")
               .trigger(availableNow=True).foreachBatch(follow).start())


def overdue_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts raised so far; ``returned_at`` is NULL while the bike is still out."""
    rest = [c for c in ALERT_SCHEMA.names if c != "ride_id"]
    return latest_per_key(read_changes(spark, f"{work_dir}/alerts", ALERT_SCHEMA), ["ride_id"], rest).where(_STILL_OUT)
