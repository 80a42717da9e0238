"""Continuous ingest of zip drops landing in a folder.

Spark's ``binaryFile`` stream lists new ``*.zip`` files under the landing
folder; its file log in the checkpoint makes each archive enter exactly one
micro-batch, across restarts. Each micro-batch is scanned once on the
executors and written under its batch id (trips and load summary), so a
replayed batch replaces its own files and no archive is ingested twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.ingest import canonical_from_scan
from spokes.sources import archives as A
from spokes.streaming.changelog import run_to_end

TRIP_FOLDER = "trips"
# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
SUMMARY_FOLDER = "load_summary"


def _relative(path_col, landing_dir: str):
    """Archive path relative to the landing folder, whatever URI scheme the
    listing used."""
    root = landing_dir.rstrip("/")
    tail = F.regexp_extract(path_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*(.*)$", 1)
    root_tail = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    root_tail = root_tail.lstrip("/")
    return F.when(tail.startswith(root_tail + "/"), F.substring(tail, len(root_tail) + 2, 1 << 30)).otherwise(path_col)


def run_archive_ingest(spark: SparkSession, landing_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Ingest every zip that has landed and not been ingested yet."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.zip")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.load(landing_dir).select(_relative(F.col("path"), landing_dir).alias("path"), "content")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        scan_path = f"{work_dir}/scan/batch_id={batch_id}"
        A.scan_archives(batch).write.mode("overwrite").parquet(scan_path)
        scan = spark.read.parquet(scan_path)
        canonical_from_scan(scan).write.mode("overwrite").parquet(
            f"{work_dir}/{TRIP_FOLDER}/batch_id={batch_id}")
        A.load_summary(scan).write.mode("overwrite").parquet(
            f"{work_dir}/{SUMMARY_FOLDER}/batch_id={batch_id}")

    query = (landed.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).foreachBatch(ingest).start())
    run_to_end(query)


def ingested_trips(spark: SparkSession, work_dir: str) -> DataFrame:
    """The canonical trip table appended by the stream (archive, member kept)."""
    from spokes.schema import CANONICAL_SCHEMA
    from pyspark.sql import types as T
    from spokes.streaming.changelog import read_changes

    schema = T.StructType(list(CANONICAL_SCHEMA.fields) + [
        T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())])
    return read_changes(spark, f"{work_dir}/{TRIP_FOLDER}", schema).drop("batch_id")


def ingest_load_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    from spokes.streaming.changelog import read_changes

    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("archive", T.StringType()), ("member", T.StringType()), ("layout", T.StringType()),
        ("row_count", T.LongType()), ("column_count", T.IntegerType()), ("error", T.StringType())]])
    return read_changes(spark, f"{work_dir}/{SUMMARY_FOLDER}", schema).drop("batch_id")
