"""Report and table writers.

Reports are small aggregates: each is saved as a folder holding one
headed CSV part file, in the report's sort order, replacing whatever the
folder held before. Trip tables are large: they are written as Parquet
partitioned by date, rebalanced so no task writes a whole hot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_report(df: DataFrame, folder: str, count_rows: bool = True) -> int | None:
    """Save ``df`` as one headed CSV part file under ``folder`` (overwrite).

    NULLs are written as empty fields and text is written exactly (no
    trimming). ``coalesce(1)`` keeps a preceding sort, because it merges
    the sorted partitions in order; an empty report still gets its header.
    With ``count_rows`` the data rows are counted from the written file (a
    report is a small aggregate, so this is cheaper than computing it
    twice).
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    if not count_rows:
        return None
    return read_report(df.sparkSession, folder, df.schema).count()


def read_report(spark, folder: str, schema) -> DataFrame:
    """Read a report folder back with its declared schema."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder))


def publish_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_column``, replacing
    earlier contents. NULL values form a partition of their own.

    The ``rebalance`` hint lets adaptive execution split a hot partition
    value across several tasks and merge small ones, so file sizes stay
    even whatever the skew of the data.
    """
    (df.hint("rebalance", partition_column)
     .write.mode("overwrite").partitionBy(partition_column).parquet(path))
