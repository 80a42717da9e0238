"""Plain headed CSV trip files read with a declared schema.

No type inference: the layout's schema is declared, so the scan is one
pass. Quoted text may hold line breaks; therefore each file is read by one
task, and large tables should come as many files. Header names are checked
against the schema, text is kept as written (no trimming) and an empty
field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.schema import LEGACY_SCHEMA, MODERN_SCHEMA


def read_trip_csv(spark: SparkSession, paths, schema=LEGACY_SCHEMA) -> DataFrame:
    """Rows of headed UTF-8 CSV files under ``paths`` in the given layout."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("enforceSchema", False)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(paths))


def read_legacy_csv(spark: SparkSession, paths) -> DataFrame:
    return read_trip_csv(spark, paths, LEGACY_SCHEMA)


def read_modern_csv(spark: SparkSession, paths) -> DataFrame:
    return read_trip_csv(spark, paths, MODERN_SCHEMA)


def read_csv_inferred(spark: SparkSession, paths) -> DataFrame:
    """Headed CSV files of unknown layout, column types inferred.

    Inference costs an extra pass over the files; use it to explore a new
    drop, and ``read_trip_csv`` with a declared layout for production
    loads. Layout detection then works on the column names
    (``spokes.operators.harmonize.harmonize``).
    """
    return (spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(paths))
