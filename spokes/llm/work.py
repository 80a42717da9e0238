"""Shared steps of the corpus operators: table access and staged results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.workspace import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared work folder
    and read back, so that later steps neither repeat its work nor depend on
    an executor that may be lost."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
