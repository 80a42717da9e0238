"""Calendar and rider columns added to canonical trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Age is measured from this year for every trip, whatever the trip date.
REFERENCE_YEAR = 2019


def enrich_trips(trips: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """Append start_date, end_date, month, year, day and age.

    A trip belongs to its start date even when it ends on a later one.
    Every derived value is NULL when its source is NULL.
    """
    start_date = F.to_date("started_at")
    return trips.select(
        "*",
        start_date.alias("start_date"),
        F.to_date("ended_at").alias("end_date"),
        F.month(start_date).alias("month"),
        F.year(start_date).alias("year"),
        F.dayofmonth(start_date).alias("day"),
        (F.lit(reference_year) - F.col("birthyear")).cast("int").alias("age"),
    )
