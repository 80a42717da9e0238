"""Data-quality rules over canonical trips: counts per rule, a quarantine
split with the first broken rule, repeated ids and exact-row dedup.

Exact-row comparisons (repeats, dedup) group by every column, which
treats NULL as equal to NULL. The grouping is map-side combined, so even
a row copied millions of times collapses locally before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.reports import MAX_AGE, MIN_AGE
from spokes.operators.small_side import broadcast_if_small
from spokes.schema import CANONICAL_COLUMNS

# Quarantine rules in the order they are checked; a row gets the first it breaks.
QUARANTINE_RULES = (
    ("start_unparsed", lambda: F.col("started_at").isNull()),
    ("end_unparsed", lambda: F.col("ended_at").isNull()),
    ("duration_missing", lambda: F.col("tripduration").isNull()),
    ("duration_negative", lambda: F.col("tripduration") < 0),
    ("start_station_missing", lambda: F.col("start_station_id").isNull()),
)

# Longest plausible trip, in seconds.
ONE_DAY_SECONDS = 86400

# Rules counted by the quality report, in report order.
QUALITY_RULES = (
    "start_unparsed", "end_unparsed", "duration_missing", "duration_negative",
    "duration_over_day", "start_station_missing", "end_station_missing",
    "station_unknown", "age_implausible", "repeated_row",
)


def quarantine_reason():
    """The first quarantine rule a row breaks, or NULL for a clean row."""
    expr = None
    for name, rule in QUARANTINE_RULES:
        cond = rule()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def tag_quarantine(trips: DataFrame) -> DataFrame:
    """Adds ``reason``; rows with a NULL reason are clean."""
    return trips.withColumn("reason", quarantine_reason())


def trip_quality_report(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows breaking each rule (a row can break several); every rule listed.

    Every rule is a function of the canonical row, so the trips are counted
    once per distinct canonical row (the one shuffle the repeated-row rule
    needs anyway) and each rule's count is the sum of the multiplicities of
    the distinct rows breaking it. Station ids are checked on those
    distinct rows against the broadcast directory.
    """
    from spokes.operators.enrich import REFERENCE_YEAR

    rows = trips.groupBy(*CANONICAL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    known = broadcast_if_small(stations.select("station_id").where(F.col("station_id").isNotNull()).distinct())
    ks = known.select(F.col("station_id").alias("_ks"))
    ke = known.select(F.col("station_id").alias("_ke"))
    sid = F.col("start_station_id")
    eid = F.col("end_station_id")
    flagged = (rows
               .join(ks, sid.try_cast("bigint") == F.col("_ks"), "left")
               .join(ke, eid.try_cast("bigint") == F.col("_ke"), "left"))
    unknown = ((sid.isNotNull() & F.col("_ks").isNull()) | (eid.isNotNull() & F.col("_ke").isNull()))
    d = F.col("tripduration")
    age = F.lit(REFERENCE_YEAR) - F.col("birthyear")
    n = F.col("_n")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counts = flagged.agg(
        weighted(F.col("started_at").isNull()).alias("start_unparsed"),
        weighted(F.col("ended_at").isNull()).alias("end_unparsed"),
        weighted(d.isNull()).alias("duration_missing"),
        weighted(d < 0).alias("duration_negative"),
        weighted(d > ONE_DAY_SECONDS).alias("duration_over_day"),
        weighted(sid.isNull()).alias("start_station_missing"),
        weighted(eid.isNull()).alias("end_station_missing"),
        weighted(unknown).alias("station_unknown"),
        weighted(age.isNotNull() & ~age.between(MIN_AGE, MAX_AGE)).alias("age_implausible"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("failing_rows")) for r in QUALITY_RULES
    ])).alias("r")).select("r.*")


def duplicate_ids(raw: DataFrame, id_column: str, source: str) -> DataFrame:
    """Ids on two or more raw rows: rows with that id and distinct full rows.

    Rows are first counted per full row (NULL equal to NULL), then per id.
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(F.col(id_column).cast("string").alias("id"))
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(source).alias("source"), "id", "rows", "distinct_rows"))


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct canonical row (all columns, NULL equal to NULL)."""
    return trips.select(*CANONICAL_COLUMNS).distinct()
