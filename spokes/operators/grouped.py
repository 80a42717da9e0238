"""General grouped operators: statistics with support, top-N per group,
trailing date ranges and both ends of a ranking.

Each is a lazy DataFrame -> DataFrame step. Grouped aggregates plan as a
partial (map-side) and a final HashAggregate around one exchange, so a hot
key (one station holding a large share of trips) is pre-aggregated on
every executor before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns of a table of sums, one row for many trips: all trips, those with a
# duration, and their seconds. Counts and means below take either kind of table.
TRIPS, TIMED, SECONDS = "trips", "timed_trips", "trip_seconds"


def sums_by(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """The sums of each group, from trips or from finer sums."""
    parts = ((TRIPS, F.count(F.lit(1))), (TIMED, F.count("tripduration")), (SECONDS, F.sum("tripduration"))) if TRIPS not in trips.columns else (
        (c, F.sum(c)) for c in (TRIPS, TIMED, SECONDS))
    return trips.groupBy(*keys).agg(*[part.alias(name) for name, part in parts])


def _row_count(df: DataFrame) -> Column:
    return F.sum(TRIPS) if TRIPS in df.columns else F.count(F.lit(1))


def mean_duration(df: DataFrame, measure: str = "tripduration") -> Column:
    """The mean of ``measure``, NULL where no trip has one."""
    return F.try_divide(F.sum(SECONDS), F.sum(TIMED)) if TRIPS in df.columns else F.avg(measure)


def grouped_stats(
    df: DataFrame,
    keys: Sequence[str | Column],
    measure: str = "tripduration",
    count_name: str = "trip_count",
    mean_name: str = "avg_trip_duration",
    min_count: int | None = None,
) -> DataFrame:
    """Row count and mean of ``measure`` per group.

    The mean skips NULL measures while the count includes their rows; a
    group whose measures are all NULL has a NULL mean. ``min_count`` keeps
    only groups with at least that many rows (a HAVING clause).
    """
    out = df.groupBy(*keys).agg(
        _row_count(df).alias(count_name),
        mean_duration(df, measure).alias(mean_name),
    )
    if min_count is not None:
        out = out.where(F.col(count_name) >= min_count)
    return out


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "trip_count") -> DataFrame:
    """Rows per group (NULL keys form groups of their own)."""
    return df.groupBy(*keys).agg(_row_count(df).alias(name))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group under a total order.

    ``row_number`` numbers rows 1, 2, ... within each group; give an order
    that breaks every tie so the result is deterministic. Spark plans this
    as a ``WindowGroupLimit`` on both sides of the exchange, so each task
    ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def latest_value(df: DataFrame, column: str) -> Column:
    """The largest non-NULL value of ``column`` as a scalar subquery.

    It stays lazy: Spark evaluates it once per query as a subquery instead
    of fetching it to the Python driver first.
    """
    return df.select(F.max(column)).scalar()


def trailing_range(df: DataFrame, date_column: str = "start_date", days: int = 14) -> DataFrame:
    """Rows dated from the latest date minus ``days`` through the latest date.

    Both ends are inclusive, so ``days=14`` keeps fifteen calendar dates.
    NULL dates fail the comparison and are dropped; empty input gives an
    empty result.
    """
    latest = latest_value(df, date_column)
    return df.where(F.col(date_column) >= F.date_sub(latest, days))


def both_extremes(
    df: DataFrame,
    measure: str,
    k: int,
    tie_breaker: str,
    high_label: str = "longest",
    low_label: str = "shortest",
    label_name: str = "category",
) -> DataFrame:
    """The ``k`` rows with the largest and the ``k`` with the smallest measure.

    NULL measures rank last at both ends; ties go to the smaller
    ``tie_breaker``. With fewer than ``k`` rows a row appears under both
    labels. Each half plans as a ``TakeOrderedAndProject`` (a per-task
    top-k followed by a merge of k rows per task), and the two halves share
    one exchange of the grouped input.
    """
    high = (df.orderBy(F.col(measure).desc_nulls_last(), F.col(tie_breaker).asc())
            .limit(k).withColumn(label_name, F.lit(high_label)))
    low = (df.orderBy(F.col(measure).asc_nulls_last(), F.col(tie_breaker).asc())
           .limit(k).withColumn(label_name, F.lit(low_label)))
    return high.unionByName(low)
