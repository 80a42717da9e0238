"""Map the raw trip layouts onto the canonical 16-column trip schema.

All steps are projections, so they fuse into the scan's whole-stage
codegen and let Catalyst push filters and column pruning through them
to the Parquet reader. Stacking is UNION ALL by name over identically
typed inputs, so no shuffle is involved and repeats are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import parse_printed_number, parse_wallclock, wallclock_seconds
from spokes.schema import (
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    LEGACY_COLUMNS,
    LEGACY_SCHEMA,
    MODERN_COLUMNS,
    MODERN_SCHEMA,
)


def _id_text(column: str):
    """Station and trip ids as decimal text, whatever their stored type."""
    return F.col(column).cast("string")


def harmonize_legacy(legacy: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Legacy rows -> canonical trips.

    Renames columns, fills the fixed rideable type and NULL coordinates,
    keeps ``usertype`` unchanged as ``member_casual`` and reads the printed
    duration (commas removed) without ever recomputing it from the times.
    ``bikeid`` is dropped; columns named in ``keep`` follow unchanged.
    """
    return legacy.select(
        _id_text("trip_id").alias("ride_id"),
        F.lit("classic_bike").alias("rideable_type"),
        parse_wallclock("start_time").alias("started_at"),
        parse_wallclock("end_time").alias("ended_at"),
        F.col("from_station_name").alias("start_station_name"),
        _id_text("from_station_id").alias("start_station_id"),
        F.col("to_station_name").alias("end_station_name"),
        _id_text("to_station_id").alias("end_station_id"),
        F.lit(None).cast("double").alias("start_lat"),
        F.lit(None).cast("double").alias("start_lng"),
        F.lit(None).cast("double").alias("end_lat"),
        F.lit(None).cast("double").alias("end_lng"),
        F.col("usertype").alias("member_casual"),
        F.col("gender").cast("string").alias("gender"),
        F.col("birthyear").cast("int").alias("birthyear"),
        parse_printed_number(F.col("tripduration").cast("string")).alias("tripduration"),
        *keep,
    )


def harmonize_modern(modern: DataFrame, keep: Sequence[str] = (), source_zone: str | None = None) -> DataFrame:
    """Modern rows -> canonical trips, with duration from start and end.

    The duration is whole seconds on the wall clock between the parsed
    start and end (no time-zone shift), negative when the ride ends first,
    NULL when either time does not parse. With ``source_zone`` it is the
    elapsed time instead (see ``wallclock_seconds``). Columns in ``keep``
    follow.
    """
    started = parse_wallclock("started_at")
    ended = parse_wallclock("ended_at")
    return modern.select(
        F.col("ride_id").cast("string").alias("ride_id"),
        F.col("rideable_type"),
        started.alias("started_at"),
        ended.alias("ended_at"),
        F.col("start_station_name"),
        _id_text("start_station_id").alias("start_station_id"),
        F.col("end_station_name"),
        _id_text("end_station_id").alias("end_station_id"),
        F.col("start_lat").cast("double").alias("start_lat"),
        F.col("start_lng").cast("double").alias("start_lng"),
        F.col("end_lat").cast("double").alias("end_lat"),
        F.col("end_lng").cast("double").alias("end_lng"),
        F.col("member_casual"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("int").alias("birthyear"),
        wallclock_seconds(started, ended, source_zone).alias("tripduration"),
        *keep,
    )


def trip_duration(modern: DataFrame, source_zone: str | None = None) -> DataFrame:
    """ride_id and duration in seconds for each modern ride (wall clock by default)."""
    return harmonize_modern(modern, source_zone=source_zone).select("ride_id", "tripduration")


def detect_layout(columns) -> str:
    """'legacy' when all 12 legacy names are present, else 'modern' when all
    13 modern names are, else 'unknown'. Names match exactly."""
    names = set(columns)
    if all(c in names for c in LEGACY_COLUMNS):
        return "legacy"
    if all(c in names for c in MODERN_COLUMNS):
        return "modern"
    return "unknown"


def harmonize(raw: DataFrame) -> DataFrame:
    """Pick the mapping by the columns present; unknown tables pass unchanged."""
    layout = detect_layout(raw.columns)
    if layout == "legacy":
        return harmonize_legacy(raw)
    if layout == "modern":
        return harmonize_modern(raw)
    return raw


def missing_canonical_columns(df: DataFrame) -> list[str]:
    names = set(df.columns)
    return [c for c in CANONICAL_COLUMNS if c not in names]


def stack_trips(*tables: DataFrame) -> DataFrame:
    """UNION ALL of canonical trip tables by name, repeats kept.

    Raises ``ValueError`` naming the missing columns when an input is not
    canonical, instead of letting a positional union mix columns up.
    """
    if not tables:
        raise ValueError("stack_trips needs at least one table")
    aligned = []
    for i, t in enumerate(tables):
        missing = missing_canonical_columns(t)
        if missing:
            raise ValueError(f"input {i} lacks canonical columns: {', '.join(missing)}")
        aligned.append(t.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                  for f in CANONICAL_SCHEMA.fields]))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def canonical_trips(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    """Both layouts mapped and stacked into one canonical trip table."""
    return stack_trips(harmonize_legacy(legacy), harmonize_modern(modern))


def _typed(text_rows: DataFrame, schema, keep: Sequence[str]) -> DataFrame:
    return text_rows.select(*[
        (F.col(f.name) if f.dataType.typeName() == "string"
         else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ], *keep)


def typed_legacy(text_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast legacy columns read as text (CSV) to the legacy table's types.

    Unreadable numbers become NULL; text columns are kept as written.
    """
    return _typed(text_rows, LEGACY_SCHEMA, keep)


def typed_modern(text_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast modern columns read as text (CSV) to the modern table's types."""
    return _typed(text_rows, MODERN_SCHEMA, keep)
