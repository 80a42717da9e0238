"""Column expressions shared by the operators; all JVM-side."""

from spokes.functions.columns import (
    age_band,
    great_circle_km,
    instant_wallclock,
    parse_printed_number,
    parse_wallclock,
    rider_class,
    wallclock_instant,
    wallclock_seconds,
)

__all__ = [
    "age_band",
    "great_circle_km",
    "instant_wallclock",
    "parse_printed_number",
    "parse_wallclock",
    "rider_class",
    "wallclock_instant",
    "wallclock_seconds",
]
