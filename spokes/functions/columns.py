"""Column expressions built from ``pyspark.sql.functions`` only.

Every function returns a ``Column`` so that it stays inside whole-stage
codegen; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip time text as written by the sources: 'yyyy-MM-dd HH:mm:ss', nothing else.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A printed decimal number once its thousands separators are gone.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(text: Column | str) -> Column:
    """Parse trip time text into a timestamp without zone.

    Only text exactly in the form ``yyyy-MM-dd HH:mm:ss`` parses; any other
    text (junk, empty, fractions, impossible dates such as month 13) is
    NULL. The value is wall-clock time, so no session time zone applies.
    """
    text = _col(text)
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def wallclock_seconds(start: Column | str, end: Column | str, source_zone: str | None = None) -> Column:
    """Whole seconds from ``start`` to ``end``, as a double.

    By default the wall-clock difference: 01:50 to 03:10 is 4800 s on any
    night. With ``source_zone`` (the zone the times were recorded in), both
    are first converted to UTC, giving the elapsed time across a clock
    change (1200 s for that ride on a spring-forward night in Chicago).
    Negative when ``end`` precedes ``start``; NULL if either is NULL.
    """
    s, e = _col(start), _col(end)
    if source_zone is not None:
        s = F.convert_timezone(F.lit(source_zone), F.lit("UTC"), s)
        e = F.convert_timezone(F.lit(source_zone), F.lit("UTC"), e)
    return F.timestamp_diff("SECOND", s, e).cast("double")


def parse_printed_number(text: Column | str) -> Column:
    """Read a number printed with thousands separators ('3,112.0').

    Commas are removed and the rest is read as a double. All that is not a
    plain decimal number is NULL: 'n/a', but also 'NaN', 'Infinity' or '12d'.
    """
    digits = F.regexp_replace(_col(text), ",", "")
    return F.when(digits.rlike(NUMBER_PATTERN), digits.try_cast("double"))


def rider_class(member_casual: Column | str) -> Column:
    """Unify the two rider vocabularies into 'member' / 'casual'.

    'Subscriber' (legacy) and 'member' (modern) are members; 'Customer' and
    'casual' are casual riders. Anything else, including case variants, is
    NULL.
    """
    m = _col(member_casual)
    return (
        F.when(m.isin("Subscriber", "member"), F.lit("member"))
        .when(m.isin("Customer", "casual"), F.lit("casual"))
    )


def age_band(age: Column | str) -> Column:
    """Ten-year band label 'L-H' with L = age rounded down to a multiple of 10."""
    low = F.floor(_col(age) / 10).cast("int") * 10
    return F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))


def great_circle_km(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance in kilometres on a sphere of the mean Earth radius; NULL if any coordinate is."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Unlike the other functions here, least and greatest skip NULLs.
    h = F.when(h.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), h)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def wallclock_instant(wallclock: Column | str) -> Column:
    """A timestamp-without-zone as the instant whose UTC reading is that
    wall-clock time.

    Event-time operators (watermarks, time windows) need instants; mapping
    through UTC keeps whole-hour windows on whole wall-clock hours and keeps
    gaps in wall-clock seconds, whatever the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, _col(wallclock)))


def instant_wallclock(instant: Column | str) -> Column:
    """Inverse of ``wallclock_instant``: back to a timestamp without zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(_col(instant)), epoch)
