"""The parsing rules against a plain-Python version on generated text,
including near misses (wrong widths, separators, impossible dates)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokes.functions import parse_printed_number, parse_wallclock

STRICT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def python_wallclock(text):
    if text is None or not STRICT.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def two(n):
    return f"{n:02d}"


near_times = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{two(mo)}-{two(d)}{sep}{two(h)}:{two(mi)}:{two(s)}",
              st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", " ", "T", "  "])),
    st.builds(lambda y, mo, d: f"{y}-{mo}-{d} 08:00:00", st.integers(1, 99999), st.integers(1, 12),
              st.integers(1, 28)),
    st.builds(lambda base, tail: base + tail, st.just("2019-10-01 08:00:00"),
              st.sampled_from(["", ".5", " ", "Z", "+01:00"])),
    st.text(alphabet="0123456789-: T/", max_size=22),
    st.none(),
)


@settings(max_examples=120, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(near_times, min_size=1, max_size=40))
def test_wallclock_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_wallclock("t").alias("p")).collect()]
    assert got == [python_wallclock(t) for t in texts]


def python_printed(text):
    if text is None:
        return None
    try:
        return float(text.replace(",", ""))
    except ValueError:
        return None


printed = st.one_of(
    st.builds(lambda n, frac: f"{n:,}.{frac}", st.integers(-10**7, 10**7), st.integers(0, 9)),
    st.builds(lambda n: f"{n}.0", st.integers(-10**6, 10**6)),
    st.sampled_from(["n/a", "", "N/A", "1,2,3.0", ",", "-0.0", "0.0", "12", "1e3"]),
    st.none(),
)


@settings(max_examples=80, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(printed, min_size=1, max_size=40))
def test_printed_number_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_printed_number("t").alias("p")).collect()]
    assert got == [python_printed(t) for t in texts]
