"""Structured Streaming jobs: restartable, exactly-once versions of the
daily totals, hourly station counts, ride dedup, bike sessions, late-row
audit and archive ingest."""
