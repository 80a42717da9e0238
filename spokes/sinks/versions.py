"""Tables that are published together and replaced as a whole.

Every run writes a folder of its own, ``<root>/<version>``, and marks it complete
at the end. Readers take the newest complete version. So a run that fails leaves
the earlier tables as they are, and a table that someone still reads is never
overwritten. Old versions stay until the owner of the folder deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from spokes.workspace import file_system

COMPLETE = "_COMPLETE"


def new_version(root: str) -> str:
    """A folder for one run, newer than all that exist."""
    return f"{root.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, version: str) -> None:
    """Makes a version visible to readers."""
    fs, path = file_system(spark, f"{version}/{COMPLETE}")
    fs.create(path, True).close()


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version's folder, or None."""
    fs, path = file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    done = [n for n in names if fs.exists(file_system(spark, f"{root}/{n}/{COMPLETE}")[1])]
    return f"{root.rstrip('/')}/{max(done)}" if done else None
