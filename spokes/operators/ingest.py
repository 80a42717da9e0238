"""Canonical trips from the text rows of archive members."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokes.operators.harmonize import harmonize_legacy, harmonize_modern, typed_legacy, typed_modern
from spokes.sources.archives import archive_rows

PROVENANCE = ("archive", "member")


def canonical_from_scan(scan: DataFrame) -> DataFrame:
    """Canonical trips plus ``archive`` and ``member`` from an archive scan.

    Text fields are cast to each layout's stored types, then mapped by the
    same harmonization as the tables, so a trip read from a zip drop equals
    the same trip read from a table.
    """
    legacy = harmonize_legacy(typed_legacy(archive_rows(scan, "legacy"), PROVENANCE), PROVENANCE)
    modern = harmonize_modern(typed_modern(archive_rows(scan, "modern"), PROVENANCE), PROVENANCE)
    return legacy.unionByName(modern)
