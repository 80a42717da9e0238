"""Archives of web pages, and an audit that finds damage between replicas.

Each archive's records are hashed, and sixteen hashes in the order of their
offsets into the hash of their range, up to one root. Replicas with equal
roots are equal. Elsewhere only the ranges that differ are followed down, to
the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.work import staged

FANOUT = 16
ARCHIVE_PAGES = 1000


def archive_records(pages: DataFrame) -> DataFrame:
    """(archive, offset, page_id, record) of ``pages`` (page_id, url, html) as WARC records.

    Pages are dealt to archives by a hash, about ARCHIVE_PAGES to each. Null
    pages have an empty block; repeated rows are records of their own.
    """
    archives = -(-pages.count() // ARCHIVE_PAGES) or 1
    block = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "utf-8"), block, F.encode(F.lit("\r\n\r\n"), "utf-8"))
    rows = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)).alias("archive"), "page_id", record.alias("record"))
    order = Window.partitionBy("archive").orderBy("page_id", "record")
    before = F.sum(F.octet_length("record").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select("archive", F.coalesce(before, F.lit(0)).alias("offset"), "page_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, place, offset, length, hash) of each record; ``place`` counts by offset."""
    rows = records.select("archive", "offset", F.octet_length("record").cast("bigint").alias("length"), F.sha2("record", 256).alias("hash"))
    order = Window.partitionBy("archive").orderBy("offset", "hash")
    return rows.withColumn("place", F.row_number().over(order).cast("bigint") - 1)


def _ranges(nodes: DataFrame) -> DataFrame:
    """The next level: one hash over each sixteen hashes in order."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "hash")))
    return (nodes.groupBy("archive", F.floor(F.col("place") / FANOUT).alias("parent"))
            .agg(F.sha2(F.array_join(F.transform(ordered, lambda x: x["hash"]), ""), 256).alias("hash"))
            .withColumnRenamed("parent", "place"))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas (archive, offset, record) differ: one row for each damaged record.

    Returns archive, place, offset and length in the first replica (in the
    second if the first lacks the record), both hashes, and ``state``:
    'changed', 'missing' (in the second) or 'extra'. Equal replicas and empty
    tables give no rows; a null record has a null hash and equals another one.
    """
    levels = [tuple(staged(record_hashes(x), "fixity_hashes") for x in (first, second))]
    widest = max((x.agg(F.max("place")).first()[0] or 0) for x in levels[0])
    while widest > 0:
        levels.append(tuple(staged(_ranges(x), "fixity_ranges") for x in levels[-1]))
        widest //= FANOUT
    differ = None
    for one, two in reversed(levels[1:]):
        if differ is not None:
            one, two = (x.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(differ, ["archive", "parent"], "left_semi").drop("parent")
                        for x in (one, two))
        both = one.join(two.withColumnRenamed("hash", "other"), ["archive", "place"], "full")
        differ = staged(both.where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", F.col("place").alias("parent")), "fixity_damage")
    one, two = levels[0]
    if differ is not None:
        one, two = (x.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(differ, ["archive", "parent"], "left_semi").drop("parent")
                    for x in (one, two))
    here: Column = F.col("offset").isNotNull()
    both = one.join(two.withColumnsRenamed({"hash": "other_hash", "offset": "_offset", "length": "_length"}), ["archive", "place"], "full")
    state = F.when(~here, "extra").when(F.col("_offset").isNull(), "missing").otherwise("changed")
    return (both.where(~F.col("hash").eqNullSafe(F.col("other_hash")) | ~here | F.col("_offset").isNull())
            .select("archive", "place", F.coalesce("offset", "_offset").alias("offset"), F.coalesce("length", "_length").alias("length"),
                    "hash", "other_hash", state.alias("state")))
