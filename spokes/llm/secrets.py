"""Secrets in every version of every file, each distinct content scanned once.

A ledger keeps, by the hash of a content (a blob), which versions of the
rules it was scanned with and what they found. A run scans only contents
and rules that the ledger lacks, adds them to it, and joins the findings
back to all rows that hold the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.workspace import path_exists

# kind -> (pattern, group that is measured, fewest characters in it)
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    # Up to its end line; a key that breaks off, up to the next hyphen after the headers of an encrypted one.
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
                    r"|(?:\s*(?:Proc-Type|DEK-Info):[^\n]*)*[^-]*)", 0, 0),
    "code_host": (r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    # Its first part matches alone too, so that no place in it is tried again.
    "web_token": (r"eyJ[A-Za-z0-9_-]++(\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)?", 1, 1),
}
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


def rule_version(kind: str) -> str:
    """Changes whenever the rule does."""
    return f"{kind}-{hashlib.sha256(repr(RULES[kind]).encode()).hexdigest()[:12]}"


def find_spans(text: str, kinds: list[str]) -> list[dict]:
    """Matches of each rule, leftmost first and without overlap within a kind;
    positions are code points, the end exclusive."""
    return [{"kind": kind, "start": m.start(), "end": m.end()} for kind in kinds
            for m in re.finditer(RULES[kind][0], text, re.ASCII) if len(m.group(RULES[kind][1]) or "") >= RULES[kind][2]]


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """``versions`` with ``secret_spans``: all secrets of each row's ``text``, by
    start and then in the order of RULES.

    ``ledger`` is the folder of the ledger table; it is made if missing, and
    rows are only added. A null text counts as empty and has no secrets.
    Repeated rows each get the findings. A column ``secret_spans`` of
    ``versions`` is replaced. An empty table gives an empty result.
    """
    spark = versions.sparkSession
    current = {rule_version(kind): kind for kind in RULES}
    versions = versions.drop("secret_spans")
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    contents = versions.select(blob.alias("blob"), "text").groupBy("blob").agg(F.first("text", True).alias("text"))
    if path_exists(spark, ledger):
        known = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
                 .agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("done")))
        contents = contents.join(known, "blob", "left")
    else:
        contents = contents.withColumn("done", F.lit(None).cast("array<string>"))
    todo = F.array_except(F.array(*map(F.lit, current)), F.coalesce("done", F.array().cast("array<string>")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = batch.column("rules").to_pylist()
            spans = [find_spans(text.as_py() or "", [current[r] for r in todo])
                     for text, todo in zip(batch.column("text"), rules)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"),
                 pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
                ["blob", "rules", "spans"])

    (contents.select("blob", "text", todo.alias("rules")).where(F.size("rules") > 0)
     .mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger))
    # Findings of rules that have changed since stay in the ledger and out of the result.
    # A scan uses one version of each kind, so a finding is current if its row has the kind's version of today.
    version = F.create_map(*(F.lit(x) for rule, kind in current.items() for x in (kind, rule)))
    found = (spark.read.schema(LEDGER).parquet(ledger)
             .withColumn("spans", F.filter("spans", lambda s: F.array_contains("rules", version[s["kind"]])))
             .where(F.size("spans") > 0).groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    order = F.array(*map(F.lit, RULES))
    keyed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("at"),
                                                     s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_distinct(F.array_sort(keyed)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return (versions.select(F.struct("*").alias("version"), blob.alias("blob")).join(found, "blob", "left")
            .select("version.*", F.coalesce(spans, F.array()).cast(SPANS).alias("secret_spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``scanned`` with each secret in ``text`` replaced by ``mark``, without ``secret_spans``."""

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = []
            for text, spans in zip(batch.column(at), batch.column("secret_spans").to_pylist()):
                text, parts, end = text.as_py(), [], 0
                for span in spans or []:
                    if span["end"] > end:
                        if span["start"] >= end:
                            parts += [text[end:span["start"]], mark]
                        end = span["end"]
                texts.append("".join([*parts, text[end:]]) if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns(["secret_spans"])

    return scanned.mapInArrow(cover, scanned.drop("secret_spans").schema)
