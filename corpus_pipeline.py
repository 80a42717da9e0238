"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept:

1. language: documents without a single letter, or mostly in scripts that
   no labelled document's language uses, are dropped;
2. near duplicates: one document of each group of similar ones stays;
3. decontamination: documents that hold a benchmark item are dropped;
4. secrets: secrets in the text are replaced by a mark;
5. packing: every document gets its place in the training sequences.

``run`` writes each stage's result as Parquet to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.decontaminate import find_passages
from spokes.llm.language import in_known_languages
from spokes.llm.near import near_duplicates
from spokes.llm.packing import pack
from spokes.llm.secrets import redact, scan_versions
from spokes.llm.work import staged, table
from spokes.workspace import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents with a null text, without letters or mostly in unknown scripts."""
    return in_known_languages(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops all but the document with the smallest id of each near-duplicate group."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of ``benchmark``, also with some words changed."""
    return find_passages(docs, table(spark, data_dir, "benchmark")).where(F.size("passages") == 0).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the text; ``n_chars`` follows."""
    clean = redact(scan_versions(docs, run_folder(spark, "secret_ledger")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
