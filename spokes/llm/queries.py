"""The corpus operators applied to the corpus tables of a data folder."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.alignment import align_tokens
from spokes.llm.decontaminate import find_passages
from spokes.llm.language import fit_language_model, label_languages
from spokes.llm.near import near_duplicates
from spokes.llm.packing import pack
from spokes.llm.pseudonyms import pseudonymize
from spokes.llm.quality import breaks_rules, judge, rule_statistics
from spokes.llm.repeats import remove_repeats
from spokes.llm.scoring import score_texts
from spokes.llm.secrets import scan_versions, spans_text
from spokes.llm.suffixes import remove_repeated_strings
from spokes.llm.work import staged, table
from spokes.workspace import run_folder


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each id; a null id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(-1))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the four fifths of the
    labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(fold("doc_id", 5) != 0))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_share").alias("score"), "language_spans")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and the verdict on every document, calibrated on ``labels``."""
    stats = staged(rule_statistics(table(spark, data_dir, "documents")), "rule_statistics")
    return judge(stats, table(spark, data_dir, "labels")).withColumn("base_failed", breaks_rules())


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs, exactly or nearly, in a document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages")).withColumnRenamed("item", "item_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), size=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack(table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with a ledger that starts empty."""
    found = scan_versions(table(spark, data_dir, "documents").select("doc_id", "text"), run_folder(spark, "secret_ledger"))
    spans, base = F.col("secret_spans"), ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(spans_text(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        spans_text(spans).alias("spans"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced, by the key that the session's
    setting spark.spokes.pseudonymKey holds. Without one, a key is made for this
    run and forgotten, so nobody can undo the pseudonyms."""
    key = spark.conf.get("spark.spokes.pseudonymKey", None) or token_hex(32)
    return pseudonymize(table(spark, data_dir, "documents").select("doc_id", "text"), key)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model of six sevenths of them."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return align_tokens(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the bytes of long strings that an earlier one has."""
    return remove_repeated_strings(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
