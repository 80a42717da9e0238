"""Probability of whole texts under a language model trained on the corpus.

The attention model takes frequent words whole and spells others out of
subwords. A word that the training texts hold also gets its share of their words, so the model joins
what the whole corpus says about words with what the context says about
spelling. Both learn from all training texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.attention import score
from spokes.llm.fitting import encode_texts, fit_encoded
from spokes.llm.spelling import FIRST, OTHER, spelling
from spokes.llm.words import lower_words, row_groups, text_bytes
from spokes.llm.work import staged

# Words that every task knows the count of; others are joined.
FREQUENT_WORDS = 100_000
# How much of a word's probability comes from the word counts.
WORD_SHARE = 0.5
COUNTED_BYTES = 16 << 20
GROUP_BYTES = 2 << 20


def count_words(texts: DataFrame) -> DataFrame:
    """(word binary, n) over all rows' ``text``, with A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            for lo, hi in row_groups(text_bytes(text)[1], COUNTED_BYTES):
                counts = lower_words(text[lo:hi])[0].value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def either(chance: np.ndarray, spelt: np.ndarray) -> np.ndarray:
    """log10 of ``chance`` plus a probability given by its log10, however small."""
    return np.where(chance > 0, np.log10(np.maximum(chance, 1e-300) + 10.0 ** spelt), spelt)


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(4-byte numbers of all rows, how many each row has)."""
    data, offsets = text_bytes(column)
    return data[offsets[0]:offsets[-1]].view("<u4"), np.diff(offsets) // 4


def score_texts(docs: DataFrame, learn: Column, tokenizer_dir: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of each row's whole ``text``.

    Tokens are the words and one end. ``learn`` chooses the rows to learn
    from. ``base_score`` is the log10 probability by single words, each
    counted once more than it occurs; ``score`` is that of the model. A null
    or empty text is just an end. Repeated rows are scored each.
    """
    spark, folder = docs.sparkSession, tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = docs.select(F.col(id_column).alias("id"), "text", learn.alias("learn"))
    counts = staged(count_words(docs.where("learn")), "word_counts")
    ends = docs.where("learn").count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, base = words + ends, np.log10(words + ends + distinct + (ends > 0) + 1)
    share = WORD_SHARE if total else 0.0
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    times = top["n"].to_numpy()
    how = spelling(folder, top["word"].to_pylist(), times)
    encoded = staged(encode_texts(docs, how), "word_codes", "zstd")
    shared = spark.sparkContext.broadcast((fit_encoded(encoded, how.begins), np.concatenate([[0, ends], times]).astype(np.float64)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, times = shared.value
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for lo, hi in row_groups(text_bytes(whole.column("codes"))[1], GROUP_BYTES):
                batch = whole.slice(lo, hi - lo)
                (codes, lengths), (places, words) = (unpacked(batch.column(x)) for x in ("codes", "places"))
                chance, begin = score(model, (codes & ~FIRST).astype(np.int64), lengths)
                first, text = np.flatnonzero(codes & FIRST), np.cumsum(words) - words
                # A word is its ids, given that a word begins, and that another begins after them.
                begin = begin[first]
                spelt = np.add.reduceat(chance, first) - begin + np.append(begin[1:], 0)
                spelt[text[1:] - 1] -= begin[text[1:]]
                spelt = (spelt + np.log(1 - share)) / np.log(10)
                n, other = times[places], places == OTHER
                own = np.where(other, 0, either(share * n / max(total, 1), spelt))
                others = batch.column("others")
                rare = pa.StructArray.from_arrays([others.flatten(), pa.array(spelt[other].astype(np.float32))], ["word", "spelt"])
                ends_at = np.append(0, np.cumsum(np.add.reduceat(other, text, dtype=np.int64))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.arange(row, row + len(words))), pa.array(words),
                     pa.array(np.add.reduceat(n > 0, text, dtype=np.int64)), pa.array(np.add.reduceat(np.log10(n + 1), text)),
                     pa.array(np.add.reduceat(own, text)), pa.ListArray.from_arrays(ends_at, rare)],
                    ["id", "row", "n_tokens", "n_known", "known", "score", "rare"])
                row += len(words)

    kind = docs.schema["id"].dataType.simpleString()
    rated = staged(encoded.select("id", "codes", "places", "others").mapInArrow(
        rate, f"id {kind}, row bigint, n_tokens bigint, n_known bigint, known double, score double, rare array<struct<word:binary,spelt:float>>"),
        "text_scores", "zstd")
    times = F.coalesce("n", F.lit(0))
    rare = (rated.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("more"), F.sum(F.log10(times + 1)).alias("more_known"),
                 F.sum(F.when(times > 0, F.log10(share / max(total, 1) * times + F.pow(F.lit(10.0), "spelt")))
                       .otherwise(F.col("spelt"))).alias("more_score")))
    return rated.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0.0)) - F.col("n_tokens") * float(base)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
