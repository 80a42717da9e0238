"""Fits the attention model to all texts of a table, in Spark tasks.

In each round, every task starts from the same weights and takes steps over
the windows of its share of the texts. The mean of the tasks' weights starts
the next round. Over all rounds each text takes part, whatever their number.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.attention import BATCH_WINDOWS, BUCKETS, SCORED, AttentionModel, Learner, Means, class_model, first_weights, neighbours
from spokes.llm.spelling import FIRST, Spelling, spelling
from spokes.llm.words import row_groups, text_bytes
from spokes.llm.work import staged

ROUNDS = 5
# Fewest windows in a task over all rounds; with fewer steps between means, tasks learn less than one alone.
TASK_WINDOWS = 200_000
# Few texts are gone over again until the model has taken so many steps.
LEAST_STEPS = 500
GROUP_BYTES = 2 << 20


def encode_texts(texts: DataFrame, how: Spelling) -> DataFrame:
    """(id, turn, windows, codes, places, others) of each row (id, text, learn).

    ``turn`` counts the rows of a partition to learn from and is -1 for the
    others; ``places`` are those of the words and the end in the list of
    frequent words, ``others`` the words that are not in it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(how)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for whole in batches:
            for lo, hi in row_groups(text_bytes(whole.column("text"))[1], GROUP_BYTES):
                batch = whole.slice(lo, hi - lo)
                codes, lengths, places, words, others = shared.value.encode(batch.column("text").cast(pa.binary()))
                learn = batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False)
                turns = np.where(learn, turn + np.cumsum(learn) - 1, -1)
                turn += np.count_nonzero(learn)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(turns), pa.array(-(-lengths // SCORED)), packed(codes, lengths), packed(places, words),
                     pa.array(others, pa.list_(pa.binary()))], ["id", "turn", "windows", "codes", "places", "others"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "learn").mapInArrow(
        encode, f"id {kind}, turn bigint, windows bigint, codes binary, places binary, others array<binary>")


def packed(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of 4-byte numbers as one binary value each."""
    offsets = np.append(0, np.cumsum(lengths) * 4).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(numbers.astype("<u4"))])


def id_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, length of each text) of a few texts at a time."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("codes"))
        for lo, hi in row_groups(offsets, GROUP_BYTES):
            yield (data[offsets[lo]:offsets[hi]].view("<u4") & ~FIRST).astype(np.int64), np.diff(offsets[lo:hi + 1]) // 4


def count_neighbours(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each id has a neighbour of each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * 2 * BUCKETS, np.int32)
        for ids, lengths in id_groups(batches):
            np.add.at(total, neighbours(ids, lengths), np.int32(1))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["place", "n"])

    sums = (encoded.select("codes").mapInArrow(count, "place int, n int").groupBy("place")
            .agg(F.sum("n").cast("float").alias("n")).toArrow())
    near = np.zeros(size * 2 * BUCKETS, np.float32)
    near[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return near.reshape(size, 2 * BUCKETS)


def joined(a: Means | None, b: Means | None) -> Means | None:
    return a.joined(b) if a and b else a or b


def fit_attention(texts: DataFrame, folder: str) -> AttentionModel:
    """The model of all rows' ``text``, spelled by subwords only."""
    how = spelling(folder)
    rows = texts.select(F.lit(0).alias("id"), "text", F.lit(True).alias("learn"))
    return fit_encoded(staged(encode_texts(rows, how), "word_codes", "zstd"), how.begins)


def fit_encoded(encoded: DataFrame, begins_word: np.ndarray) -> AttentionModel:
    """The model of the encoded texts with a turn; without any, one that knows nothing."""
    context, size = encoded.sparkSession.sparkContext, len(begins_word)
    encoded = encoded.where("turn >= 0")
    model = class_model(first_weights(size), count_neighbours(encoded, size), begins_word)
    windows = encoded.agg(F.sum("windows")).first()[0] or 0
    if not windows:
        return model
    tasks = max(1, windows // TASK_WINDOWS)
    rounds = ROUNDS if tasks > 1 else 1
    passes = -(-LEAST_STEPS * BATCH_WINDOWS // windows)
    for k in range(rounds):
        shared = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], k: int = k, shared=shared) -> Iterator[pa.RecordBatch]:
            learner = Learner(shared.value)
            share = max(1, windows * passes / tasks / rounds)
            for ids, lengths in id_groups(batches):
                learner.learn(ids, lengths, passes, lambda seen: (k + min(1, seen / share)) / rounds)
            if learner.seen:
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learner.learned())], pa.binary())], ["means"])

        part = encoded.where(F.col("turn") % rounds == k).select("codes").coalesce(tasks).mapInArrow(learn, "means binary")
        means = part.rdd.map(lambda row: pickle.loads(row.means)).treeAggregate(None, joined, joined)
        if means:
            model = model.with_learned(means)
        shared.unpersist()
    return model
