"""Packing of documents into full training sequences.

How many documents have each length is all that the packing depends on. A
configuration linear program over this histogram asks for the fewest
sequences, each filled by a pattern of lengths. Multiplicative weights price
the lengths: those that the patterns so far cover too little get dearer.
Dynamic programming over a sequence's places (a knapsack) finds the dearest
pattern with each length. The fractional pattern counts are rounded down,
and best fit packs what remains. Documents then take their places by rank
within their length, so no list of documents is ever in one place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.subwords import Subwords
from spokes.llm.work import staged

SEQUENCE_TOKENS = 2048
ROUNDS, STEP = 60, 0.5


def dearest_patterns(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(value, choice): the best total price of lengths that fill at most c places,
    and one length to take there (0: leave the last place empty)."""
    size = len(prices) - 1
    value, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for c in range(1, size + 1):
        totals = prices[1:c + 1] + value[c - 1::-1][:c]
        best = int(totals.argmax())
        value[c], choice[c] = (totals[best], best + 1) if totals[best] > value[c - 1] else (value[c - 1], 0)
    return value, choice


def fractional_patterns(need: np.ndarray) -> dict[tuple[int, ...], float]:
    """Patterns of lengths and how often to use each, so that all of ``need``
    (documents by length) is nearly covered by few sequences."""
    size, lengths = len(need) - 1, np.flatnonzero(need)
    prices = np.zeros(size + 1)
    prices[lengths] = lengths / size
    covered, used = np.zeros(size + 1), {}
    for turn in range(1, ROUNDS + 1):
        _, choice = dearest_patterns(prices)
        short = lengths[covered[lengths] < need[lengths] * turn / ROUNDS]
        for length in short[::-1]:
            missing = need[length] * turn / ROUNDS - covered[length]
            if missing <= 0:
                continue
            pattern, left = [int(length)], size - int(length)
            while left > 0:
                if choice[left]:
                    pattern.append(int(choice[left]))
                    left -= int(choice[left])
                else:
                    left -= 1
            items, times = np.unique(pattern, return_counts=True)
            amount = missing / times[items == length][0]
            covered[items] += amount * times
            key = tuple(sorted(pattern, reverse=True))
            used[key] = used.get(key, 0.0) + amount
        over = covered[lengths] / (need[lengths] * turn / ROUNDS)
        prices[lengths] = lengths / size * np.exp(-STEP * np.clip(over - 1, 0, 4))
    return used


def plan(need: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, sequences filled by it) that hold exactly ``need`` documents of each length."""
    size, left, out = len(need) - 1, need.astype(np.int64).copy(), []
    for pattern, times in sorted(fractional_patterns(need).items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
        lengths, each = np.unique(pattern, return_counts=True)
        n = min(int(times), int((left[lengths] // each).min()))
        if n > 0:
            out.append((pattern, n))
            left[lengths] -= n * each
    # Best fit over groups of equal sequences, by free places.
    groups: dict[int, list[list]] = {size: [[(), 1 << 62]]}
    for length in range(size, 0, -1):
        free = length
        while left[length]:
            while not groups.get(free):
                free += 1
            pattern, n = groups[free].pop()
            fit = min(n, int(left[length]))
            if n > fit:
                groups[free].append([pattern, n - fit])
            groups.setdefault(free - length, []).append([(*pattern, length), fit])
            left[length] -= fit
    return out + [(pattern, n) for rows in groups.values() for pattern, n in rows if pattern]


def token_pieces(docs: DataFrame, tokenizer_dir: str, id_column: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32, part, place) of each document's pieces.

    A document is its text's token ids and a closing 0. One that is longer
    than a sequence is cut; its first piece takes the odd length. ``place``
    counts the pieces of one length within a task (``part``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        subwords, part, seen = Subwords(tokenizer_dir), TaskContext.get().partitionId(), {}
        for batch in batches:
            at, rows = [], []
            for row, text in enumerate(batch.column("text")):
                ids = subwords.encode(text.as_py() or "") + b"\0\0\0\0"
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % SEQUENCE_TOKENS + 1
                    place = seen[length] = seen.get(length, 0) + 1
                    rows.append((piece, start, length, crc32(ids[4 * start:4 * (start + length)]), part, place))
                    at.append(row)
                    start, piece = start + length, piece + 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).take(pa.array(at, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["id", "piece", "start", "length", "ids_crc32", "part", "place"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part bigint, place bigint")


def pack(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) of each piece of each row's ``text``.

    A null or empty text is one closing token. Repeated rows are packed each.
    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    pieces = staged(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], id_column), "packing_pieces")
    counts = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "packing_counts")
    need = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        need[row["length"]] = row["n"]
    # For each length, places in order: (first rank, first sequence, offset, how many).
    slots: dict[int, list] = {}
    taken, sequence = np.zeros(SEQUENCE_TOKENS + 1, np.int64), 0
    for pattern, n in plan(need):
        offset = 0
        for length in pattern:
            slots.setdefault(length, []).append((int(taken[length]), sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    slots = docs.sparkSession.sparkContext.broadcast({k: np.array(v, np.int64) for k, v in slots.items()})
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(counts.withColumn("before", F.coalesce(before, F.lit(0))).drop("n"), ["length", "part"])

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("before").to_numpy() + batch.column("place").to_numpy() - 1
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for kind in np.unique(length):
                rows, table = np.flatnonzero(length == kind), slots.value[int(kind)]
                at = np.searchsorted(table[:, 0], rank[rows], "right") - 1
                sequence[rows] = table[at, 1] + rank[rows] - table[at, 0]
                offset[rows] = table[at, 2]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("id", "piece", "start", "length", "ids_crc32")),
                                              pa.array(sequence), pa.array(offset)],
                                             ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = docs.schema[id_column].dataType.simpleString()
    return ranked.mapInArrow(seat, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                   "sequence_id bigint, offset bigint").withColumnRenamed("id", id_column)
