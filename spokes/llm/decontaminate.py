"""Passages of benchmark items in documents, also when some words were changed.

The edit distance between word sequences is costly to search by. A random
walk over a sequence, which at each step writes the current word and then
stays or moves on by a coin that depends on the step and the word (the CGK
embedding), turns few edits into few differing places. So the words at a few
random places agree often enough to find close windows by equal keys, over
several repetitions. An exact edit distance then settles each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.llm.words import full_windows, hashed_words, mixed, text_bytes, window_hashes

SIMILARITY = 0.8
MIN_ITEM_WORDS = 5
# Places compared in each repetition, and repetitions: with a fifth of the
# words edited, a repetition finds over a tenth of the windows.
PLACES, REPETITIONS = 3, 24
# Items that one pass over the documents looks for; bounds what is broadcast.
ITEMS_PER_PASS = 20_000
WINDOWS_AT_ONCE = 20_000
PAIR_BITS = 22


def allowed_edits(words: int) -> int:
    return int(words * (1 - SIMILARITY) + 1e-9)


def walk(windows: np.ndarray, steps: int, repetition: int) -> np.ndarray:
    """The CGK embedding of each row: (rows, steps) words; 0 beyond the row's end."""
    n = windows.shape[1]
    padded = np.concatenate([windows, np.zeros((len(windows), 1), windows.dtype)], 1)
    rows, at = np.arange(len(windows)), np.zeros(len(windows), np.int64)
    out = np.empty((len(windows), steps), windows.dtype)
    factors = mixed(np.arange(1, steps + 1, dtype=np.uint64) + np.uint64(repetition << 32)) | np.uint64(1)
    for step in range(steps):
        word = padded[rows, at]
        out[:, step] = word
        coin = (word.astype(np.uint64) + np.uint64(1)) * factors[step] >> np.uint64(63)
        at = np.minimum(at + coin.astype(np.int64), n)
    return out


def place_keys(windows: np.ndarray) -> np.ndarray:
    """(rows, REPETITIONS): a hash of the words at each repetition's places."""
    n = windows.shape[1]
    keys = np.empty((len(windows), REPETITIONS), np.uint64)
    for r in range(REPETITIONS):
        places = np.sort(np.random.default_rng([n, r]).choice(2 * n, PLACES, replace=False))
        key = np.full(len(windows), r + 1, np.uint64)
        for word in walk(windows, int(places[-1]) + 1, r)[:, places].T:
            key = mixed(key ^ mixed(word.astype(np.uint64) + np.uint64(1)))
        keys[:, r] = key
    return keys


def edits(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows the fewest word edits between the item and any part
    of the region, and where the first part with so few begins."""
    items, regions = items[:, ::-1], regions[:, ::-1]  # so that a column stands for where a part begins
    steps = np.arange(regions.shape[1] + 1)
    best = np.zeros((len(items), len(steps)), np.int64)
    for k in range(items.shape[1]):
        new = np.empty_like(best)
        new[:, 0] = k + 1
        new[:, 1:] = np.minimum(best[:, 1:] + 1, best[:, :-1] + (items[:, k:k + 1] != regions))
        best = np.minimum.accumulate(new - steps, 1) + steps
    return best.min(1), best[:, ::-1].argmin(1)


class ItemIndex:
    """Benchmark items by their number of words, with the keys of their places."""

    def __init__(self, ids: list, texts: list[str]):
        column = pa.array(texts, pa.large_string())
        hashes, _, bounds = hashed_words(*text_bytes(column), True)
        self.ids = ids
        self.vocabulary = np.unique(hashes)
        words = np.searchsorted(self.vocabulary, hashes) + 1
        lengths = np.diff(bounds)
        self.lengths = [int(n) for n in np.unique(lengths) if n >= MIN_ITEM_WORDS]
        inner = full_windows(bounds, 2)
        two, size = window_hashes(hashes, 2)[inner], np.repeat(lengths, lengths)[:len(inner)][inner]
        self.pairs = np.unique(two)
        self.in_items_of = np.zeros((len(self.pairs) + 1, int(lengths.max(initial=0)) + 1), bool)
        self.in_items_of[np.searchsorted(self.pairs, two), size] = True
        self.seen = np.zeros(1 << PAIR_BITS, bool)
        self.seen[self.pairs >> np.uint64(64 - PAIR_BITS)] = True
        # An edit breaks two pairs of neighbouring words at most. So of the blocks that cover
        # a passage, one at least has this many of the item's pairs.
        self.block = min(self.lengths, default=MIN_ITEM_WORDS) - 1
        self.least = min((-(-(n - 1 - 2 * allowed_edits(n)) // -(-(n + allowed_edits(n) - 1) // self.block))
                          for n in self.lengths), default=1)
        self.by_length = {}
        for n in self.lengths:
            members = np.flatnonzero(lengths == n)
            rows = words[bounds[members][:, None] + np.arange(n)]
            keys = place_keys(rows).ravel()
            order = np.argsort(keys, kind="stable")
            self.by_length[n] = members, rows, keys[order], order // REPETITIONS

    def _numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the items' vocabulary; 0 for all other words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yields arrays (row, first word, item, edits) of all matching windows."""
        hashes, _, bounds = hashed_words(data, offsets, True)
        if not self.lengths or len(hashes) < 2:
            return
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pairs = window_hashes(hashes, 2)
        some = np.concatenate([[0], np.cumsum(self.seen[pairs >> np.uint64(64 - PAIR_BITS)])])
        blocks = np.flatnonzero(some[np.minimum(np.arange(len(pairs)) + self.block, len(pairs))] - some[:-1] >= self.least)
        # Keep the words around such blocks, as stretches that do not cross rows.
        around, edge = 2 * self.lengths[-1], np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edge, np.maximum(blocks - around, 0), 1)
        np.add.at(edge, np.minimum(blocks + around, len(hashes)), -1)
        kept = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
        if not len(kept):
            return
        cuts = np.flatnonzero((np.diff(kept) > 1) | (np.diff(row[kept]) > 0)) + 1
        ends = np.repeat(np.append(cuts, len(kept)), np.diff(np.concatenate([[0], cuts, [len(kept)]])))
        begins = np.repeat(np.insert(cuts, 0, 0), np.diff(np.concatenate([[0], cuts, [len(kept)]])))
        numbers = self._numbered(hashes[kept])
        two = window_hashes(hashes[kept], 2)
        at = np.searchsorted(self.pairs, two)
        at[self.pairs[np.minimum(at, len(self.pairs) - 1)] != two] = len(self.pairs)
        here = np.arange(len(kept))
        for n, (members, rows, keys, owners) in self.by_length.items():
            most = allowed_edits(n)
            own = self.in_items_of[at, n]
            sums = np.concatenate([[0], np.cumsum(own)])
            close = sums[np.minimum(here + n + most, ends) - 1] - sums >= n - 1 - 2 * most
            close[:-1] &= own
            close = np.flatnonzero(close)
            # Edits may have broken the passage's first pairs, two each: it begins up to so many words earlier.
            edge = np.zeros(len(kept) + 1, np.int64)
            np.add.at(edge, np.maximum(close - 2 * most, begins[close]), 1)
            np.add.at(edge, close + 1, -1)
            close = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            for starts in np.array_split(close, len(close) // WINDOWS_AT_ONCE + 1):
                if not len(starts):
                    continue
                reach = starts[:, None] + np.arange(-most, n + most)
                region = np.where((reach >= begins[starts][:, None]) & (reach < ends[starts][:, None]),
                                  numbers[np.clip(reach, 0, len(kept) - 1)], 0)
                found = place_keys(region[:, most:most + n]).ravel()
                lo, hi = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                hit = np.flatnonzero(hi > lo)
                times = (hi - lo)[hit]
                place = np.repeat(lo[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
                candidates = np.unique(np.repeat(hit // REPETITIONS, times) * len(members) + owners[place])
                for part in np.array_split(candidates, len(candidates) // WINDOWS_AT_ONCE + 1):
                    window, item = part // len(members), part % len(members)
                    distance, begin = edits(rows[item], region[window])
                    good = distance <= most
                    at_start = starts[window[good]]
                    first = kept[np.maximum(at_start - most + begin[good], begins[at_start])]
                    yield row[first], first - bounds[row[first]], members[item[good]], distance[good]


def find_passages(docs: DataFrame, items: DataFrame, item_id: str = "item_id") -> DataFrame:
    """``docs`` with ``passages``: the items found in each row's ``text``.

    Each entry has the item's id (as text), the first word of its closest
    occurrence (the earliest of equally close ones) and that one's edits. An
    item is found if at most a fifth of its words are inserted, removed or
    replaced; A-Z count as a-z. Items without text or with fewer than five
    words are not searched. A null or empty text has no passages. A column
    ``passages`` of ``docs`` is replaced.
    """
    docs = docs.drop("passages")
    kind = T.ArrayType(T.StructType([T.StructField("item", T.StringType()), T.StructField("first_word", T.IntegerType()),
                                     T.StructField("edits", T.IntegerType())]))
    wanted = items.where(F.col("text").isNotNull()).select(F.col(item_id).cast("string").alias("id"), "text")
    passes = -(-wanted.count() // ITEMS_PER_PASS)
    out = docs.withColumn("passages", F.array().cast(kind))
    for k in range(passes):
        block = wanted if passes == 1 else wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        rows = block.distinct().orderBy("id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r.id for r in rows], [r.text for r in rows]))
        out = out.mapInArrow(_searcher(index), out.schema)
    return out


def _searcher(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, dict] = {}
            for matches in index.value.search(*text_bytes(batch.column("text"))):
                for row, first, item, distance in zip(*(x.tolist() for x in matches)):
                    best = found.setdefault(row, {})
                    best[item] = min(best.get(item, (distance, first)), (distance, first))
            at = batch.schema.get_field_index("passages")
            if found:
                lists = batch.column(at).to_pylist()
                for row, best in found.items():
                    lists[row] = lists[row] + [{"item": index.value.ids[i], "first_word": first, "edits": distance}
                                               for i, (distance, first) in sorted(best.items())]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(lists, batch.schema.field(at).type))
            yield batch

    return search
