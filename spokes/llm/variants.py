"""Grouping of spelling variants: words one edit apart, each tied to its common form.

Every word's possible edits are probed against Bloom filters of the vocabulary,
one for each word length. Only edits that a filter lets through are shuffled, to
a join with the vocabulary itself, which removes the filters' false hits.

The filters lie behind one another in one row of 64-byte blocks, so a probe
reads one cache line. Tasks get at most ``PASS_BLOCKS`` blocks at a time; a larger
vocabulary takes more passes over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.words import mixed, row_groups, text_bytes
from spokes.llm.work import staged

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
COUNTED_BYTES = 8 << 20
BLOCK_WORDS = 16  # 32 bits a word
CHUNK_BLOCKS = 1 << 12
PASS_BLOCKS = 1 << 19  # 32 MB
PROBED_PLACES = 1 << 14

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_WEIGHTS = mixed(np.arange(1, 257, dtype=np.uint64))
_CODES = np.array([ord(c) for c in LETTERS])


class Words:
    """Letters of a list of words, and the hash of each word and of its edits."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        powers = np.full(max(1, self.lengths.max(initial=1)), _BASE, np.uint64)
        powers[0] = 1
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.power = np.multiply.accumulate(powers)[np.arange(len(self.letters)) - self.starts[self.owner]]
        self.sums = np.append(np.uint64(0), np.cumsum(_WEIGHTS[self.letters] * self.power, dtype=np.uint64))
        self.hashes = self.sums[self.ends] - self.sums[self.starts]

    def without(self, at: np.ndarray) -> np.ndarray:
        """Hash of the word around each letter ``at``, without that letter."""
        word = self.owner[at]
        return self.sums[at] - self.sums[self.starts[word]] + (self.sums[self.ends[word]] - self.sums[at + 1]) * _INVERSE

    def replaced(self, at: np.ndarray) -> np.ndarray:
        """Hash of the word around each letter ``at`` with each of ``LETTERS`` in its place."""
        change = _WEIGHTS[_CODES][None, :] - _WEIGHTS[self.letters[at]][:, None]
        return self.hashes[self.owner[at]][:, None] + change * self.power[at][:, None]


class Shards:
    """Where each word length's filter lies in the row of blocks."""

    def __init__(self, counts: dict[int, int]):
        self.lengths = np.array(sorted(counts), np.int64)
        self.sizes = np.array([-(-counts[k] // BLOCK_WORDS) for k in sorted(counts)], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.blocks = int(self.sizes.sum())

    def place(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(block, bits) of words by their hash and length; block -1 for a length that no word has."""
        shard = np.searchsorted(self.lengths, lengths).clip(max=len(self.lengths) - 1)
        spread = mixed(hashes)
        # The high half of the hash, scaled to the shard's size.
        inside = ((spread >> np.uint64(32)) * self.sizes[shard].astype(np.uint64)) >> np.uint64(32)
        return np.where(self.lengths[shard] == lengths, self.firsts[shard] + inside.astype(np.int64), -1), spread * _SPREAD


def _bit(bits: np.ndarray, lane: int) -> np.ndarray:
    return (bits >> np.uint64(6 * lane + 4)) & np.uint64(63)


def fill(blocks: np.ndarray, bits: np.ndarray, size: int) -> np.ndarray:
    """A filter of ``size`` blocks that holds the given words."""
    held = np.zeros((size, 8), np.uint64)
    for lane in range(8):
        np.bitwise_or.at(held[:, lane], blocks, np.uint64(1) << _bit(bits, lane))
    return held


def passes(held: np.ndarray, blocks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of the probes that may be in the filter."""
    left = np.arange(len(blocks))
    for lane in range(8):
        left = left[(held[blocks[left], lane] >> _bit(bits[left], lane)) & np.uint64(1) > 0]
    return left


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for each run of Latin letters, A-Z lower-cased, that occurs ``min_count`` times or more."""
    run = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_groups(text_bytes(batch.column(0))[1], COUNTED_BYTES):
                found = Counter()
                for text in batch.column(0)[lo:hi].cast(pa.binary()):
                    # Bytes lower only A-Z.
                    found.update(run.findall((text.as_py() or b"").lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near) for each two of the given ``word``s that one edit separates, in one order."""
    spark = words.sparkSession
    shards = Shards({r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = Words(batch.column(0).to_pylist())
            blocks, bits = shards.place(some.hashes, some.lengths)
            yield pa.RecordBatch.from_arrays([pa.array(blocks // CHUNK_BLOCKS), pa.array(blocks % CHUNK_BLOCKS), pa.array(bits.view(np.int64))],
                                             ["chunk", "block", "bits"])

    def built(rows: pa.Table) -> pa.Table:
        held = fill(rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), CHUNK_BLOCKS)
        return pa.table({"chunk": rows["chunk"][:1], "held": pa.array([held.tobytes()], pa.binary())})

    chunks = staged(words.select("word").mapInArrow(placed, "chunk bigint, block bigint, bits bigint")
                    .groupBy("chunk").applyInArrow(built, "chunk bigint, held binary"), "word_filters")

    def hits(first: int) -> DataFrame:
        size = min(PASS_BLOCKS, shards.blocks - first)
        whole = np.zeros((-(-size // CHUNK_BLOCKS) * CHUNK_BLOCKS, 8), np.uint64)
        begin = first // CHUNK_BLOCKS
        for row in chunks.where(F.col("chunk").between(begin, (first + size - 1) // CHUNK_BLOCKS)).toLocalIterator():
            at = (row.chunk - begin) * CHUNK_BLOCKS
            whole[at:at + CHUNK_BLOCKS] = np.frombuffer(row.held, np.uint64).reshape(-1, 8)
        shared = spark.sparkContext.broadcast(whole)

        def probe(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            blocks, bits = shards.place(hashes, lengths)
            here = np.flatnonzero((blocks >= first) & (blocks < first + size))
            return here[passes(shared.value, blocks[here] - first, bits[here])]

        def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(0).to_pylist()
                some, found = Words(texts), set()
                # A word with a letter more finds the one with a letter less, and the
                # one with the smaller letter finds the one with the larger.
                for lo in range(0, len(some.letters), PROBED_PLACES):
                    at = np.arange(lo, min(lo + PROBED_PLACES, len(some.letters)))
                    word, inside = some.owner[at], at - some.starts[some.owner[at]]
                    for k in probe(some.without(at), some.lengths[word] - 1).tolist():
                        text, i = texts[word[k]], inside[k]
                        found.add((text, text[:i] + text[i + 1:]))
                    larger = np.flatnonzero((_CODES[None, :] > some.letters[at][:, None]).ravel())
                    place = larger // len(_CODES)
                    for k in probe(some.replaced(at).ravel()[larger], some.lengths[word[place]]).tolist():
                        text, i = texts[word[place[k]]], inside[place[k]]
                        found.add((text, text[:i] + LETTERS[larger[k] % len(_CODES)] + text[i + 1:]))
                pairs = list(zip(*found)) or [[], []]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in pairs], ["word", "near"])

        return words.select("word").mapInArrow(edits, "word string, near string")

    out = spark.createDataFrame([], "word string, near string")
    for first in range(0, shards.blocks, PASS_BLOCKS):
        out = out.unionByName(hits(first))
    return out.join(words.select(F.col("word").alias("near")), "near").select("word", "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from ``word`` ends, for each row of ``forms``.

    Each round doubles the steps taken.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(roots.join(further, "root", "left"), "word_roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return roots


def group_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts of ``docs``.

    Words are runs of Latin letters (a-z, A-Z taken as such, U+00C0 to U+00FF) of
    ``min_letters`` or more that occur ``min_count`` times in all texts. ``n`` says
    how often, ``n_near`` how many other words one inserted, deleted or replaced
    letter away there are. ``form`` is the most frequent of these, the first in
    code-point order among equals, if it occurs ``ratio`` times as often as the
    word; else it is null. ``root`` is where the forms lead in the end, the word
    itself without a form.

    Null and empty texts have no words; repeated rows count each time. A table
    without words gives an empty result. Other columns of ``docs`` play no part.
    """
    words = staged(count_words(docs, min_letters, min_count), "words")
    pairs = staged(near_pairs(words), "near_words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    found = both.join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = F.col("best.form_n") >= ratio * F.col("n")
    rated = staged(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("best.form_n")).alias("form_n")), "word_forms")
    roots = last_forms(rated.where("form is not null"))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
