"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets form a class, and only one of each class
is compared. Signatures cut into bands find candidates. A candidate pair's
signatures are compared a batch at a time; the pair is dropped as soon as
its similarity is, given the matches so far, too unlikely to reach the
threshold. What survives is settled on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.words import hashed_words, mixed, text_bytes, window_hashes
from spokes.llm.work import staged
from spokes.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# 25 bands of 4: a pair at the threshold shares a band with a probability of 0.999998.
BANDS, BAND_ROWS = 25, 4
BATCH = 20
# How unlikely a similar pair must be before it is dropped.
MISS_PROBABILITY = 1e-5
# Shingles in one block of documents that are compared with all of another block.
BLOCK_SHINGLES = 200_000

_DRAW = mixed(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each row's shingles. A text with fewer than
    ``size`` words is one shingle; one without words has none."""
    hashes, _, bounds = hashed_words(*text_bytes(column), True)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield np.unique(window_hashes(hashes[lo:hi], min(size, max(hi - lo, 1))))


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(_DRAW.shape[1], 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(shingles), 4096):
        part = (shingles[lo:lo + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, ((part[:, None] ^ _DRAW[1]) * (_DRAW[0] | np.uint32(1))).min(0), out=low)
    return low


def sketches(docs: DataFrame, id_column: str, size: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, signature, bands) of each row: the size and a
    128-bit fingerprint of its shingle set, its MinHash values and band hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, marks, signatures, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                n.append(len(shingles))
                marks.append((np.bitwise_xor.reduce(mixed(shingles)), shingles.sum(dtype=np.uint64)))
                low = _signature(shingles)
                signatures.append(low.astype(np.uint16).tobytes())
                if len(shingles):
                    band = np.arange(BANDS, dtype=np.uint64)
                    for value in low.reshape(BANDS, BAND_ROWS).T:
                        band = mixed(band ^ (value.astype(np.uint64) << np.uint64(20)))
                    bands.append(band.view(np.int64))
                else:
                    bands.append([])
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(n, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(
        sketch, f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, signature binary, bands array<bigint>")


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest matches among so many compared values that leave a similar pair
    at least the probability ``miss``, if all similarities are equally likely before."""
    total = 0.0
    for matches in range(compared + 1):  # P(beta(matches + 1, compared - matches + 1) >= similarity)
        total += comb(compared + 1, matches) * similarity ** matches * (1 - similarity) ** (compared + 1 - matches)
        if total >= miss:
            return matches
    return compared


def match_limits(percent: int) -> list[int]:
    return [fewest_matches(n, percent / 100, MISS_PROBABILITY) for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH)]


def plausible(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures (signature_a, signature_b) may belong to similar sets."""
    limits = match_limits(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                    for k in ("signature_a", "signature_b"))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, limit in enumerate(limits):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[left] += (a[left, part] == b[left, part]).sum(1)
                left = left[matches[left] >= limit]
            yield batch.select(["a", "b"]).take(pa.array(left))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "signature_a", "signature_b").mapInArrow(compare, f"a {kind}, b {kind}")


def similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, None  # rows of one a follow each other
        for batch in batches:
            good = []
            for a, text, other in zip(batch.column("a").to_pylist(), batch.column("text_a"),
                                      shingle_sets(batch.column("text_b"), size)):
                if a != last or kept is None:
                    last, (kept,) = a, shingle_sets(pa.array([text.as_py()]), size)
                shared = len(np.intersect1d(kept, other, assume_unique=True))
                good.append(100 * shared >= percent * (len(kept) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    both = (pairs.select("a", "b").join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
            .join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {kind}, b {kind}")


def compare_blocks(members: DataFrame, size: int, percent: int) -> DataFrame:
    """The similar pairs (a, b) across components within each candidate cluster.

    ``members`` has id, cluster, component, n_shingles, signature and text. The
    cluster's largest component is linked already; its members meet only the
    others. Both sides are dealt by hash into blocks of bounded size, and each
    task compares two blocks, so no cluster meets in one task.
    """
    counts = members.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("m"))
    clusters = (counts.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("core"),
                                              F.sum("m").alias("m"), F.max_by("m", F.struct("n", "component")).alias("core_m"),
                                              F.count(F.lit(1)).alias("parts")).where("parts > 1")
                .select("cluster", "core", F.ceil(F.col("core_m") / BLOCK_SHINGLES).cast("int").alias("cores"),
                        F.ceil((F.col("m") - F.col("core_m")) / BLOCK_SHINGLES).cast("int").alias("others")))
    # Blocks 0 to others - 1 hold the others, the next ones the largest component.
    other = F.col("component") != F.col("core")
    block = F.when(other, F.pmod(F.xxhash64("id"), "others")).otherwise(F.col("others") + F.pmod(F.xxhash64("id"), "cores")).cast("int")
    partners = F.when(F.col("block") < F.col("others"), F.sequence(F.lit(0), F.col("others") + F.col("cores") - 1)
                      ).otherwise(F.sequence(F.lit(0), F.col("others") - 1))
    dealt = (members.join(clusters, "cluster").withColumn("block", block).withColumn("partner", F.explode(partners))
             .withColumns({"x": F.least("block", "partner"), "y": F.greatest("block", "partner")}))
    limits = match_limits(percent)

    def compare(rows: pa.Table) -> pa.Table:
        block = rows.column("block").to_numpy()
        component = rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(len(block), -1)
        left, right = (np.flatnonzero(block == edge) for edge in (block.min(), block.max()))
        a, b = [], []
        for i in left:  # one document against a whole block
            near = right[(component[right] != component[i]) & ((right > i) | (block[right] != block[i]))]
            matches = np.zeros(len(near), np.int64)
            for k, limit in enumerate(limits):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (signature[near, part] == signature[i, part]).sum(1)
                near, matches = near[matches >= limit], matches[matches >= limit]
            a.append(np.full(len(near), i))
            b.append(near)
        a, b = np.concatenate(a), np.concatenate(b)
        used = np.unique(np.concatenate([a, b]))
        sets = dict(zip(used.tolist(), shingle_sets(rows.column("text").take(pa.array(used)), size)))
        good = np.zeros(len(a), bool)
        for i in np.unique(a):
            own = sets[i]
            pairs = np.flatnonzero(a == i)
            others = [sets[j] for j in b[pairs].tolist()]
            lengths = np.array([len(x) for x in others])
            them = np.concatenate(others)
            at = np.minimum(np.searchsorted(own, them), len(own) - 1)
            shared = np.add.reduceat((own[at] == them).astype(np.int64), np.cumsum(lengths) - lengths)
            good[pairs] = 100 * shared >= percent * (len(own) + lengths - shared)
        ids = rows.column("id").combine_chunks()
        return pa.table({"a": ids.take(pa.array(a[good])), "b": ids.take(pa.array(b[good]))})

    kind = members.schema["id"].dataType.simpleString()
    return (dealt.select("cluster", "x", "y", "block", "id", "component", "signature", "text")
            .groupBy("cluster", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", size: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs`` (id, text).

    Texts are linked if 100 * shared shingles >= ``percent`` * all shingles of
    the two; A-Z count as a-z. ``component_id`` is the smallest id that links
    lead to, ``kept`` whether it is the row's own. A text without words is
    linked with nothing. Rows that repeat an id count as one document. A row
    without id is kept, as its own group with a null component.

    In each bucket of candidates, the member that shares most buckets is first
    compared with all others; that links most of a group of copies. Only
    documents that are still apart, though buckets connect them, are then
    compared with each other, in blocks.
    """
    rows = staged(sketches(docs, id_column, size), "near_sketches")
    classes = (rows.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
               .groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("rep")))
    reps = rows.join(classes.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").where("n_shingles > 0")
    buckets = reps.select("id", F.explode("bands").alias("bucket")).distinct()
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(buckets.join(sizes, "bucket"), "near_buckets")
    ties = shared.groupBy("id").agg(F.sum("n").alias("ties"))
    pivots = (shared.join(ties, "id").groupBy("bucket")
              .agg(F.max_by("id", F.struct("ties", "id")).alias("a")))
    pairs = staged(shared.join(pivots, "bucket").where("a != id").select("a", F.col("id").alias("b")).distinct(), "near_pairs")
    linked = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    members = staged(reps.select("id", "n_shingles", "signature").join(linked, "id", "left_semi").dropDuplicates(["id"])
                     .join(docs.select(F.col(id_column).alias("id"), "text"), "id").dropDuplicates(["id"]), "near_members")
    signature, texts = members.select("id", "signature"), members.select("id", "text")
    signed = (pairs.join(signature.withColumnsRenamed({"id": "a", "signature": "signature_a"}), "a")
              .join(signature.withColumnsRenamed({"id": "b", "signature": "signature_b"}), "b"))
    links = staged(similar(plausible(signed, percent), texts, size, percent), "near_links")
    nodes = members.select(F.col("id").alias("node"))
    groups = connected_components(nodes, links)
    clusters = connected_components(nodes, pairs).withColumnRenamed("component", "cluster")
    apart = members.join(groups.join(clusters, "node").withColumnRenamed("node", "id"), "id")
    more = staged(compare_blocks(apart, size, percent), "near_links")
    found = connected_components(nodes, links.union(more)).withColumnsRenamed({"node": "rep", "component": "_group"})
    of_class = (classes.join(found, "rep", "left")
                .select("n_shingles", "set_a", "set_b", F.coalesce("_group", "rep").alias("_group")))
    return (rows.select("id", "n_shingles", "set_a", "set_b").join(of_class, ["n_shingles", "set_a", "set_b"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("_group", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
