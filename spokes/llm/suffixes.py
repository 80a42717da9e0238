"""Removal of long byte strings that an earlier document has already.

The suffixes of all texts are dealt into buckets and sorted one bucket at a
time, so that memory is bounded by a bucket. Suffixes matter up to
``PASSAGE_BYTES`` bytes, and two that agree so far must meet. A suffix's bucket
therefore comes from the smallest hash among the ``ANCHOR_BYTES``-byte strings
near its start, its anchor, which equal suffixes share. Neighbours mostly have
the same one, so they travel as one segment of text. Only anchors that several
documents have send segments at all.

Inside a bucket, suffixes are ordered by their first bytes. Long ties are
resolved by the ranks of a difference cover: of every ``PERIOD`` places a few are
ranked by the text after them, chosen so that any two suffixes have ranked
places at the same distance from their starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.blocks import (
    RUNS_SCHEMA,
    bucket_keys,
    covered,
    equal_runs,
    hits_of,
    key_messages,
    opened,
    owners,
    packed,
    place_runs,
    text_blocks,
    total_bytes,
    unpacked,
    with_shared_keys,
)
from spokes.llm.words import full_windows, mixed, window_hashes

PASSAGE_BYTES = 50
ANCHOR_BYTES = 24
CHUNK_BYTES = 1 << 20
# Text of all documents for each bucket.
BUCKET_BYTES = 4 << 20
# Anchors of more segments than this (some 4 MB of text) are too many for one bucket:
# their suffixes are dealt one by one, by the whole passage.
COMMON_SEGMENTS = 1 << 16

PERIOD = 8
COVER = np.isin(np.arange(PERIOD), [0, 1, 2, 4])
RANKED_BYTES = PASSAGE_BYTES - PERIOD

_WEIGHTS = mixed(np.arange(1, 257, dtype=np.uint64))


def segments(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first suffix, number of suffixes, anchor) of each run of suffixes with one anchor.

    ``bounds`` says where each document's text starts and ends. Suffixes with
    fewer than ``PASSAGE_BYTES`` bytes in their document are left out.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    whole = full_windows(bounds, PASSAGE_BYTES)
    for lo in range(0, len(whole), CHUNK_BYTES):
        least = window_hashes(_WEIGHTS[text[lo:lo + CHUNK_BYTES + PASSAGE_BYTES - 1]], ANCHOR_BYTES)
        width, wanted = 1, PASSAGE_BYTES - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = np.flatnonzero(whole[lo:lo + CHUNK_BYTES])
        if len(at):
            first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(least[at]) != 0)))
            found.append((at[first] + lo, np.diff(np.append(first, len(at))), least[at[first]]))
    return tuple(map(np.concatenate, zip(*found)))


def ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones, sorted."""
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def least_owners(text: np.ndarray, at: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each suffix the smallest owner of those that begin with the same ``PASSAGE_BYTES`` bytes."""
    def eight(places: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(text, 8)[places].copy().view(">u8").ravel()

    # Text between the first and last bytes is compared by ranked places only.
    ties = ranks(eight(at)) << np.uint64(32) | ranks(eight(at + PASSAGE_BYTES - 8))
    used = np.zeros(len(text), bool)
    for k in range(PERIOD):
        used[at + k] = True
    sample = np.flatnonzero(used & COVER[np.arange(len(text)) % PERIOD])
    after = np.lib.stride_tricks.sliding_window_view(text, RANKED_BYTES)[sample]
    rank = np.zeros(len(text), np.uint64)
    rank[sample] = ranks(np.ascontiguousarray(after).view(f"S{RANKED_BYTES}").ravel())
    ties, least = ranks(ties) << np.uint64(32), owners.copy()
    for k in range(PERIOD):
        # Equal suffixes share a ranked place for at least one k.
        some = np.flatnonzero(COVER[(at + k) % PERIOD])
        if len(some):
            key = ties[some] | rank[at[some] + k]
            order = np.argsort(key)
            begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            lowest = np.minimum.reduceat(owners[some[order]], begins)
            some = some[order]
            least[some] = np.minimum(least[some], np.repeat(lowest, np.diff(np.append(begins, len(order)))))
    return least


def sort_bucket(rows: pa.Table) -> pa.Table:
    """The suffixes of each block that a smaller document has too, as runs. Rows that hold such runs already pass."""
    sent = [row for row in rows.to_pylist() if row["texts"] is not None]
    out = [{k: row[k] for k in ("block", "firsts", "counts")} for row in rows.to_pylist() if row["texts"] is None]
    if sent:
        firsts, counts, owners = (np.concatenate([unpacked(row[k], np.int64) for row in sent]) for k in ("firsts", "counts", "owners"))
        block = np.repeat(np.arange(len(sent)), [len(unpacked(row["firsts"], np.int64)) for row in sent])
        text = np.frombuffer(b"".join([*(zstandard.decompress(row["texts"]) for row in sent), bytes(PASSAGE_BYTES)]), np.uint8)
        ends = np.cumsum(counts)
        inside = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        sizes = counts + PASSAGE_BYTES - 1
        owner = np.repeat(owners, counts)
        gone = owner > least_owners(text, np.repeat(np.cumsum(sizes) - sizes, counts) + inside, owner)
        at, block = (np.repeat(firsts, counts) + inside)[gone], np.repeat(block, counts)[gone]
        out += [place_runs(sent[block[lo]]["block"], at[lo:hi]) for lo, hi in equal_runs(block)]
    return pa.Table.from_pylist(out, RUNS_SCHEMA)


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (id bigint, text).

    Each byte of the UTF-8 text in a string of ``PASSAGE_BYTES`` bytes that also
    starts in a document with a smaller id is removed, judged on the input.
    ``kept`` holds the other bytes, ``n_spans`` counts the removed runs.

    Equal rows, and rows with one id, do not remove each other's bytes. Rows
    without id take no part and stay whole; a null text is empty. Other columns
    of ``docs`` play no part, and an empty table gives an empty result.
    """
    blocks = text_blocks(docs, id_column)
    parts = total_bytes(blocks) // BUCKET_BYTES + 8

    def suffix_runs(row: dict, text: bytes, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        firsts, counts, anchors = segments(np.frombuffer(text, np.uint8), bounds)
        ids, known = owners(row, firsts, bounds)
        return firsts[known], counts[known], anchors[known], ids[known]

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, bounds in opened(batches):
            yield key_messages(row["block"], *np.unique(bucket_keys(suffix_runs(row, text, bounds)[2], parts)[1], return_counts=True))

    def send_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, bounds in opened(batches):
            firsts, counts, anchors, ids = suffix_runs(row, text, bounds)
            part, keys = bucket_keys(anchors, parts)
            order = np.lexsort((ids, anchors))
            cuts = np.flatnonzero(np.append(True, np.diff(anchors[order]) != 0)) if len(order) else order
            here = np.zeros(len(keys), bool)
            if len(order):
                several = ids[order][cuts] != ids[order][np.append(cuts[1:], len(order)) - 1]
                here[order] = np.repeat(several, np.diff(np.append(cuts, len(order))))
            wanted = np.flatnonzero(here | np.isin(keys, hits_of(row, "shared")))
            single = np.isin(keys[wanted], hits_of(row, "common"))
            # Suffixes with a common anchor become segments of their own.
            times = np.where(single, counts[wanted], 1)
            each = np.repeat(wanted, times)
            firsts = firsts[each] + np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)
            single = np.repeat(single, times)
            counts, part, ids, anchors = np.where(single, 1, counts[each]), part[each], ids[each], anchors[each]
            # Of equal segments only the smallest document's is sent; it decides the others here.
            order = np.argsort(-ids, kind="stable")
            firsts, counts, part, ids, anchors, single = (x[order] for x in (firsts, counts, part, ids, anchors, single))
            texts = [text[lo:hi] for lo, hi in zip(firsts.tolist(), (firsts + counts + PASSAGE_BYTES - 1).tolist())]
            smallest = dict(zip(texts, ids.tolist()))
            first_id = np.fromiter(map(smallest.__getitem__, texts), np.int64, len(texts))
            if single.any():
                part[single] = [zlib.crc32(texts[i]) % parts for i in np.flatnonzero(single).tolist()]
            later = ids > first_id
            out = [{"part": row["block"] % parts, "block": row["block"], "firsts": packed(firsts[later]), "counts": packed(counts[later])}]
            sent = np.flatnonzero(~later)
            sent = sent[np.lexsort((firsts[sent], anchors[sent], part[sent]))]
            out += [{"part": part[sent[lo]], "block": row["block"], "firsts": packed(firsts[sent[lo:hi]]), "counts": packed(counts[sent[lo:hi]]),
                     "owners": packed(ids[sent[lo:hi]]), "texts": zstandard.compress(b"".join([texts[i] for i in sent[lo:hi].tolist()]))}
                    for lo, hi in equal_runs(part[sent])]
            for message in out:
                yield pa.RecordBatch.from_pylist([message], pa.schema(
                    [("part", pa.int64()), ("block", pa.int64()), *((k, pa.binary()) for k in ("firsts", "counts", "owners", "texts"))]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, bounds in opened(batches):
            gone = covered(row["gone"], PASSAGE_BYTES, len(text))
            begins = gone & ~np.append(False, gone[:-1])
            starts = bounds[:-1][np.diff(bounds) > 0]
            begins[starts] = gone[starts]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, begins))
            letters = np.frombuffer(text, np.uint8)
            kept = letters[~gone].tobytes()
            ends = bounds[1:] - np.cumsum(removed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans),
                 pa.array([kept[lo:hi] for lo, hi in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())], pa.binary())],
                [id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    gone = (with_shared_keys(blocks, send_anchors, COMMON_SEGMENTS)
            .mapInArrow(send_segments, "part bigint, block bigint, firsts binary, counts binary, owners binary, texts binary")
            .groupBy("part").applyInArrow(sort_bucket, "block bigint, firsts binary, counts binary")
            .groupBy("block").agg(F.collect_list(F.struct("firsts", "counts")).alias("gone")))
    return blocks.join(gone, "block", "left").mapInArrow(
        cut, f"`{id_column}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
