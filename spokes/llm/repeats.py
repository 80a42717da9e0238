"""Removal of long passages that an earlier document has already.

Every document is cut into reference blocks of 25 words that do not overlap, and
every run of 25 words anywhere is looked up among them. A repeated passage of 50
words holds a whole reference block of the other document, so each repeat has such
an anchor. Around anchors the exact runs of 50 words are then compared, which
extends the hits to the whole repeated passage.

Only hashes leave the place where a text lies: first those of the runs of 25 words,
to find the anchors, then those of the runs of 50 words around anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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
from spokes.llm.words import full_windows, hashed_words, mixed, window_hashes

PASSAGE_WORDS = 50
BLOCK_WORDS = PASSAGE_WORDS // 2
# Text of all documents for each bucket.
BUCKET_BYTES = 12 << 20

PASSAGES = "part bigint, block bigint, at binary, owners binary, hashes binary, checks binary, firsts binary, counts binary"
_OTHER = np.uint64(0x5851F42D4C957F2D)


def later_passages(rows: pa.Table) -> pa.Table:
    """The passages of each block that a document with a smaller id has too, as runs.

    Passages are equal if 96 bits of two hashes are. Rows that hold such runs
    already pass.
    """
    sent = [row for row in rows.to_pylist() if row["hashes"] is not None]
    out = [{k: row[k] for k in ("block", "firsts", "counts")} for row in rows.to_pylist() if row["hashes"] is None]
    if sent:
        hashes, at, ids, checks = (np.concatenate([unpacked(row[k], kind) for row in sent]) for k, kind in (
            ("hashes", np.uint64), ("at", np.int64), ("owners", np.int64), ("checks", np.uint32)))
        block = np.repeat(np.arange(len(sent)), [len(unpacked(row["checks"], np.uint32)) for row in sent])
        order = np.lexsort((checks, hashes))
        begins = np.flatnonzero(np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)))
        gone = np.zeros(len(at), bool)
        gone[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], begins), np.diff(np.append(begins, len(at))))
        at, block = at[gone], block[gone]
        out += [place_runs(sent[block[lo]]["block"], at[lo:hi]) for lo, hi in equal_runs(block)]
    return pa.Table.from_pylist(out, RUNS_SCHEMA)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, n_words, n_removed, kept_text) for each row of ``docs`` (id bigint, text).

    Each word in a run of 50 consecutive words that also starts in a document
    with a smaller id is removed, judged on the input. ``kept_text`` joins
    the other words by one space. Equal rows, and rows with one id, do not
    remove each other's words. Rows without id take no part and stay whole;
    a null or empty text has no words. An empty table gives an empty result, and
    other columns of ``docs`` play no part.
    """
    blocks = text_blocks(docs, id_column)
    parts = total_bytes(blocks) // BUCKET_BYTES + 8

    def words_of(row: dict, text: bytes, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """(word hashes, word bounds, places of all full runs of ``size`` words, ids there)."""
        hashes, _, word_bounds = hashed_words(np.frombuffer(text, np.uint8), bounds, False)
        at = np.flatnonzero(full_windows(word_bounds, size))
        ids, known = owners(row, at, word_bounds)
        return hashes, word_bounds, at[known], ids[known]

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, bounds in opened(batches):
            hashes, word_bounds, at, _ = words_of(row, text, bounds, BLOCK_WORDS)
            keys = bucket_keys(window_hashes(hashes, BLOCK_WORDS)[at], parts)[1]
            keys, places = np.unique(keys, return_inverse=True)
            reference = np.zeros(len(keys), bool)
            inside = at - word_bounds[np.searchsorted(word_bounds, at, "right") - 1]
            reference[places[inside % BLOCK_WORDS == 0]] = True
            yield key_messages(row["block"], keys, reference)

    def send_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, bounds in opened(batches):
            hashes, word_bounds, at, ids = words_of(row, text, bounds, BLOCK_WORDS)
            keys = bucket_keys(window_hashes(hashes, BLOCK_WORDS)[at], parts)[1]
            # Anchors that only documents of this block share.
            order = np.lexsort((ids, keys))
            here = np.zeros(len(keys), bool)
            if len(order):
                begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
                ends = np.append(begins[1:], len(order))
                here[order] = np.repeat(ids[order][begins] != ids[order][ends - 1], ends - begins)
            anchors = np.zeros(len(hashes) + 1, np.int64)
            anchors[at[here | np.isin(keys, hits_of(row, "shared"))] + 1] = 1
            anchors = np.cumsum(anchors)
            # A passage that holds an anchor starts at it or up to 25 words before.
            at = np.flatnonzero(full_windows(word_bounds, PASSAGE_WORDS))
            at = at[anchors[at + PASSAGE_WORDS - BLOCK_WORDS + 1] > anchors[at]]
            ids, known = owners(row, at, word_bounds)
            at, ids = at[known], ids[known]
            long = window_hashes(hashes, PASSAGE_WORDS)[at]
            check = window_hashes(mixed(hashes ^ _OTHER), PASSAGE_WORDS)[at].astype(np.uint32)
            # Of equal passages only the smallest document's is sent; it decides the others here.
            order = np.lexsort((ids, check, long))
            begins = np.flatnonzero(np.append(True, (np.diff(long[order]) != 0) | (np.diff(check[order]) != 0))) if len(order) else order
            later = np.zeros(len(at), bool)
            later[order] = ids[order] > np.repeat(ids[order][begins], np.diff(np.append(begins, len(order))))
            yield pa.RecordBatch.from_pylist([{"part": row["block"] % parts} | place_runs(row["block"], at[later])], schema)
            sent = np.flatnonzero(~later)
            part = (long[sent] >> np.uint64(40)) % np.uint64(parts)
            sent = sent[np.argsort(part, kind="stable")]
            for lo, hi in equal_runs(np.sort(part)):
                some = sent[lo:hi]
                yield pa.RecordBatch.from_pylist([{
                    "part": int((long[some[0]] >> np.uint64(40)) % np.uint64(parts)), "block": row["block"], "at": packed(at[some]),
                    "owners": packed(ids[some]), "hashes": packed(long[some]), "checks": packed(check[some])}], schema)

    schema = pa.schema([(field.split()[0], pa.int64() if field.endswith("bigint") else pa.binary()) for field in PASSAGES.split(", ")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, bounds in opened(batches):
            words = [text[lo:hi].split() for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            word_bounds = np.append(0, np.cumsum(list(map(len, words)), dtype=np.int64))
            gone = covered(row["gone"], PASSAGE_WORDS, int(word_bounds[-1]))
            removed = np.diff(np.append(0, np.cumsum(gone))[word_bounds])
            kept = [b" ".join([w for w, g in zip(some, gone[lo:lo + len(some)].tolist()) if not g] if n else some)
                    for some, lo, n in zip(words, word_bounds.tolist(), removed.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(np.diff(word_bounds)), pa.array(removed),
                                              pa.array(kept, pa.binary()).cast(pa.string())], [id_column, "n_words", "n_removed", "kept_text"])

    gone = (with_shared_keys(blocks, send_runs).mapInArrow(send_passages, PASSAGES)
            .groupBy("part").applyInArrow(later_passages, "block bigint, firsts binary, counts binary")
            .groupBy("block").agg(F.collect_list(F.struct("firsts", "counts")).alias("gone")))
    return blocks.join(gone, "block", "left").mapInArrow(
        cut, f"`{id_column}` bigint, n_words bigint, n_removed bigint, kept_text string")
