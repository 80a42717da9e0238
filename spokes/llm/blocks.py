"""Blocks of texts that exchange hashes and passages by bucket.

Texts are gathered into compressed blocks, one row each. A block sends what it
knows about its texts to the buckets that the hashes belong to, as few packed
messages, and each bucket answers the blocks concerned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.words import row_groups, text_bytes
from spokes.llm.work import staged

BLOCK_BYTES = 8 << 20
_LOW = np.uint64((1 << 32) - 1)


def packed(x: np.ndarray) -> bytes:
    """Numbers compressed, with bytes of equal weight together."""
    return zstandard.compress(x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes())


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of equal values begins and ends."""
    cuts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    yield from zip(cuts.tolist(), np.append(cuts[1:], len(values)).tolist())


def text_blocks(docs: DataFrame, id_column: str) -> DataFrame:
    """(block, ids, sizes, text) with about ``BLOCK_BYTES`` of text in each row, written once."""
    size = BLOCK_BYTES

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            data, offsets = text_bytes(whole.column(1))
            for lo, hi in row_groups(offsets, size):
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "ids": whole.column(0)[lo:hi].to_pylist(), "sizes": np.diff(offsets[lo:hi + 1]),
                    "text": zstandard.compress(data[offsets[lo]:offsets[hi]].tobytes())}], schema)
                number += 1

    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("text", pa.binary())])
    return staged(docs.select(F.col(id_column).cast("bigint"), "text").mapInArrow(
        gather, "block bigint, ids array<bigint>, sizes array<bigint>, text binary"), "text_blocks")


def total_bytes(blocks: DataFrame) -> int:
    return int(blocks.agg(F.sum(F.expr("aggregate(sizes, 0L, (x, y) -> x + y)"))).first()[0] or 0)


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes, np.ndarray]]:
    """(row, text, bounds) of each block; document i has the bytes from bounds[i] to bounds[i + 1]."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
            yield row, zstandard.decompress(row["text"]), np.append(0, np.cumsum(row["sizes"], dtype=np.int64))


def owners(row: dict, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id of the document around each place, and whether it has one."""
    owner = np.searchsorted(bounds, places, "right") - 1
    known = np.array([x is not None for x in row["ids"]], bool)
    return np.array([x or 0 for x in row["ids"]], np.int64)[owner], known[owner]


def bucket_keys(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash, and the bucket with what else tells the hash from others."""
    part = (hashes >> np.uint64(40)) % np.uint64(parts)
    return part.astype(np.int64), part << np.uint64(32) | hashes & _LOW


KEYS_SCHEMA = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("weights", pa.binary())])
SHARED_SCHEMA = pa.schema([("block", pa.int64()), ("shared", pa.binary()), ("common", pa.binary())])


def key_messages(block: int, keys: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """A block's distinct keys, sorted, with their weights, for each bucket."""
    part = (keys >> np.uint64(32)).astype(np.int64)
    return pa.RecordBatch.from_pylist([
        {"part": part[lo], "block": block, "keys": packed(np.diff((keys[lo:hi] & _LOW).astype(np.uint32), prepend=np.uint32(0))),
         "weights": packed(weights[lo:hi].astype(np.uint32))} for lo, hi in equal_runs(part)], KEYS_SCHEMA)


def shared_keys(common: float):
    """A function that finds for each block the keys of a bucket that other blocks have too.

    Keys without any weight do not count. Those that weigh more than ``common`` in all
    blocks together are listed as common as well.
    """
    def find(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x, np.uint32), dtype=np.uint32) for x in rows["keys"].to_pylist()]
        weights = np.concatenate([unpacked(x, np.uint32) for x in rows["weights"].to_pylist()]).astype(np.int64)
        bounds, keys = np.append(0, np.cumsum(list(map(len, keys)))), np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        sizes = np.diff(np.append(begins, len(keys)))
        total = np.add.reduceat(weights[order], begins)
        shared, heavy = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        shared[order] = np.repeat((sizes > 1) & (total > 0), sizes)
        heavy[order] = np.repeat(total > common, sizes)
        part, found = np.uint64(rows["part"][0].as_py()) << np.uint64(32), []
        for block, lo, hi in zip(rows["block"].to_pylist(), bounds[:-1], bounds[1:]):
            mine = keys[lo:hi].astype(np.uint64) | part
            if (shared[lo:hi] | heavy[lo:hi]).any():
                found.append({"block": block, "shared": packed(mine[shared[lo:hi]]), "common": packed(mine[heavy[lo:hi]])})
        return pa.Table.from_pylist(found, SHARED_SCHEMA)

    return find


def with_shared_keys(blocks: DataFrame, send, common: float = np.inf) -> DataFrame:
    """``blocks`` with ``hits``, the keys sent by ``send`` that they share with others."""
    hits = (blocks.mapInArrow(send, "part bigint, block bigint, keys binary, weights binary").groupBy("part")
            .applyInArrow(shared_keys(common), "block bigint, shared binary, common binary")
            .groupBy("block").agg(F.collect_list(F.struct("shared", "common")).alias("hits")))
    return blocks.join(hits, "block", "left")


def hits_of(row: dict, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(unpacked(x[kind], np.uint64) for x in row["hits"] or [])])


RUNS_SCHEMA = pa.schema([("block", pa.int64()), ("firsts", pa.binary()), ("counts", pa.binary())])


def place_runs(block: int, at: np.ndarray) -> dict:
    """Increasing places as runs of consecutive ones."""
    begins = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else np.zeros(0, np.int64)
    return {"block": block, "firsts": packed(at[begins]), "counts": packed(np.diff(np.append(begins, len(at))))}


def covered(runs: list[dict] | None, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a passage of ``size`` places that starts in one of the runs."""
    edge = np.zeros(length + 1, np.int64)
    for run in runs or []:
        firsts = unpacked(run["firsts"], np.int64)
        np.add.at(edge, firsts, 1)
        np.add.at(edge, firsts + unpacked(run["counts"], np.int64) + size - 1, -1)
    return np.cumsum(edge[:-1]) > 0
