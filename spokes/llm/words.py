"""Words of whole Arrow text columns as 64-bit hashes, without Python strings.

A word is a run of bytes other than the space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). Two words get the same hash if they are equal;
different words share one with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _letters(fold_case: bool) -> np.ndarray:
    weights = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        weights[65:91] = weights[97:123]
    weights[SPACE] = 0
    return weights


WEIGHTS = {fold: _letters(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        p = np.full(n, base, np.uint64)
        p[0] = 1
        return np.multiply.accumulate(p)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each row's text starts (n + 1 offsets)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def row_groups(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each, one row at least."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words of all texts with A-Z as a-z, bounds): text i has the words from bounds[i] to bounds[i + 1]."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real).cast(pa.binary()), np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[lists.offsets.to_numpy()]


def _cut(data: np.ndarray, at: int, end: int) -> int:
    """The first white space from ``at`` on, or ``end``."""
    while at < end:
        found = np.flatnonzero(SPACE[data[at:min(at + 4096, end)]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return end


def hashed_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, its first byte, bounds): row i has the words from
    bounds[i] to bounds[i + 1]. ``fold_case`` takes A-Z as a-z.

    Works through the bytes in chunks cut at white space, whatever the
    length of single texts.
    """
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    lo, end = int(offsets[0]), int(offsets[-1])
    while lo < end:
        hi = _cut(data, lo + CHUNK_BYTES, end)
        part = data[lo:hi]
        inside = ~SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        first[begins] = inside[begins]
        at = np.flatnonzero(first)
        if len(at):
            up, down = _powers(1 << max(18, (len(part) - 1).bit_length() + 1))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(WEIGHTS[fold_case][part] * up[:len(part)], out=sums[1:])
            hashes.append(mixed(np.diff(sums[np.append(at, len(part))]) * down[at]))
            firsts.append(at + lo)
        lo = hi
    first = np.concatenate(firsts)
    return np.concatenate(hashes), first, np.searchsorted(first, offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, in order."""
    n = max(0, len(hashes) - size + 1)
    if size > 8:  # a long window is a sum of powers, as a word is of its bytes
        up, down = _powers(1 << max(18, len(hashes).bit_length() + 1))
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
        return mixed((sums[size:size + n] - sums[:n]) * down[:n])
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(out)


def full_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether the run of ``size`` words from each word on stays in that word's row."""
    n = max(0, int(bounds[-1]) - size + 1)
    row_end = np.repeat(bounds[1:], np.diff(bounds))[:n]
    return np.arange(size, size + n) <= row_end
