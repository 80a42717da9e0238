"""Words as ids of the language model: frequent words have one of their own,
others are spelled out of subwords."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokes.llm.subwords import Subwords
from spokes.llm.words import lower_words

# Words with an id of their own at most, and how often each must occur for it.
OWN_WORDS, LEAST_TIMES = 100_000, 100
# Few, as rare letters make those next to them slower to spell.
SPELT_AT_ONCE = 200
# Marks the first id of a word in its code.
FIRST = np.uint32(1 << 31)
# Places of words outside the list of frequent ones, and of the end of a text, in that list.
OTHER, END = 0, 1


@dataclass
class Spelling:
    folder: str
    begins: np.ndarray  # whether each id begins a word, as the end of a text does
    place: dict[bytes, int] = field(default_factory=dict)  # of the frequent words, from 2 on
    codes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))  # of all places, one after another
    sizes: np.ndarray = field(default_factory=lambda: np.array([0, 1]))  # number of codes of each place

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(codes of words by their subwords, number of codes of each)."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        cuts, text = Subwords(self.folder).cuts, b" ".join(words).decode("utf-8", "replace")
        ids = np.frombuffer(cuts.ids(" " + text), "<u4")
        first = np.flatnonzero(self.begins[ids])
        sizes = np.diff(first, append=len(ids))
        if len(first) != len(words) or first[0]:  # rare signs for spaces may join two words
            parts = [cuts.ids(" " + x) for x in text.split(" ")]
            ids, sizes = np.frombuffer(b"".join(parts), "<u4"), np.array([len(x) // 4 for x in parts])
            first = np.cumsum(sizes) - sizes
        codes = ids.astype(np.uint32)
        codes[first] |= FIRST
        return codes, sizes

    @cached_property
    def frequent(self) -> pa.Array:
        return pa.array(list(self.place), pa.binary())

    def encode(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """Of all texts one after another: (codes, number of codes of each text,
        places of the words and ends, number of those, other words of each text)."""
        words, bounds = lower_words(pa.array(texts, pa.binary()).view(pa.string()))
        at = pc.index_in(words, value_set=self.frequent).fill_null(OTHER - 2).to_numpy() + 2
        others = words.filter(pa.array(at == OTHER)).to_pylist()
        ends = np.append(0, np.cumsum(at == OTHER))[bounds].tolist()
        spelt = [self.spell(others[i:i + SPELT_AT_ONCE]) for i in range(0, max(1, len(others)), SPELT_AT_ONCE)]
        place = np.insert(at.astype(np.uint32), bounds[1:], END)
        codes, more = np.concatenate([self.codes, *(x[0] for x in spelt)]), np.concatenate([x[1] for x in spelt])
        sizes, source = self.sizes.take(place), (np.cumsum(self.sizes) - self.sizes).take(place)
        other = np.flatnonzero(place == OTHER)
        sizes[other], source[other] = more, len(self.codes) + np.cumsum(more) - more
        last, counts = np.cumsum(sizes), np.diff(bounds) + 1
        codes = codes.take(np.repeat(source - (last - sizes), sizes) + np.arange(last[-1]))
        return codes, np.diff(last[np.cumsum(counts) - 1], prepend=0), place, counts, [others[i:j] for i, j in zip(ends, ends[1:])]


def spelling(folder: str, words: list[bytes] = [], times: np.ndarray | None = None) -> Spelling:
    """The spelling for a corpus whose frequent ``words`` occur so many ``times``."""
    fast = Subwords(folder).cuts.fast
    begins = np.array([*(fast.decode_single_token_bytes(i)[:1] == b" " for i in range(fast.n_vocab - 1)), True])
    plain = Spelling(folder, begins)
    codes, sizes = plain.spell(words)
    saved = (sizes - 1) * (0 if times is None else np.where(times < LEAST_TIMES, 0, times))
    own = np.sort(np.argsort(-saved, kind="stable")[:min(OWN_WORDS, np.count_nonzero(saved))])
    kept = np.ones(len(codes), bool)
    first = np.cumsum(sizes) - sizes
    codes[first[own]] = np.arange(len(begins), len(begins) + len(own), dtype=np.uint32) | FIRST
    is_own = np.zeros(len(words), bool)
    is_own[own] = True
    kept[np.repeat(is_own, sizes)] = False
    kept[first] = True
    return Spelling(folder, np.append(begins, np.ones(len(own), bool)), {w: i for i, w in enumerate(words, 2)},
                    np.append(np.uint32(len(begins) - 1) | FIRST, codes[kept]), np.concatenate([[0, 1], np.where(is_own, 1, sizes)]))
