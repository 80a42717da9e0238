"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from spokes.llm import variants
from spokes.llm.variants import Words, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def random_words(seed: int) -> Counter:
    rng = np.random.default_rng(seed)
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choice(list("abé"), rng.integers(5, 9)))
        words[word] += int(rng.integers(1, 40))
    return words


@pytest.mark.parametrize("blocks", [1 << 19, 6])
def test_variants_equal_comparison_of_all_pairs(spark, blocks, monkeypatch):
    monkeypatch.setattr(variants, "PASS_BLOCKS", blocks)
    monkeypatch.setattr(variants, "CHUNK_BLOCKS", 3)
    words = random_words(blocks) + Counter({"Straße".lower(): 9, "straÿe": 4, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "rare" * 2: 2, "four": 50,
                                            "x" * 3000: 3, "x" * 2999: 6})
    texts = [(i, " ".join([w.replace("a", "A") if i % 2 else w for w, n in words.items() if i < n])) for i in range(max(words.values()))]
    docs = spark.createDataFrame([*texts, (None, None), (-1, ""), (-2, "12 ,.")], "word bigint, text string").repartition(3)
    counts = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    assert {tuple(r) for r in group_variants(docs).collect()} == by_hand(counts)


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_edit_hashes_are_those_of_the_edited_words():
    words = Words(["street", "façade"])
    at = np.arange(12)
    assert words.without(at)[[0, 1, 5]].tolist() == Words(["treet", "sreet", "stree"]).hashes.tolist()
    other = words.replaced(at)[6, variants.LETTERS.index("p")]
    assert other == Words(["paçade"]).hashes[0]
