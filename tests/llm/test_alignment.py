"""Token alignment against a direct calculation with whole-text encodings."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from spokes.llm.alignment import align_tokens, merge_cuts, overlaps, tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["The unbelievable bookkeeper's well-known café", "", None, "a", " two  spaces  and a trailing one ", "tab\tline\n\n new",
         "mark ▁ inside", "<|endoftext|> is <s> plain text", "ünïcödé 漢字 🙂 ok", "the the the the", "The unbelievable bookkeeper's well-known café",
         "x" * 5000, "  odd  spaces \x00 here"]


def by_hand(texts):
    """Whole texts encoded at once, byte ranges compared pair by pair."""
    t = tokenizers(FOLDER)
    per_text = []
    for text in texts:
        a = t.full.encode(" " + text, add_special_tokens=False).ids if text else []
        b = t.pieces.encode(text) if text else []
        if text and not b"".join(t.a_bytes[i] for i in a) == (" " + text).encode() == b"".join(t.b_bytes[i] for i in b):
            a, b = [], []
        a_end, b_end = np.cumsum([len(t.a_bytes[i]) for i in a]).tolist(), np.cumsum([len(t.b_bytes[i]) for i in b]).tolist()
        links = [(x, y) for x, e, n in zip(a, a_end, [0, *a_end]) for y, f, m in zip(b, b_end, [0, *b_end]) if n < f and m < e] if len(a) < 500 else None
        if links is None:  # the long text: a sweep instead of all pairs
            links = [(a[int(np.searchsorted(a_end, e))], b[int(np.searchsorted(b_end, e))]) for e in sorted({*a_end, *b_end})]
        common = sorted(set(a_end) & set(b_end))
        groups = ";".join("|".join(",".join(str(i) for i, e in zip(ids, ends) if lo < e <= hi) for ids, ends in ((a, a_end), (b, b_end)))
                          for lo, hi in zip([0, *common], common))
        per_text.append((len(a), len(b), len(common), links, groups))
    counts = Counter(x for row in per_text for x in row[3])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return [(n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for n_a, n_b, n, links, groups in per_text]


@pytest.mark.parametrize("partitions", [1, 4])
def test_alignment_equals_direct_calculation(spark, partitions):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(partitions)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, FOLDER).collect()}
    assert [got[i] for i in range(len(TEXTS))] == by_hand(TEXTS)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokens(empty, FOLDER).count() == 0
    twice = spark.createDataFrame([(None, "one text"), (7, "one text"), (7, "one text")], "doc_id bigint, text string")
    rows = align_tokens(twice, FOLDER).collect()
    assert sorted((r.doc_id or 0) for r in rows) == [0, 7, 7] and len({r.groups for r in rows}) == 1


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(size):
    rng = np.random.default_rng(size)
    for _ in range(50):
        a, b = (np.append(np.sort(rng.choice(60, rng.integers(0, 40), replace=False)), 60) for _ in range(2))
        whole, cut = overlaps(a, b, 10_000), overlaps(a, b, size)
        assert all(np.array_equal(x, y) for x, y in zip(whole, cut))
        i, j = merge_cuts(a, b, size)
        assert (np.diff(i + j) <= size + 1).all() and i[-1] == len(a) and j[-1] == len(b)
