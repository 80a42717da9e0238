"""Removal of repeated byte strings against a plain search."""

from __future__ import annotations

import numpy as np
import pytest

from spokes.llm import blocks, suffixes
from spokes.llm.suffixes import least_owners, remove_repeated_strings


def by_hand(docs: list[tuple[int | None, str | None]], size: int = 50) -> list[tuple]:
    first: dict[bytes, int] = {}
    raw = [(i, (text or "").encode()) for i, text in docs]
    for i, text in raw:
        for k in range(len(text) - size + 1 if i is not None else 0):
            first[text[k:k + size]] = min(i, first.get(text[k:k + size], i))
    out = []
    for i, text in raw:
        gone = [False] * len(text)
        for k in range(len(text) - size + 1 if i is not None else 0):
            if first[text[k:k + size]] < i:
                gone[k:k + size] = [True] * size
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def texts(seed: int) -> list[tuple[int | None, str | None]]:
    rng = np.random.default_rng(seed)
    words = ["alpha", "béta", "gamma", "delta", "漢字", "x", "\n", "\x00"]
    shared = [" ".join(rng.choice(words, n)) for n in (8, 12, 30, 60, 15)]
    docs: list[tuple[int | None, str | None]] = []
    for i in rng.permutation(120).tolist():
        parts = [str(rng.integers(1 << 40)) if rng.random() < 0.6 else str(rng.choice(shared)) for _ in range(rng.integers(0, 9))]
        docs.append((i, " ".join(parts)))
    docs += [docs[3], docs[4], (None, shared[3]), (500, None), (501, ""), (502, "a" * 400), (503, "a" * 3000), (504, "b" + "a" * 49),
             (505, shared[3][:49]), (-7, shared[2] * 3)]
    return docs


@pytest.mark.parametrize(("block", "common"), [(8 << 20, 1 << 16), (2000, 1 << 16), (2000, 3)])
def test_removal_equals_plain_search(spark, block, common, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block)
    monkeypatch.setattr(suffixes, "COMMON_SEGMENTS", common)
    monkeypatch.setattr(suffixes, "CHUNK_BYTES", 1024)
    docs = texts(block + common)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, kept int").repartition(3)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(table).collect()]
    assert sorted(got, key=repr) == by_hand(docs)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_ranked_places_find_every_pair_of_equal_strings():
    rng = np.random.default_rng(0)
    text = np.concatenate([rng.integers(0, 2, 400), np.tile(rng.integers(0, 2, 61), 9), np.zeros(120)]).astype(np.uint8)
    at = np.arange(len(text) - 60)
    owners = rng.permutation(len(at))
    raw, least = text.tobytes(), {}
    for i, owner in zip(at, owners):
        least[raw[i:i + 50]] = min(owner, least.get(raw[i:i + 50], owner))
    assert least_owners(text, at, owners).tolist() == [least[raw[i:i + 50]] for i in at]
