"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens, so each gives a sorted list of
places where a token ends. Merging the two lists tells which tokens overlap:
every distinct end closes the overlap of one token of each. The merge of a
block of texts is cut on its diagonals, found by binary search, into pieces of
equal work that need nothing of each other. A group of tokens that a cut
divides is put together from the pieces' counts of common ends.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.blocks import packed, unpacked
from spokes.llm.subwords import SPLIT
from spokes.llm.words import row_groups, text_bytes
from spokes.llm.work import staged

# Text whose tokens are merged and whose id pairs are counted together.
BLOCK_BYTES = 1 << 20
# Token ends of one piece of a merge.
PIECE_ENDS = 1 << 16
ID = np.uint16  # both vocabularies have fewer than 65,536 ids
# Distinct cuts of texts that are encoded in one call.
TOGETHER = 1 << 12
_CUT = re.compile(r"(?<=\S)(?= )")
_ODD_SPACE = re.compile(r"\s |\A ")


class Tokenizers:
    """Ids of both tokenizers for many texts at once.

    No token of either crosses the place between a character that is not white
    space and a space. So texts are cut there, and each distinct cut is encoded
    once, together with others.
    """

    def __init__(self, folder: str):
        import sentencepiece

        self.folder = folder
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.a_bytes = [word for word, _ in sorted(self.ranks().items(), key=itemgetter(1))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.pieces.get_piece_size()) for p in [self.pieces.id_to_piece(i)]]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))

    def ranks(self) -> dict[bytes, int]:
        with open(os.path.join(self.folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}

    @cached_property
    def fast(self):
        import tiktoken

        return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=self.ranks(), special_tokens={})

    @cached_property
    def full(self):
        from tokenizers import Tokenizer

        full = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        full.encode_special_tokens = True
        return full

    @cached_property
    def labels(self) -> np.ndarray:
        return np.array([f"{i}{end}" for table, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                         for end in ends for i in range(len(table))], object)

    def a_ids(self, text: str) -> list[int]:
        # Both libraries give the same ids; they may differ on which rare signs are letters.
        return self.fast.encode_ordinary(text) if max(text) < "ɐ" else self.full.encode(text, add_special_tokens=False).ids

    def b_ids(self, text: str) -> list[int]:
        # The tokenizer adds the first space itself, but not to an empty text.
        return self.pieces.encode(text[1:]) if len(text) > 1 else [self.pieces.piece_to_id("▁")]

    def _cut_ids(self, cuts: list[str], encode: Callable[[str], list[int]], table: list[bytes]) -> tuple[np.ndarray, ...]:
        """(ids of all cuts, first place and number of each cut's); no ids for a cut whose bytes they change."""
        alone = [not cut or cut[-1].isspace() or "▁" in cut for cut in cuts]
        plain = sorted((i for i, x in enumerate(alone) if not x), key=lambda i: not cuts[i].isascii())
        runs = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)] + [[i] for i, x in enumerate(alone) if x]
        found, first, size, total = [np.zeros(0, np.int64)], np.zeros(len(cuts), np.int64), np.zeros(len(cuts), np.int64), 0
        while runs:
            run = runs.pop()
            text = " " + " ".join([cuts[i] for i in run])
            ids = encode(text)
            raw = [table[i] for i in ids]
            if b"".join(raw) == text.encode():
                ends = np.cumsum([len(cuts[i].encode()) + 1 for i in run])
                last = np.searchsorted(np.cumsum(list(map(len, raw))), ends, "right")
                size[run], first[run] = np.diff(last, prepend=0), np.append(0, last[:-1]) + total
                found.append(np.array(ids, np.int64))
                total += len(ids)
            elif len(run) > 1:
                runs += [[i] for i in run]
        return np.concatenate(found), first, size

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, list[int]]]:
        """For both tokenizers all texts' ids, packed, and how many each text has.

        A text whose bytes a tokenizer changes has none of either.
        """
        cuts = [[] if not x else [y[1:] for y in _CUT.split(" " + x)] if _ODD_SPACE.search(x) else x.split(" ") for x in texts]
        places = {cut: i for i, cut in enumerate(dict.fromkeys(chain.from_iterable(cuts)))}
        used = np.fromiter(map(places.__getitem__, chain.from_iterable(cuts)), np.int64)
        owner = np.repeat(np.arange(len(texts)), list(map(len, cuts)))
        sides = [self._cut_ids(list(places), *x) for x in ((self.a_ids, self.a_bytes), (self.b_ids, self.b_bytes))]
        lost = np.zeros(len(texts), bool)
        for _, _, size in sides:
            lost[owner[size[used] == 0]] = True
        used, owner = used[~lost[owner]], owner[~lost[owner]]
        out = []
        for ids, first, size in sides:
            ends = np.cumsum(size[used])
            at = np.arange(size[used].sum()) + np.repeat(first[used] - ends + size[used], size[used])
            out.append((packed(ids[at].astype(ID)), np.bincount(owner, size[used], len(texts)).astype(np.int64).tolist()))
        return out


@lru_cache(maxsize=1)
def tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def merge_cuts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of each sorted list lie before each cut of their merge.

    There is a cut after every ``size`` ends, from none to all. Equal ends stay
    on one side.
    """
    at = np.arange(0, len(a) + len(b) + size, size).clip(max=len(a) + len(b))
    low, high = (at - len(b)).clip(min=0), at.clip(max=len(a))
    while (low < high).any():
        middle = (low + high) // 2
        before = (low < high) & (a[middle.clip(max=len(a) - 1)] <= b[(at - middle - 1).clip(0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(before | (low == high), high, middle)
    i, j = low, at - low
    if len(a) and len(b):
        j = j + ((i > 0) & (j < len(b)) & (a[i - 1] == b[j.clip(max=len(b) - 1)]))
    return i, j


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in ``a``, place in ``b``, closes) for each pair of overlapping tokens.

    ``a`` and ``b`` hold where tokens of the same bytes end, increasing, with
    equal last ends. ``closes`` marks pairs after which both have an end.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    i, j = merge_cuts(a, b, size)
    for i0, i1, j0, j1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        ends = np.sort(np.concatenate([a[i0:i1], b[j0:j1]]), kind="stable")
        if len(ends):
            ends = ends[np.append(True, ends[1:] != ends[:-1])]
            left, right = i0 + np.searchsorted(a[i0:i1], ends), j0 + np.searchsorted(b[j0:j1], ends)
            found.append((left, right, a[left] == b[right]))
    return tuple(map(np.concatenate, zip(*found)))


class Block:
    """The tokens of a block of texts, aligned."""

    def __init__(self, tokens: Tokenizers, a: bytes, b: bytes):
        self.tokens, self.a, self.b = tokens, unpacked(a, ID), unpacked(b, ID)
        # Both lists have an end where a text ends, so that no token reaches into the next one.
        self.left, self.right, self.closes = overlaps(np.cumsum(tokens.a_lengths[self.a]), np.cumsum(tokens.b_lengths[self.b]))
        self.pairs = self.a[self.left].astype(np.int64) << 32 | self.b[self.right]

    def groups(self) -> list[str]:
        """The label of each token with the sign after it, group by group."""
        a_last, b_last = self.left[self.closes], self.right[self.closes]
        a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        n_a, n_b = len(self.tokens.a_bytes), len(self.tokens.b_bytes)
        for ids, last, start, size, before in ((self.a, a_last, 0, n_a, np.repeat(b_last - b_size + 1, a_size)),
                                               (self.b, b_last, 2 * n_a, n_b, np.repeat(a_last + 1, b_size))):
            code = ids.astype(np.int64) + start
            code[last] += size
            codes[np.arange(len(ids)) + before] = code
        return self.tokens.labels[codes].tolist()


def align_tokens(docs: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each row of ``docs``.

    A is the byte-level tokenizer and B the piece tokenizer of ``folder``, each
    over a space and the text. Groups are the smallest runs of tokens with common
    ends; ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``. A link is a pair of an A
    and a B token that share bytes. ``count_sum`` adds up how many links of all
    texts hold each link's two ids, ``n_best`` counts the links whose ids no
    other A id beats for their B id.

    A null or empty text, and one whose bytes a tokenizer changes, has no tokens,
    zeros and empty ``groups``. Rows with equal or null ids are kept apart; other
    columns of ``docs`` play no part. An empty table gives an empty result.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = tokenizers(folder), TaskContext.get().partitionId() << 32
        for whole in batches:
            for lo, hi in row_groups(text_bytes(whole.column(1))[1], BLOCK_BYTES):
                (a, n_a), (b, n_b) = tokens.encode(whole.column(1)[lo:hi].to_pylist())
                ids = whole.column(0)[lo:hi]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), pa.concat_arrays([ids])),
                     pa.array([n_a]), pa.array([n_b]), pa.array([a]), pa.array([b])],
                    ["block", "ids", "n_a", "n_b", "a", "b"])
                number += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["block", "a", "b"]).to_pylist():
                pairs, links = np.unique(Block(tokenizers(folder), row["a"], row["b"]).pairs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row["block"])), pa.array(pairs), pa.array(links)],
                                                 ["block", "pair", "links"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i] for k in batch.schema.names}
                block = Block(tokenizers(folder), row["a"].as_py(), row["b"].as_py())
                n_a, n_b = (np.array(row[k].as_py(), np.int64) for k in ("n_a", "n_b"))
                rated = row["rated"].values
                known, total, best = (rated.field(k).to_numpy(zero_copy_only=False) for k in range(3)) if rated else 3 * [np.zeros(0, np.int64)]
                order = np.argsort(known)
                at = order[np.searchsorted(known, block.pairs, sorter=order)]
                a_end = np.cumsum(n_a)
                # A text's links end with the one of its last A token.
                link_end = np.searchsorted(block.left, a_end)

                def per_text(values: np.ndarray) -> pa.Array:
                    sums = np.append(0, np.cumsum(values))[link_end]
                    return pa.array(np.diff(sums, prepend=0))

                labels, ends = block.groups(), np.cumsum(n_a + n_b)
                groups = ["".join(labels[x:y])[:-1] for x, y in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, pa.array(n_a), pa.array(n_b), per_text(block.closes.astype(np.int64)), per_text(np.ones(len(at), np.int64)),
                     per_text(best[at].astype(np.int64)), per_text(total[at]), pa.array(groups, pa.string())],
                    [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    blocks = staged(docs.select(id_column, "text").mapInArrow(
        encode, f"block bigint, ids array<{kind}>, n_a array<bigint>, n_b array<bigint>, a binary, b binary"), "token_blocks")
    used = staged(blocks.mapInArrow(count, "block bigint, pair bigint, links bigint"), "token_pairs")
    totals = used.groupBy("pair").agg(F.sum("links").alias("total"))
    # A B id has at most as many partners as there are A ids.
    highest = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    rated = (used.select("block", "pair").join(totals.withColumn("best", F.col("total") == highest), "pair")
             .groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("rated")))
    return blocks.join(rated, "block", "left").mapInArrow(
        finish, f"`{id_column}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
