"""Fast, exact subword ids of whole texts.

No subword token of the vocabulary's split rule crosses the place before a
single space and the character after it. So a text is cut there, and the
ids of each distinct cut are looked up or computed once.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np

# Distinct cuts that one worker remembers; others are encoded each time.
REMEMBERED = 400_000
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ODD_SPACE = re.compile(r" \s| \Z|\A ")
_CUT = re.compile(r"(?= \S)")
_CACHES: dict[str, _Cuts] = {}


class _Cuts(dict):
    """The ids (little-endian, 4 bytes each) of a cut without its leading space."""

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def ids(self, text: str) -> bytes:
        # Both give the same ids; the libraries may differ on which rare signs are letters.
        if text.isascii() or max(text) < "ɐ":
            return np.array(self.fast.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, cut: str) -> bytes:
        ids = self.ids(" " + cut)
        if len(self) < REMEMBERED and len(cut) < 64:
            self[cut] = ids
        return ids


class Subwords:
    def __init__(self, folder: str):
        if folder not in _CACHES:  # kept while the worker process lives
            _CACHES[folder] = _Cuts(folder)
        self.cuts = _CACHES[folder]

    def encode(self, text: str) -> bytes:
        """The text's ids, 4 bytes each, little-endian."""
        if _ODD_SPACE.search(text):
            first, *rest = _CUT.split(text)
            return self.cuts.ids(first) + b"".join([self.cuts[x[1:]] for x in rest])
        first, *rest = text.split(" ")
        return self.cuts.ids(first) + b"".join(map(self.cuts.__getitem__, rest))
