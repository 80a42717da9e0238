"""Language of every word, and of every text, in mixed-language documents.

Byte trigrams counted over all labelled training texts give each word a
score per language. A word's script leaves only the languages that are
written in it. The most probable sequence of languages over a text's words,
where each change of language costs a penalty, then labels whole spans
(Viterbi).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.llm.words import SPACE, hashed_words, row_groups, text_bytes

UNDETERMINED = "und"
TRIGRAM_BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
# Texts handled together, in bytes; bounds a task's memory.
GROUP_BYTES = 12 << 20

# First UTF-8 byte of a letter -> script. 0: no letter. Each range is (from, to).
SCRIPT_RANGES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)],
    "armenian": [(0xD5, 0xD5)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "indic": [(0xE0, 0xE0)],
    "other": [(0xE1, 0xE1)],
    "east_asian": [(0xE3, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
SCRIPT_OF_BYTE = np.zeros(256, np.uint8)
for _i, _ranges in enumerate(SCRIPT_RANGES.values(), 1):
    for _a, _b in _ranges:
        SCRIPT_OF_BYTE[_a:_b + 1] = _i

_ASCII_LETTER = re.compile(rb"[A-Za-z]")

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[SPACE] = 32


@dataclass
class LanguageModel:
    """``scores``: log probability of each trigram bucket by language;
    ``written_in``: by language and script, whether the language uses it."""

    languages: list[str]
    scores: np.ndarray
    written_in: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that end at each byte."""
    x = np.concatenate([np.full(2, 32, np.uint32), _FOLD[data]])
    mixed = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA6B)) ^ (x[2:] * np.uint32(0xC2B2AE35))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Counts trigrams and scripts over all rows of ``labelled`` (text, lang).

    Rows without text or language are skipped. What reaches the driver is
    one number per language and bucket, whatever the number of texts.
    """
    buckets = TRIGRAM_BUCKETS + len(SCRIPT_RANGES) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            codes = batch.column("lang").dictionary_encode()
            kinds = codes.indices.to_numpy(zero_copy_only=False)
            for row, lang in zip(range(len(kinds)), kinds):
                part = data[offsets[row]:offsets[row + 1]]
                if not len(part):
                    continue
                total = sums.setdefault(codes.dictionary[int(lang)].as_py(), np.zeros(buckets, np.int64))
                for lo in range(0, len(part), GROUP_BYTES):
                    piece = part[lo:lo + GROUP_BYTES]
                    if len(piece) > 20_000:
                        total[:TRIGRAM_BUCKETS] += np.bincount(_trigrams(piece), minlength=TRIGRAM_BUCKETS)
                    else:
                        np.add.at(total, _trigrams(piece), 1)
                    total[TRIGRAM_BUCKETS:] += np.bincount(SCRIPT_OF_BYTE[piece], minlength=buckets - TRIGRAM_BUCKETS)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])], ["lang", "bucket", "n"])

    rows = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), buckets))
    counts[[languages.index(x) for x in rows["lang"]], rows["bucket"]] = rows["n"]
    grams, scripts = counts[:, :TRIGRAM_BUCKETS] + 0.5, counts[:, TRIGRAM_BUCKETS + 1:]
    written_in = scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32).copy(),
                         np.concatenate([np.ones((len(languages), 1), bool), written_in], 1))


def word_scores(model: LanguageModel, data: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(score of each word by state, whether it has a letter). The states are
    the languages, then 'undetermined' for words in a script that none uses."""
    n = len(model.languages)
    out, letters = np.zeros((len(first), n + 1), np.float32), np.zeros(len(first), bool)
    for lo in range(0, len(first), 200_000):
        at = first[lo:lo + 200_000]
        stop = int(first[lo + len(at)]) if lo + len(at) < len(first) else end
        part = data[at[0]:stop]
        script = np.maximum.reduceat(SCRIPT_OF_BYTE[part], at - at[0])
        fits = model.written_in.T[script]
        evidence = np.add.reduceat(model.scores[_trigrams(part)], at - at[0], axis=0)
        evidence -= evidence.max(1, keepdims=True, initial=-1e9)
        known = fits.any(1, keepdims=True)
        here = np.concatenate([np.where(fits, evidence, -30), np.where(known, np.float32(-30), np.float32(0))], 1)
        here[script == 0] = 0
        out[lo:lo + len(at)], letters[lo:lo + len(at)] = np.maximum(here, -30), script > 0
    return out, letters


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The state of each word on its row's best path: the highest sum of
    scores less ``penalty`` for each change of state. Row i has the words
    from bounds[i] to bounds[i + 1]; all rows advance by a word at a time."""
    path = np.zeros(len(scores), np.uint16)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    order = order[:np.count_nonzero(lengths)]
    if not len(order):
        return path
    start, length = bounds[:-1][order], lengths[order]
    active = len(order) - np.searchsorted(length[::-1], np.arange(length[0]), "right")
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    stay = np.ones(scores.shape, bool)
    came = np.zeros(len(scores), np.uint16)
    for t in range(int(length[0])):
        m = active[t]
        at, now = start[:m] + t, total[:m]
        if t:
            came[at] = now.argmax(1)
            jump = now.max(1, keepdims=True) - np.float32(penalty)
            stay[at] = now >= jump
            np.maximum(now, jump, out=now)
        now += scores[at]
    state = total.argmax(1).astype(np.uint16)
    for t in range(int(length[0]) - 1, -1, -1):
        at = start[:active[t]] + t
        now = state[:active[t]]
        path[at] = now
        state[:active[t]] = np.where(stay[at, now], now, came[at])
    return path


def _has_letter(data: np.ndarray, start: int, end: int) -> bool:
    if _ASCII_LETTER.search(data, start, end):
        return True
    return any(map(str.isalpha, data[start:end].tobytes().decode("utf-8", "replace")))


SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.IntegerType()), T.StructField("words", T.IntegerType()),
                                  T.StructField("language", T.StringType())]))
LABEL_FIELDS = [T.StructField("language", T.StringType()), T.StructField("language_share", T.DoubleType()),
                T.StructField("language_spans", SPANS)]


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``language``, ``language_share`` and ``language_spans``.

    ``language`` is the language of most words with letters; ties go to the
    first in name order. ``language_share`` is its share of those words.
    Spans cover all words in order. A null text, or one without a letter, is
    'und' with share 0. A text only in scripts that no learned language uses
    gets the first language with share 0, and its spans say 'und'. Columns
    of ``docs`` under the three names are replaced; repeated rows are
    labelled each.
    """
    docs = docs.drop(*(f.name for f in LABEL_FIELDS))
    names = [*model.languages, UNDETERMINED]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kinds = pa.array(names)
        for whole in batches:
            for lo, hi in row_groups(text_bytes(whole.column("text"))[1], GROUP_BYTES):
                batch = whole.slice(lo, hi - lo)
                data, offsets = text_bytes(batch.column("text"))
                _, first, bounds = hashed_words(data, offsets, False)
                scores, letters = word_scores(model, data, first, int(offsets[-1]))
                path = best_path(scores, bounds, penalty)
                row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
                votes = np.bincount(row[letters] * len(names) + path[letters], minlength=batch.num_rows * len(names))
                votes = votes.reshape(-1, len(names))
                total = votes.sum(1)
                if model.languages:
                    best = votes[:, :-1].argmax(1)
                    share = votes[np.arange(len(best)), best] / np.maximum(total, 1)
                else:
                    best, share = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
                lettered = np.array([_has_letter(data, offsets[i], offsets[i + 1]) for i in range(len(best))], bool)
                best[~lettered], share[~lettered] = len(names) - 1, 0
                change = np.flatnonzero(np.diff(path, prepend=path[:1]) != 0)
                begins = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], change]))
                spans = pa.StructArray.from_arrays(
                    [pa.array((begins - bounds[row[begins]]).astype(np.int32)),
                     pa.array(np.diff(np.append(begins, len(path))).astype(np.int32)), kinds.take(pa.array(path[begins]))],
                    ["first_word", "words", "language"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, bounds).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays([*batch.columns, kinds.take(pa.array(best)), pa.array(share), lists],
                                                 [*batch.schema.names, *(f.name for f in LABEL_FIELDS)])

    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, *LABEL_FIELDS]))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows whose ``text`` has letters and at most half of its words in
    scripts that no language of ``lang`` uses. Without any language to learn
    from, all rows with letters."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_language_model(docs)
    if not model.languages:
        return lettered

    def words(spans: Column) -> Column:
        return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["words"])

    spans = F.col("language_spans")
    unknown = words(F.filter(spans, lambda s: s["language"] == UNDETERMINED))
    return label_languages(lettered, model).where(unknown * 2 <= words(spans)).select(*docs.columns)
