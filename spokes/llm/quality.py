"""Quality verdicts from rule statistics by an isolation forest.

Rules measure each text: lengths, symbols, repeated lines and passages,
character classes. Random splits of the measures isolate unusual texts
after few steps, so a short mean path means an odd text. The path length
below which texts are dropped is calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.words import SPACE, full_windows, hashed_words, text_bytes, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# The forest: each tree isolates the rows of a sample of its own.
TREES, TREE_ROWS = 100, 256
SCORE_BINS = 1000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits",
          "n_marks", "n_line_ends"]
_CLASSES = {
    "n_symbols": np.isin(np.arange(256), list(SYMBOLS)),
    "n_upper": np.isin(np.arange(256), range(65, 91)),
    "n_digits": np.isin(np.arange(256), range(48, 58)),
    "n_marks": np.isin(np.arange(256), list(b"!?;:\"'()[]{}=@_~^\\/+")),
}


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """(lines with a word, those equal to an earlier one, those that end a sentence)."""
    seen, lines, ends = set(), 0, 0
    for line in text.split(b"\n"):
        if words := line.strip():
            lines += 1
            ends += words[-1] in b".!?"
            seen.add(line)
    return lines, lines - len(seen), ends


def rule_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, the columns of COUNTS) of each row's whole ``text``; a null text has none of anything.

    Words lie between white space (space, tab to carriage return).
    ``n_repeat_words`` counts the words in runs of five that occur twice or
    more in the text, the first occurrence included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            hashes, _, bounds = hashed_words(data, offsets, False)
            n = {k: np.zeros(batch.num_rows, np.int64) for k in COUNTS}
            n["n_words"] = np.diff(bounds)
            for i in range(batch.num_rows):
                part = data[offsets[i]:offsets[i + 1]]
                classes = np.bincount(part, minlength=256)
                n["word_chars"][i] = classes[:128].sum() + classes[192:].sum() - classes[SPACE].sum()
                for k, members in _CLASSES.items():
                    n[k][i] = classes[members].sum()
                n["n_lines"][i], n["n_dup_lines"][i], n["n_line_ends"][i] = _line_counts(part.tobytes())
                runs = window_hashes(hashes[bounds[i]:bounds[i + 1]], REPEAT_WORDS)
                _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
                if len(times) < len(runs):
                    edge = np.zeros(len(runs) + REPEAT_WORDS, np.int64)
                    again = np.flatnonzero(times[kind] > 1)
                    np.add.at(edge, again, 1)
                    np.add.at(edge, again + REPEAT_WORDS, -1)
                    n["n_repeat_words"][i] = np.count_nonzero(np.cumsum(edge) > 0)
            yield pa.RecordBatch.from_arrays([batch.column(id_column), *(pa.array(n[k]) for k in COUNTS)], [id_column, *COUNTS])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(count, ", ".join([f"`{id_column}` {kind}", *(f"{k} bigint" for k in COUNTS)]))


def breaks_rules() -> Column:
    """Too short, or too much of the text in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def features(n: dict[str, np.ndarray]) -> np.ndarray:
    """Measures that do not depend on a text's length, one column each."""
    words, chars, lines = (np.maximum(n[k], 1).astype(float) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([chars / words, n["n_symbols"] / words, n["n_repeat_words"] / words, n["n_dup_lines"] / lines,
                     n["n_upper"] / chars, n["n_digits"] / chars, n["n_marks"] / words, n["n_line_ends"] / lines], 1)


def grow_forest(sample: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees as flat arrays (feature, split, path length): node k has the children
    2k + 1 and 2k + 2; a leaf has feature -1. The depth is bounded by log2 of
    TREE_ROWS, and a leaf adds the mean depth that its remaining rows would need."""
    draw, depth = np.random.default_rng(seed), int(np.ceil(np.log2(TREE_ROWS)))
    size = 2 ** (depth + 1) - 1
    feature, split, path = np.full((TREES, size), -1), np.zeros((TREES, size)), np.zeros((TREES, size))
    low, high = sample.min(0), sample.max(0)
    margin = 0.5 * (high - low) + 1e-3
    for tree in range(TREES):
        todo = [(0, 0, sample[draw.choice(len(sample), min(TREE_ROWS, len(sample)), replace=False)],
                 low - margin * draw.random(len(low)), high + margin * draw.random(len(low)))]
        while todo:
            node, level, rows, lo, hi = todo.pop()
            if level == depth or len(rows) < 2:
                path[tree, node] = level + _mean_path(len(rows))
                continue
            f = draw.integers(rows.shape[1])
            at = draw.uniform(lo[f], hi[f])
            feature[tree, node], split[tree, node] = f, at
            upto, beyond = hi.copy(), lo.copy()
            upto[f] = beyond[f] = at
            todo += [(2 * node + 1, level + 1, rows[rows[:, f] <= at], lo, upto),
                     (2 * node + 2, level + 1, rows[rows[:, f] > at], beyond, hi)]
    return feature, split, path


def _mean_path(rows: int) -> float:
    """The mean depth at which a random tree isolates one of so many rows."""
    return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def anomaly_scores(forest: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    """From 0 (ordinary) to 1 (isolated at once)."""
    total = np.zeros(len(x))
    for feature, split, path in zip(*forest):
        node = np.zeros(len(x), np.int64)
        while True:
            f = feature[node]
            inner = f >= 0
            if not inner.any():
                break
            right = x[np.arange(len(x)), np.maximum(f, 0)] > split[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        total += path[node]
    return 2.0 ** (-total / len(forest[0]) / _mean_path(TREE_ROWS))


def judge(stats: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``stats`` (from ``rule_statistics``) with ``anomaly`` (0 to 1) and ``kept``.

    ``labels`` (id, quality 1 or 0) calibrates. The forest learns what is
    ordinary from at most TREES * TREE_ROWS rows, those labelled good if
    there are any. The threshold is the one with the fewest errors over all
    labelled rows; without labels of both kinds, only the rules drop texts.
    """
    by_id = labels.where(F.col("quality").isNotNull()).groupBy(id_column).agg(F.min("quality").alias("_quality"))
    labelled = stats.join(by_id, id_column).where(~breaks_rules())
    draw = F.xxhash64(F.col(id_column))

    def first(rows: DataFrame) -> dict[str, np.ndarray]:
        got = rows.orderBy(draw, *COUNTS).limit(TREES * TREE_ROWS).select(*COUNTS).toPandas()
        return {k: got[k].to_numpy() for k in COUNTS}

    sample = first(labelled.where("_quality = 1"))
    if not len(sample["n_words"]):
        sample = first(stats.where(~breaks_rules()))
    if not len(sample["n_words"]):
        return stats.withColumn("anomaly", F.lit(None).cast("double")).withColumn("kept", ~breaks_rules())
    forest = stats.sparkSession.sparkContext.broadcast(grow_forest(features(sample)))

    @F.pandas_udf("double")
    def anomaly(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(anomaly_scores(forest.value, features({k: rows[k].to_numpy() for k in COUNTS})))

    anomaly_of = anomaly(F.struct(*COUNTS))
    bins = (labelled.withColumn("bin", F.floor(anomaly_of * SCORE_BINS))
            .groupBy("bin").agg(F.count_if(F.col("_quality") > 0).alias("good"), F.count_if(F.col("_quality") <= 0).alias("bad"))
            .toPandas().sort_values("bin"))
    limit = 2.0
    if bins["good"].sum() and bins["bad"].sum():
        errors = np.append(bins["good"].to_numpy()[::-1].cumsum()[::-1], 0) + np.insert(bins["bad"].to_numpy().cumsum(), 0, 0)
        cut = len(errors) - 1 - int(np.argmin(errors[::-1]))
        limit = 2.0 if cut == len(bins) else float(bins["bin"].iloc[cut]) / SCORE_BINS
    return stats.withColumn("anomaly", anomaly_of).withColumn("kept", ~breaks_rules() & (F.col("anomaly") < limit))
