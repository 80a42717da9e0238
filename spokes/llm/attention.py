"""A small causal self-attention model over subword ids, in numpy.

The model predicts the class of the next subword from the ones before it,
and the subword from its class (classes group subwords with like
neighbours). Texts are cut into overlapping windows: the first half of a
window is context only, each subword of the second half is scored once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Subwords in a window, and those of them that it scores.
WINDOW, SCORED = 32, 16
WIDTH, HIDDEN = 16, 32
# Classes lie in groups of GROUP; those of the first half of the groups hold subwords that begin a word.
GROUPS, GROUP = 32, 16
CLASSES = GROUPS * GROUP
# Neighbours are told apart by so many buckets on each side.
BUCKETS = 64
BATCH_WINDOWS, RATE = 256, 0.02
# Windows that follow one another are computed together, as each is the next one's context.
RUN = 8


@dataclass
class AttentionModel:
    weights: dict[str, np.ndarray]
    kind: np.ndarray  # class of each subword
    within: np.ndarray  # log probability of each subword in its class

    def with_learned(self, means: Means) -> AttentionModel:
        """The model with the mean weights of all learners; subwords that none has seen keep theirs."""
        w = {"subword": np.where(means.times[:, None] > 0, means.subword, self.weights["subword"]).astype(np.float32)}
        ends = np.cumsum([v.size for k, v in self.weights.items() if k != "subword"])
        for (k, v), end in zip([x for x in self.weights.items() if x[0] != "subword"], ends):
            w[k] = means.row[end - v.size:end].reshape(v.shape).astype(np.float32)
        return AttentionModel(w, self.kind, self.within)


@dataclass
class Means:
    """Mean weights of learners: those of a subword by how often each has seen it, the others by windows."""

    seen: float
    times: np.ndarray
    subword: np.ndarray  # short numbers while they travel
    row: np.ndarray

    def joined(self, other: Means) -> Means:
        times, seen = self.times + other.times, self.seen + other.seen
        part = (self.times / np.maximum(times, 1))[:, None]
        return Means(seen, times, self.subword * part + other.subword * (other.times / np.maximum(times, 1))[:, None],
                     (self.row * self.seen + other.row * other.seen) / seen)


def neighbours(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places in a table (subword, 2 * BUCKETS), one for each neighbour before and after a subword."""
    before = previous(ids, lengths)
    return np.concatenate([ids * 2 * BUCKETS + before % BUCKETS, before * 2 * BUCKETS + BUCKETS + ids % BUCKETS])


def nearest(near: np.ndarray, times: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """The part of each row, by k-means; each row counts ``times``."""
    if len(near) <= parts:
        return np.arange(len(near))
    centre = near[rng.choice(len(near), parts, replace=False, p=times / times.sum())]
    for _ in range(12):
        best = (near @ centre.T * 2 - (centre ** 2).sum(1)).argmax(1)
        member = np.zeros((parts, len(near)), np.float32)
        member[best, np.arange(len(near))] = times
        weight = member.sum(1, keepdims=True)
        centre = np.where(weight > 0, member @ near / np.maximum(weight, 1), centre)
    return best


def neighbour_classes(near: np.ndarray, begins_word: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A class for each subword of the vocabulary, by the counts of its neighbours:
    first its group of classes, then the class in it."""
    times = near.sum(1)
    near = np.sqrt(near / np.maximum(times, 1)[:, None])
    kind = np.where(begins_word, 0, CLASSES // 2)
    for side, first in ((begins_word, 0), (~begins_word, CLASSES // 2)):
        seen = np.flatnonzero(side & (times > 0))
        group = nearest(near[seen], times[seen], GROUPS // 2, rng)
        for k in range(GROUPS // 2):
            some = seen[group == k]
            kind[some] = first + k * GROUP + nearest(near[some], times[some], GROUP, rng)
    return kind


def blocks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, counted, first) of the blocks of rows that lie one after another:
    the place of each of a block's ``SCORED`` ids, whether it belongs to the
    row, and whether the row begins there. Empty blocks fill up the last run."""
    per_row = -(-lengths // SCORED)
    row = np.repeat(np.arange(len(lengths)), per_row)
    number = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    inside = (number * SCORED)[:, None] + np.arange(SCORED)
    counted = inside < lengths[row][:, None]
    places = np.where(counted, inside + (np.cumsum(lengths) - lengths)[row][:, None], 0)
    more = -len(row) % RUN
    return np.pad(places, ((0, more), (0, 0))), np.pad(counted, ((0, more), (0, 0))), np.pad(number == 0, (0, more), constant_values=True)


def with_blocks_before(runs: np.ndarray) -> np.ndarray:
    """The numbers of the blocks of each run, after that of the block before them."""
    return np.maximum(runs[:, None] * RUN + np.arange(-1, RUN), 0)


# Scores of places lie between -LIMIT and LIMIT, so that their exponentials and sums are ordinary numbers.
LIMIT = np.float32(40)
_PAST = (np.arange(WINDOW)[None, :] <= np.arange(WINDOW - SCORED, WINDOW)[:, None]).astype(np.float32)
# Rows that are multiplied at once: small products stay in the processor's cache.
ROWS = RUN * SCORED


def product(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``rows @ by`` for any number of runs."""
    return (rows.reshape(-1, ROWS, rows.shape[-1]) @ np.ascontiguousarray(by)).reshape(*rows.shape[:-1], by.shape[1])


def total(rows: np.ndarray) -> np.ndarray:
    """The sum of all rows, as a product, which is faster than ``sum``."""
    return np.ones(rows.size // rows.shape[-1], np.float32) @ rows.reshape(-1, rows.shape[-1])


def crossed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum over all places of each value of ``a`` times each of ``b``."""
    return (a.reshape(-1, ROWS, a.shape[-1]).transpose(0, 2, 1) @ b.reshape(-1, ROWS, b.shape[-1])).sum(0)


def summed(a: np.ndarray, width: int) -> np.ndarray:
    """The sums over the last axis, each ``width`` times: arrays of one shape are the fastest to join."""
    return product(a, np.ones((a.shape[-1], width), np.float32))


def context(w: dict[str, np.ndarray], inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """The hidden layer at each scored place, last of all that training needs.

    ``inputs`` are the ids of runs of blocks, each run after the block before it.
    """
    own = w["subword"].take(inputs, 0)
    x = np.empty((len(inputs), RUN, WINDOW, WIDTH), np.float32)
    np.add(own[:, :-1], w["place"][:-SCORED], out=x[:, :, :-SCORED])
    np.add(own[:, 1:], w["place"][-SCORED:], out=x[:, :, -SCORED:])
    x = x.reshape(-1, WINDOW, WIDTH)
    turned, late = np.ascontiguousarray(x.transpose(0, 2, 1)), np.ascontiguousarray(x[:, -SCORED:])
    q = product(late, w["query"])
    scores = q @ turned
    np.clip(scores, -LIMIT, LIMIT, out=scores)
    np.exp(scores, out=scores)
    scores *= _PAST
    scores[first, :, :-SCORED] = 0
    sums, seen = summed(scores, WIDTH), scores @ x
    seen /= sums
    hidden = product(late, w["mix"][:WIDTH])
    hidden += product(seen, w["mix"][WIDTH:])
    hidden += w["mix_bias"]
    return x, turned, late, q, scores, sums, seen, np.tanh(hidden, out=hidden)


def by_group(kind: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """(order of places by the group of their class, the slice of each group in it)."""
    group = (kind // GROUP).astype(np.uint8)
    ends = np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()
    return np.argsort(group, kind="stable"), [(k, slice(a, b)) for k, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def class_scores(w: dict[str, np.ndarray], hidden: np.ndarray, slices: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray]:
    """(scores of all groups, scores of the classes in its own group) of places sorted by group."""
    group, out = product(hidden, w["group"]), np.empty((len(hidden), GROUP), np.float32)
    group += w["group_bias"]
    for i, at in slices:
        np.matmul(hidden[at], w["out"][i], out=out[at])
        out[at] += w["out_bias"][i]
    return group, out


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, first: np.ndarray, wanted: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean loss over the counted places; those of ``subword`` only for the subwords ``seen``."""
    x, turned, late, q, attention, sums, seen, hidden = context(w, inputs, first)
    order, slices = by_group(wanted)
    h, kind, place = hidden.reshape(-1, HIDDEN).take(order, 0), wanted.take(order), np.arange(len(order))
    group, out = class_scores(w, h, slices)
    others = np.flatnonzero(~counted.take(order))
    for d, own in ((group, kind // GROUP), (out, kind % GROUP)):
        np.exp(d, out=d)
        d /= summed(d, d.shape[1])
        d.reshape(-1)[place * d.shape[1] + own] -= 1
        d[others] = 0
    g = {"group": crossed(h, group), "group_bias": total(group), "out": np.zeros_like(w["out"]), "out_bias": np.zeros_like(w["out_bias"])}
    back, d_h = np.ascontiguousarray(w["out"].transpose(0, 2, 1)), np.empty_like(h)
    for i, at in slices:
        np.matmul(h[at].T, out[at], out=g["out"][i])
        np.matmul(out[at], back[i], out=d_h[at])
    g["out_bias"][[i for i, _ in slices]] = np.add.reduceat(out, [at.start for _, at in slices])
    d_h += product(group, w["group"].T)
    h *= h
    d_h *= np.subtract(1, h, out=h)
    place[order] = np.arange(len(order))
    d = d_h.take(place, 0)
    g |= {"mix": np.concatenate([crossed(late, d), crossed(seen, d)]), "mix_bias": total(d)}
    d_late, d_context = product(d, w["mix"][:WIDTH].T).reshape(late.shape), product(d, w["mix"][WIDTH:].T).reshape(late.shape)
    d_context /= sums
    d_scores = d_context @ turned
    d_scores -= summed(d_context * seen, WINDOW)
    d_scores *= attention
    d_q = d_scores @ x
    g["query"] = crossed(late, d_q)
    d_x = attention.transpose(0, 2, 1) @ d_context
    d_x += d_scores.transpose(0, 2, 1) @ q
    d_late += product(d_q, w["query"].T)
    d_x[:, -SCORED:] += d_late
    g["place"] = d_x.sum(0)
    d_x = d_x.reshape(len(inputs), RUN, WINDOW, WIDTH)
    own = np.zeros((*inputs.shape, WIDTH), np.float32)
    own[:, :-1] = d_x[:, :, :-SCORED]
    own[:, 1:] += d_x[:, :, -SCORED:]
    # Ids are sorted together with their places, as plain numbers.
    ids = np.sort(inputs.ravel() << 32 | np.arange(inputs.size))
    at, ids = ids & 0xFFFFFFFF, ids >> 32
    new = np.append(True, ids[1:] != ids[:-1])
    rank = np.empty(len(ids), np.int64)
    rank[at] = np.cumsum(new) - 1
    into = (rank[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    g["subword"] = np.bincount(into, own.ravel()).reshape(-1, WIDTH)
    n = np.count_nonzero(counted)
    return {k: (v / n).astype(np.float32) for k, v in g.items()} | {"seen": ids[new]}


def first_weights(size: int) -> dict[str, np.ndarray]:
    """Random weights for a vocabulary of ``size`` subwords, always the same."""
    rng = np.random.default_rng(0)
    shapes = {"subword": (size, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
              "mix": (2 * WIDTH, HIDDEN), "mix_bias": (HIDDEN,), "group": (HIDDEN, GROUPS), "group_bias": (GROUPS,),
              "out": (GROUPS, HIDDEN, GROUP), "out_bias": (GROUPS, GROUP)}
    return {k: rng.normal(0, 0.0 if "bias" in k else 0.3, s).astype(np.float32) for k, s in shapes.items()}


def class_model(weights: dict[str, np.ndarray], near: np.ndarray, begins_word: np.ndarray) -> AttentionModel:
    """A model with classes by the counts of all subwords' neighbours."""
    kind = neighbour_classes(near, begins_word, np.random.default_rng(1))
    counts = near[:, :BUCKETS].sum(1, dtype=np.float64) + 0.1
    return AttentionModel(weights, kind, np.log(counts / np.bincount(kind, counts, CLASSES)[kind]).astype(np.float32))


class Learner:
    """Takes Adam steps from a model's weights over the windows of texts."""

    def __init__(self, model: AttentionModel):
        # All weights but those of subwords lie in one row, and each subword's two means side by side.
        rest = {k: v for k, v in model.weights.items() if k != "subword"}
        self.row, self.kind, self.w = np.concatenate([v.ravel() for v in rest.values()]), model.kind, {"subword": model.weights["subword"].copy()}
        for (k, v), end in zip(rest.items(), np.cumsum([v.size for v in rest.values()])):
            self.w[k] = self.row[end - v.size:end].reshape(v.shape)
        self.means, self.subword_means = np.zeros((2, self.row.size), np.float32), np.zeros((len(self.kind), 2 * WIDTH), np.float32)
        self.times = np.zeros(len(self.kind))
        self.step = self.seen = 0
        self.rng = np.random.default_rng(2)

    def learn(self, ids: np.ndarray, lengths: np.ndarray, passes: int, progress: Callable[[int], float]) -> None:
        """Every window of the texts in each pass; a text's last id ends it.

        ``progress`` gives the part of all learning that is done, from the windows seen.
        """
        places, counted, first = blocks(lengths)
        before = previous(ids, lengths)
        self.times += np.bincount(before, minlength=len(self.times)) * passes
        inputs, wanted, runs = before.take(places), self.kind.take(ids.take(places)), len(places) // RUN
        wanted, counted, first = (a.reshape(runs, -1) for a in (wanted, counted, first))
        for _ in range(passes):
            for some in np.array_split(self.rng.permutation(runs), -(-runs * RUN // BATCH_WINDOWS)):
                now = counted[some]
                g = gradients(self.w, inputs.take(with_blocks_before(some), 0), first[some].ravel(), wanted[some].ravel(), now.ravel())
                self._move(g, RATE * min(1.0, 2 * (1 - progress(self.seen)) + 0.02))
                self.seen += np.count_nonzero(now[:, ::SCORED])

    def _move(self, g: dict[str, np.ndarray], rate: float) -> None:
        self.step += 1
        w, seen = self.w, g["seen"]
        size = np.float32(rate * np.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step))

        def change(mean: np.ndarray, square: np.ndarray, by: np.ndarray) -> np.ndarray:
            mean += (by - mean) * np.float32(0.1)
            square += (by * by - square) * np.float32(0.01)
            return mean * size / (np.sqrt(square) + np.float32(1e-8))

        self.row -= change(*self.means, np.concatenate([g[k].ravel() for k in w if k != "subword"]))
        means = self.subword_means.take(seen, 0)
        w["subword"][seen] = w["subword"].take(seen, 0) - change(means[:, :WIDTH], means[:, WIDTH:], g["subword"])
        self.subword_means[seen] = means
        # Hidden values lie between -1 and 1, so no class's sum can overflow its exponential.
        for k in ("group", "out"):
            w[k] *= np.minimum(1, 70 / np.maximum(np.abs(w[k]).sum(-2, keepdims=True), 1e-6))
            np.clip(w[k + "_bias"], -15, 15, out=w[k + "_bias"])

    def learned(self) -> Means:
        subword = np.where(self.times[:, None] > 0, self.w["subword"], 0)
        return Means(self.seen, self.times.astype(np.float32), subword.astype(np.float16), self.row)


def previous(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What stands before each id; a text begins after an end."""
    before = np.roll(ids, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = ids[-1] if len(ids) else 0
    return before


def score(model: AttentionModel, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log probability of each id after those before it, that of a word's beginning there)."""
    places, counted, first = blocks(lengths)
    before, kinds = previous(ids, lengths).take(places), model.kind.take(ids.take(places))
    chance, begin = np.zeros(len(ids)), np.zeros(len(ids))
    w = model.weights
    # One product gives the sums over all groups and over those that begin words.
    sums = np.stack([np.ones(GROUPS), np.arange(GROUPS) < GROUPS // 2], 1).astype(np.float32)
    for lo in range(0, len(places), BATCH_WINDOWS):
        some = slice(lo, min(lo + BATCH_WINDOWS, len(places)))
        inputs = before.take(with_blocks_before(np.arange(lo // RUN, some.stop // RUN)), 0)
        order, slices = by_group(kinds[some].ravel())
        group, out = class_scores(w, context(w, inputs, first[some])[-1].reshape(-1, HIDDEN).take(order, 0), slices)
        kind, place = kinds[some].take(order), np.arange(len(order))
        own = group.take(place * GROUPS + kind // GROUP) + out.take(place * GROUP + kind % GROUP)
        both = np.log(product(np.exp(group, out=group), sums))
        real = counted[some].take(order)
        here = places[some].take(order)[real]
        chance[here] = (own - both[:, 0] - np.log(summed(np.exp(out, out=out), 1)[:, 0]))[real]
        begin[here] = (both[:, 1] - both[:, 0])[real]
    return chance + model.within[ids], begin
