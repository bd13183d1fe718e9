"""A small causal self-attention model over subword ids, in numpy.

Each token divides its attention between itself (``query``) and the tokens of a
context window, which it hears by their ``key`` and distance. What it attends to
chooses among ``EXPERTS`` distributions over the next token, so a token costs a
few dozen multiplications however many subwords there are, and probabilities add
up to one.

Every parameter is a ratio of counts: how many tokens each choice accounts for
(expectation maximization). Counts of separate parts of a corpus add up, so all
of it can be learned from in one distributed pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CONTEXT, STRIDE, EXPERTS = 32, 16, 64
#: Windows that are computed together; their arrays fit into a processor's cache.
BATCH = 256
#: Id of the end of a text.
END = 0
#: Training steps between two estimates of the parameters, and the weight of overall frequencies in them.
RENEW, PRIOR = 8, 20
#: Windows in a row that a training step takes from one place.
RUN = 8
_TINY = np.float32(1e-30)
#: Distance between each scored token and each token of its window; negative: still to come.
_DISTANCE = np.arange(CONTEXT - STRIDE, CONTEXT)[:, None] - np.arange(CONTEXT)


def windows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts that lie one after another, text k up to position ``ends[k]``.

    Each window scores ``STRIDE`` positions and sees the ``CONTEXT - STRIDE``
    before them too. Returns the first scored position of each window, and the
    first and last position of its text.
    """
    starts = np.concatenate([[0], ends[:-1]])
    counts = -(-(ends - starts) // STRIDE)
    text = np.repeat(np.arange(len(ends)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[text] + STRIDE * within, starts[text], ends[text]


def summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values (last axis kept) of each."""
    rows, values = rows.ravel(), values.reshape(rows.size, values.shape[-1])
    order = np.argsort(rows, kind="stable")
    rows, values = rows[order], values[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    counts = np.diff(first, append=len(rows))
    sums = values[first]
    # Matrix products add up long runs, and one addition takes the next of all short ones.
    for k in np.flatnonzero(counts > 8).tolist():
        run = values[first[k] : first[k] + counts[k]]
        sums[k] = np.ones(len(run), run.dtype) @ run
    for k in range(1, 8):
        more = np.flatnonzero((counts > k) & (counts <= 8))
        sums[more] += values[first[more] + k]
    return rows[first], sums


@dataclass
class Credits:
    """How many tokens each choice of the model accounts for; the last row stands for places outside a text."""

    #: By token: the expert that gave it; the expert it chose as the last token; the expert it chose when heard by a later one.
    given: np.ndarray
    own: np.ndarray
    heard: np.ndarray
    #: By token: how often it listened to its context, and how often it would have been heard by key and distance alone.
    listened: np.ndarray
    offered: np.ndarray
    #: By distance: how often a token was heard, and would have been.
    distance: np.ndarray

    @staticmethod
    def none(size: int) -> Credits:
        tables = [np.zeros((size + 1, EXPERTS), np.float32) for _ in range(3)]
        return Credits(*tables, np.zeros(size + 1, np.float32), np.zeros(size + 1, np.float32), np.zeros((2, CONTEXT)))

    def rows(self, count: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens with any credit, ``count`` at a time, and all that each has; -1 stands for the distances."""
        distance = np.zeros((1, 3 * EXPERTS + 2), np.float32)
        distance[0, : 2 * CONTEXT] = self.distance.ravel()
        yield np.array([-1]), distance
        with_credit = np.flatnonzero((self.given.sum(1) > 0) | (self.own.sum(1) > 0))
        for k in range(0, len(with_credit), count):
            seen = with_credit[k : k + count]
            yield seen, np.column_stack([self.given[seen], self.own[seen], self.heard[seen], self.listened[seen], self.offered[seen]])

    @staticmethod
    def of_rows(size: int, tokens: np.ndarray, found: np.ndarray) -> Credits:
        """Credits from the sums of ``rows``."""
        credits = Credits.none(size)
        own = tokens >= 0
        parts = np.split(found[own], [EXPERTS, 2 * EXPERTS, 3 * EXPERTS, 3 * EXPERTS + 1], axis=1)
        for table, part in zip((credits.given, credits.own, credits.heard, credits.listened[:, None], credits.offered[:, None]), parts, strict=True):
            table[tokens[own]] = part
        credits.distance += found[~own, : 2 * CONTEXT].sum(0).reshape(2, CONTEXT)
        return credits

    def fade(self, share: float) -> None:
        for values in vars(self).values():
            values *= values.dtype.type(share)


@dataclass
class AttentionModel:
    """Parameters by token (the last row stands for places outside a text) and by distance."""

    query: np.ndarray
    key: np.ndarray
    own: np.ndarray
    value: np.ndarray
    experts: np.ndarray
    by_distance: np.ndarray

    @staticmethod
    def new(tokens: np.ndarray, size: int, seed: int) -> AttentionModel:
        rng = np.random.default_rng(seed)
        counts = np.append(np.bincount(tokens, minlength=size) + 0.1, 0)
        experts = counts[:, None] * rng.gamma(2, 0.5, (size + 1, EXPERTS))
        own, value = rng.gamma(2, 0.5, (2, size + 1, EXPERTS))
        key = np.append(np.ones(size), 0)
        parts = np.full(size + 1, 0.5), key, own / own.sum(1, keepdims=True), value / value.sum(1, keepdims=True), experts / experts.sum(0), np.ones(CONTEXT)
        return AttentionModel(*[p.astype(np.float32) for p in parts])

    def __reduce__(self) -> tuple:
        return AttentionModel, (self.query, self.key, self.own, self.value, self.experts, self.by_distance)

    def __post_init__(self) -> None:
        """Products that every window needs."""
        self.asked = self.query[:, None] * self.own
        self.told = self.key[:, None] * self.value
        self.near = np.where(_DISTANCE >= 0, self.by_distance[np.maximum(_DISTANCE, 0)], np.float32(0))

    def forward(self, inputs: np.ndarray, targets: np.ndarray, first: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> dict[str, np.ndarray]:
        """Attention over a batch of windows (second axis), and the probability of each target."""
        outside = len(self.key) - 1
        seen = first + np.arange(STRIDE - CONTEXT, STRIDE)[:, None]
        inside = (seen >= starts) & (seen < stops)
        seen = np.clip(seen, 0, len(inputs) - 1)
        context = np.where(inside, inputs[seen], outside)
        last, target = context[-STRIDE:], np.where(inside[-STRIDE:], targets[seen[-STRIDE:]], outside)
        told, keys = self.told[context], self.key[context]
        reach = (1 - self.query[last]) / np.maximum(self.near @ keys, _TINY)
        weights = (self.near @ told.reshape(CONTEXT, -1)).reshape(*last.shape, EXPERTS)
        weights *= reach[..., None]
        asked = self.asked[last]
        weights += asked
        likely = self.experts[target]
        p = np.maximum(np.einsum("twe,twe->tw", weights, likely), _TINY)
        return {"context": context, "last": last, "target": target, "asked": asked, "told": told, "keys": keys, "reach": reach, "weights": weights, "likely": likely, "p": p}

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, ends: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
        """Natural log-probability of every target; with ``among``, of any of the tokens marked there, in a second row."""
        marked = None if among is None else among.astype(np.float32) @ self.experts[:-1]
        out = np.zeros((1 if among is None else 2, len(inputs)))
        first, starts, stops = windows(ends)
        for k in range(0, len(first), BATCH):
            part = slice(k, k + BATCH)
            found = self.forward(inputs, targets, first[part], starts[part], stops[part])
            at = first[part] + np.arange(STRIDE)[:, None]
            own = at < stops[part]
            out[0, at[own]] = found["p"][own]
            if among is not None:
                out[1, at[own]] = (found["weights"] @ marked)[own]
        np.log(np.maximum(out, 1e-30), out=out)
        return out[0] if among is None else out

    def credit(self, inputs: np.ndarray, targets: np.ndarray, windows: tuple[np.ndarray, np.ndarray, np.ndarray], credits: Credits) -> None:
        """Add what the tokens of all windows owe to each choice."""
        for k in range(0, len(windows[0]), BATCH):
            first, starts, stops = (w[k : k + BATCH] for w in windows)
            f = self.forward(inputs, targets, first, starts, stops)
            context, last, p = f["context"], f["last"], f["p"][..., None]
            f["weights"] /= p
            rows, sums = summed(f["target"], f["weights"])
            credits.given[rows] += sums * self.experts[rows]

            likely = f["likely"]
            likely /= p
            # Tokens that their context explains, and what they would have heard by key and distance alone.
            listened = (f["target"] < len(self.key) - 1) - np.einsum("twe,twe->tw", f["asked"], likely)
            offers = listened / np.maximum(self.near @ f["keys"], _TINY)
            by_last = np.empty((*last.shape, 2 * EXPERTS + 2), np.float32)
            by_last[..., :EXPERTS] = likely
            by_last[..., -2] = listened
            likely *= f["reach"][..., None]
            likely = likely.reshape(STRIDE, -1)
            heard = np.empty((*context.shape, EXPERTS + 1), np.float32)
            heard[..., :EXPERTS] = (self.near.T @ likely).reshape(*context.shape, EXPERTS)
            heard[..., EXPERTS] = self.near.T @ offers
            # What a window hears of the one before it joins what that one hears of itself.
            after = np.flatnonzero((np.diff(first) == STRIDE) & (np.diff(starts) == 0)) + 1
            heard[-STRIDE:, after - 1] += heard[:-STRIDE, after]
            by_last[..., EXPERTS:-2] = heard[-STRIDE:, :, :EXPERTS]
            by_last[..., -1] = heard[-STRIDE:, :, EXPERTS]
            rows, sums = summed(last, by_last)
            credits.own[rows] += sums[:, :EXPERTS] * self.asked[rows]
            credits.heard[rows] += sums[:, EXPERTS:-2] * self.told[rows]
            credits.listened[rows] += sums[:, -2]
            credits.offered[rows] += sums[:, -1] * self.key[rows]
            alone = first > starts
            alone[after] = False
            rows, sums = summed(context[:-STRIDE, alone], heard[:-STRIDE, alone])
            credits.heard[rows] += sums[:, :EXPERTS] * self.told[rows]
            credits.offered[rows] += sums[:, EXPERTS] * self.key[rows]
            for kind, pairs in enumerate((likely @ f["told"].reshape(CONTEXT, -1).T, offers @ f["keys"].T)):
                credits.distance[kind] += np.bincount(np.maximum(_DISTANCE, 0).ravel(), (self.near * pairs).ravel(), CONTEXT)

    def learn(self, credits: Credits) -> None:
        """Estimate all parameters again from the credits."""
        given = credits.given[:-1]
        seen = given.sum(1) + np.float32(0.1)
        given = given + np.float32(PRIOR) * (seen / seen.sum())[:, None]
        self.experts[:-1] = given / given.sum(0)
        for table, counts in ((self.own, credits.own), (self.value, credits.heard)):
            usual = counts[:-1].sum(0) + np.float32(1e-3)
            counts = counts + usual / usual.sum()
            table[:] = counts / counts.sum(1, keepdims=True)
        own = credits.own.sum(1)
        self.query = (own + 1) / (own + np.maximum(credits.listened, 0) + 2)
        self.key *= (credits.heard.sum(1) + 1) / (credits.offered + 1)
        self.key /= self.key.max()
        self.by_distance *= ((credits.distance[0] + 1) / (credits.distance[1] + 1)).astype(np.float32)
        self.__post_init__()


def train(inputs: np.ndarray, targets: np.ndarray, ends: np.ndarray, size: int, steps: int = 3000, batch: int = 256, seed: int = 1) -> AttentionModel:
    """Fit a model to texts that lie one after another (see ``windows``)."""
    model = AttentionModel.new(targets, size, seed)
    if not len(inputs):
        return model
    rng = np.random.default_rng(seed)
    places = windows(ends)
    credits = Credits.none(size)
    for _ in range(0, steps, RENEW):
        pick = (rng.integers(0, len(places[0]), (batch * RENEW // RUN, 1)) + np.arange(RUN)).ravel() % len(places[0])
        credits.fade(0.995**RENEW)
        model.credit(inputs, targets, tuple(p[pick] for p in places), credits)
        model.learn(credits)
    return model
