"""Toxicity of whole texts by a bidirectional gated recurrent network, trained here in numpy.

The network reads windows of words.  Each word enters by its own hash and by those of its first and
last characters, so unseen forms of known words are recognised.  Both directions are pooled
by attention into one score for the window.  All overlapping windows of a
text are scored, and the highest gives the text's score.

Labels belong to whole texts.  So in training, a toxic text is represented by the
window that the network finds most toxic at that time, and a clean one too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.frames import releasing
from forecast_panel.llm.labelled import labelled_sample
from forecast_panel.llm.text import Words, lower_ascii_table, span_hashes, word_slices

WINDOW, STRIDE = 16, 8
BUCKETS, INPUTS, WIDTH, HIDDEN = 1 << 13, 4, 8, 8
#: Windows scored at once.
CHUNK = 1 << 13
#: Words whose letters are hashed at once.
HASHED_WORDS = 1 << 15
#: Labelled texts of each class that are sampled for training, and their largest length in characters.
TRAINING_TEXTS, TRAINING_CHARS = 1500, 5000
EPOCHS = 12

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = lower_ascii_table()


def word_inputs(words: Words) -> np.ndarray:
    """Table rows of each word: whole, first four and six and last four bytes; a last row stands for no word."""
    rows = np.full((len(words.starts) + 1, INPUTS), BUCKETS, np.int16)
    for first in range(0, len(words.starts), HASHED_WORDS):
        last = min(first + HASHED_WORDS, len(words.starts))
        origin = words.starts[first]
        values = _LOWER[words.data[origin : words.ends[last - 1]]]
        starts, ends = words.starts[first:last] - origin, words.ends[first:last] - origin
        spans = [
            (starts, ends),
            (starts, np.minimum(ends, starts + 4)),
            (starts, np.minimum(ends, starts + 6)),
            (np.maximum(starts, ends - 4), ends),
        ]
        for i, (start, end) in enumerate(spans):
            rows[first:last, i] = span_hashes(values, start, end) % np.uint64(BUCKETS)
    return rows


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, end of text) for all overlapping windows."""
    number = -(-np.maximum(np.diff(bounds) - (WINDOW - STRIDE), np.minimum(np.diff(bounds), 1)) // STRIDE)
    text = np.repeat(np.arange(len(number)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return text, bounds[text] + STRIDE * place, bounds[text + 1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """Parameters, scoring and gradients.  ``gates`` holds, for both directions, update gate and candidate."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.p = {
            "words": draw(0, 0.05, (INPUTS, BUCKETS + 1, WIDTH)),
            "inputs": draw(0, 0.4, (2, WIDTH, 2 * HIDDEN)),
            "gates": draw(0, 0.2, (2, HIDDEN, 2 * HIDDEN)),
            "bias": np.zeros((2, 2 * HIDDEN)),
            "attention": draw(0, 0.3, 2 * HIDDEN),
            "output": draw(0, 0.3, 2 * HIDDEN),
            "offset": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        self.steps, self.scale, self.threshold = 0, 1.0, 0.0

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.p["words"][i][rows[:, i]] for i in range(INPUTS)) * (rows[:, :1] < BUCKETS)

    def forward(self, driven: np.ndarray, at: np.ndarray, real: np.ndarray, learning: bool = False) -> tuple[np.ndarray, dict]:
        """Scores of windows; driven[d] has each word's input to the gates of direction d.

        Only learning needs the gates and states of every step; they are large.
        """
        number = len(at)
        both = np.zeros((WINDOW, number, 2 * HIDDEN), np.float32)
        states = np.zeros((2, WINDOW + 1, number if learning else 0, HIDDEN), np.float32)
        gates = np.zeros((2, WINDOW, number if learning else 0, 2 * HIDDEN), np.float32)
        for d in range(2):
            state = np.zeros((number, HIDDEN), np.float32)
            for k in range(WINDOW):
                t = k if d == 0 else WINDOW - 1 - k
                g = driven[d][at[:, t]] + state @ self.p["gates"][d]
                g[:, :HIDDEN] = _sigmoid(g[:, :HIDDEN]) * real[:, t, None]
                g[:, HIDDEN:] = np.tanh(g[:, HIDDEN:])
                state = state + g[:, :HIDDEN] * (g[:, HIDDEN:] - state)
                both[t, :, d * HIDDEN : (d + 1) * HIDDEN] = state
                if learning:
                    gates[d, k], states[d, k + 1] = g, state
        weight = np.where(real.T, both @ self.p["attention"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        return pooled @ self.p["output"] + self.p["offset"][0], {"states": states, "gates": gates, "both": both, "weight": weight, "pooled": pooled}

    def drive(self, embedded: np.ndarray) -> np.ndarray:
        return np.stack([embedded @ self.p["inputs"][d] + self.p["bias"][d] for d in range(2)])

    def learn(self, rows: np.ndarray, at: np.ndarray, real: np.ndarray, label: np.ndarray, rate: float = 0.01) -> None:
        """One step of gradient descent on the windows at[i] of words ``rows``."""
        used, inverse = np.unique(at, return_inverse=True)
        rows, at = rows[used], inverse.reshape(at.shape)
        embedded = self.embed(rows)
        score, c = self.forward(self.drive(embedded), at, real, learning=True)
        error = ((_sigmoid(score) - label) / len(label)).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        grad["output"], grad["offset"] = error @ c["pooled"], error.sum(keepdims=True)
        d_pooled = error[:, None] * self.p["output"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, c["both"])
        d_weight = c["weight"] * (d_weight - (c["weight"] * d_weight).sum(axis=0))
        grad["attention"] = np.einsum("tn,tnh->h", d_weight, c["both"])
        d_both = c["weight"][:, :, None] * d_pooled + d_weight[:, :, None] * self.p["attention"]
        d_embedded = np.zeros_like(embedded)
        for d in range(2):
            d_state = np.zeros((len(at), HIDDEN), np.float32)
            for k in reversed(range(WINDOW)):
                t = k if d == 0 else WINDOW - 1 - k
                d_state = d_state + d_both[t, :, d * HIDDEN : (d + 1) * HIDDEN]
                before, gate, new = c["states"][d, k], c["gates"][d, k, :, :HIDDEN], c["gates"][d, k, :, HIDDEN:]
                d_gates = np.concatenate([d_state * (new - before) * gate * (1 - gate), d_state * gate * (1 - new * new)], axis=1)
                grad["gates"][d] += before.T @ d_gates
                grad["bias"][d] += d_gates.sum(axis=0)
                grad["inputs"][d] += embedded[at[:, t]].T @ d_gates
                np.add.at(d_embedded, at[:, t], d_gates @ self.p["inputs"][d].T)
                d_state = d_state * (1 - gate) + d_gates @ self.p["gates"][d].T
        for i in range(INPUTS):
            np.add.at(grad["words"][i], rows[:, i], d_embedded)
        self.steps += 1
        for k, g in grad.items():
            first, second = self.moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            self.p[k] -= rate * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6)

    def best_windows(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its highest window score (-inf without words) and that window's words."""
        text, start, end = windows(bounds)
        score = np.empty(len(text), np.float32)
        for first in range(0, len(text), CHUNK):
            chunk = slice(first, first + CHUNK)
            lo, hi = start[first], end[chunk][-1]  # windows are in order, so their words lie together
            driven = self.drive(self.embed(np.concatenate([rows[lo:hi], rows[-1:]])))
            score[chunk] = self.forward(driven, *window_words(start[chunk] - lo, end[chunk] - lo, hi - lo))[0]
        order = np.lexsort((score, text))
        last = np.flatnonzero(np.r_[text[1:] != text[:-1], True][: len(text)])
        best = np.full(len(bounds) - 1, -np.inf)
        best[text[last]] = score[order[last]]
        return best, start[order[last]], end[order[last]]

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without words."""
        parts = [self.best_windows(word_inputs(words), words.bounds)[0] for _, _, words in word_slices(column, _LETTERS)]
        best = np.concatenate(parts) if parts else np.zeros(0)
        return np.where(np.isfinite(best), _sigmoid(self.scale * (best - self.threshold)), 0.0)


def window_words(start: np.ndarray, end: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    at = start[:, None] + np.arange(WINDOW)
    real = at < end[:, None]
    return np.where(real, at, none), real


@releasing
def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> ToxicityNetwork:
    """A network for texts labelled 1 (toxic) or 0."""
    slices = [(word_inputs(words)[:-1], np.diff(words.bounds)) for _, _, words in word_slices(pa.array(texts, pa.string()), _LETTERS)]
    rows = np.concatenate([*(inputs for inputs, _ in slices), np.full((1, INPUTS), BUCKETS, np.int16)])
    bounds = np.r_[0, np.cumsum(np.concatenate([number for _, number in slices]))]
    net, draw = ToxicityNetwork(seed), np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for i in range(INPUTS):  # start from how much more often a word is in toxic texts
        pairs = np.unique(rows[:-1, i].astype(np.int64) * len(texts) + owner)
        seen = [np.bincount(pairs[labels[pairs % len(texts)] == y] // len(texts), minlength=BUCKETS + 1) for y in (0, 1)]
        odds = np.log((seen[1] + 0.5) / (labels.sum() + 1)) - np.log((seen[0] + 0.5) / ((1 - labels).sum() + 1))
        net.p["words"][i][:, 0] = np.clip(odds, -1, 4) * (seen[0] + seen[1] > 1) / 4
    for _ in range(EPOCHS):
        score, start, end = net.best_windows(rows, bounds)
        known = np.flatnonzero(np.isfinite(score))
        label = labels[known]
        text, more, stop = windows(bounds)  # besides, any windows of clean texts
        clean = draw.permutation(np.flatnonzero(labels[text] == 0))[: len(known)]
        start, end = np.r_[start, more[clean]], np.r_[end, stop[clean]]
        label = np.r_[label, np.zeros(len(clean))]
        for part in np.array_split(draw.permutation(len(start)), max(1, len(start) // 128)):
            net.learn(rows, *window_words(start[part], end[part], len(rows) - 1), label[part])
    score = net.best_windows(rows, bounds)[0]
    good, bad = (np.sort(score[np.isfinite(score) & (labels == y)]) for y in (0, 1))
    if len(good) and len(bad):  # halfway between where clean texts end and toxic ones begin
        options = np.unique(np.r_[good, bad])
        options = (options[1:] + options[:-1]) / 2 if len(options) > 1 else options
        wrong = (len(good) - np.searchsorted(good, options)) / len(good) + np.searchsorted(bad, options) / len(bad)
        least = np.flatnonzero(wrong <= wrong.min() + 1e-9)
        net.threshold = float((options[least[0]] + options[least[-1]]) / 2)
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Callable[[str], object]:
    """A column function that scores texts, learnt from a bounded sample of the labelled rows.

    At most ``TRAINING_TEXTS`` texts of each label are drawn, of up to ``TRAINING_CHARS`` characters;
    ids that are null or labelled both ways are left out.  If a label has none, the score is 0 everywhere.
    Scores depend on the text alone, so repeated rows get equal ones; texts that are null or without words get 0.
    """
    texts, answers = labelled_sample(docs, labels, label_col, TRAINING_TEXTS, TRAINING_CHARS, id_col, text_col)
    if len(np.unique(answers)) < 2:
        return lambda text: F.lit(0.0)
    net = train(texts, answers)
    net.moments = {}

    @releasing
    def score(text: pa.Array) -> pa.Array:
        return pa.array(net.score(text), pa.float64())

    return F.arrow_udf(score, "double")
