"""Quality of texts by a naive Bayes support vector machine over n-gram indicators.

A text is the set of its n-grams: runs of three bytes, words, pairs of words, and runs of three
``echoes``.  A word's echo tells how many words ago it last stood, in powers of two, so that
repetitive texts share n-grams whatever their words are.  Every n-gram that occurs is worth the
logarithm of how much more often good texts have it than bad ones; a linear
classifier with hinge loss is then fitted to these values by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.labelled import labelled_sample
from forecast_panel.llm.text import Words, mix, window_hashes, word_slices

#: Table rows that n-grams are hashed to.
BUCKETS = 1 << 20
#: Labelled texts of each class that are sampled for training, and their largest length in characters.
TRAINING_TEXTS, TRAINING_CHARS = 2000, 20_000
#: Upper bound of a training text's weight; most passes over the training texts.
COST, PASSES = 1.0, 20
#: How fast scores leave 0.5 on either side of the border between the classes.
STEEPNESS = 3.0


def _echoes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of binary digits of the distance to its last occurrence in the text; 0 if new."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, text))
    again = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    found = np.zeros(len(words), np.uint64)
    found[order[1:][again]] = np.frexp(np.diff(order)[again])[1]
    return found


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def ngram_sets(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram that occurs in a text, once each and in order; text i is data[at[i]:at[i + 1]]."""
    keys = []

    def add(text: np.ndarray, grams: np.ndarray) -> None:
        keys.append(text.astype(np.uint64) * np.uint64(BUCKETS) + mix(grams) % np.uint64(BUCKETS))

    data, owner = words.data.astype(np.uint64), np.repeat(np.arange(len(at) - 1), np.diff(at))
    whole = np.flatnonzero(owner[2:] == owner[:-2])
    add(owner[whole], (data[whole] << np.uint64(16)) | (data[whole + 1] << np.uint64(8)) | data[whole + 2])
    hashes, owner = words.hashes(), np.repeat(np.arange(len(at) - 1), np.diff(words.bounds))
    for values, size in ((hashes, 1), (hashes, 2), (_echoes(hashes, words.bounds) + np.uint64(1), 3)):
        grams, start = window_hashes(values, words.bounds, size)
        add(owner[start], grams + np.uint64(size))
    found = _distinct(np.concatenate(keys)).astype(np.int64)
    return found // BUCKETS, found % BUCKETS


def text_ngrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row within them, bucket) of all n-grams, slice by slice; null is empty."""
    at = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))]
    for first, end, words in word_slices(column):
        yield first, end, *ngram_sets(words, at[first : end + 1] - at[first])


def descend(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, sign: np.ndarray, cost: np.ndarray, passes: int = PASSES, seed: int = 0) -> np.ndarray:
    """Weights of a linear classifier with hinge loss, by dual coordinate descent.

    Text i, of class sign[i] (1 or -1), has values[k] in columns[k] for each k with
    rows[k] = i; rows are in order.  Each step solves for one text's
    multiplier, between 0 and cost[i], with all others fixed.
    """
    weights, share = np.zeros(BUCKETS), np.zeros(len(sign))
    bounds = np.searchsorted(rows, np.arange(len(sign) + 1))
    length = np.bincount(rows, values**2, len(sign))
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in draw.permutation(np.flatnonzero(length)):
            part = slice(bounds[i], bounds[i + 1])
            slope = sign[i] * (weights[columns[part]] @ values[part]) - 1
            step = np.clip(share[i] - slope / length[i], 0, cost[i]) - share[i]
            if step:
                share[i] += step
                weights[columns[part]] += step * sign[i] * values[part]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


class QualityClassifier:
    """Worth of each n-gram and its weight in the score."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        parts = [(first + row, bucket) for first, _, row, bucket in text_ngrams(pa.array(texts, pa.string()))]
        rows, columns = (np.concatenate(part) for part in zip(*parts))
        seen = [np.bincount(columns[labels[rows] == y], minlength=BUCKETS) + 1 for y in (0, 1)]
        self.worth = (np.log(seen[1] / np.sum(labels == 1)) - np.log(seen[0] / np.sum(labels == 0))).astype(np.float32)
        values = self.worth[columns].astype(np.float64)
        length = np.sqrt(np.bincount(rows, values**2, len(texts)))
        values /= np.maximum(length, 1e-12)[rows]
        weights = descend(rows, columns, values, np.where(labels == 1, 1, -1), np.full(len(texts), COST))
        self.weight = (weights * self.worth).astype(np.float32)

    def score(self, column: pa.Array) -> np.ndarray:
        """Between 0 and 1, and higher for better texts; 0 for texts that are null, empty or nothing but space."""
        found = np.zeros(len(column))
        for first, end, row, bucket in text_ngrams(column):
            length = np.sqrt(np.bincount(row, self.worth[bucket] ** 2, end - first))
            found[first:end] = np.bincount(row, self.weight[bucket], end - first) / np.maximum(length, 1e-12)
        blank = pc.fill_null(pc.equal(pc.binary_length(pc.ascii_trim_whitespace(column)), 0), True)
        return np.where(blank.to_numpy(zero_copy_only=False), 0.0, 1 / (1 + np.exp(-STEEPNESS * found)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Callable[[str], Column]:
    """A column function that scores texts, learnt from a bounded sample of the labelled rows.

    At most ``TRAINING_TEXTS`` texts of each label are drawn, of up to ``TRAINING_CHARS`` characters;
    ids that are null or labelled both ways are left out.  If a label has no text, the score is 0.5 everywhere.
    Scores depend on the text alone, so repeated rows get equal ones; null and empty texts get 0.
    """
    texts, answers = labelled_sample(docs, labels, label_col, TRAINING_TEXTS, TRAINING_CHARS, id_col, text_col)
    if len(np.unique(answers)) < 2:
        return lambda text: F.lit(0.5)
    model = QualityClassifier(texts, answers)

    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text), pa.float64())

    return F.arrow_udf(score, "double")
