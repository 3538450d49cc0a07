"""Masked pseudo-likelihood of documents.

A small network predicts each word from the two words on either side.  The sum of
these conditional log-probabilities scores a document: it is low for text unlike the corpus.

A word is predicted in two steps, its class and then the word within the class.  The
most frequent words are classes of their own; others share classes with words about as frequent.
Every word is counted over the whole corpus, and the vocabulary grows with the number of
distinct words.  The network is trained in numpy on
all of it too: every task starts from the same parameters and learns from its documents,
and the results are averaged by number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_panel.llm.frames import store
from forecast_panel.llm.text import lower_ascii_table, word_slices

#: Classes, and how many of them are single words.
CLASSES, SINGLE = 256, 192
#: Entries of the largest vocabulary, which takes each task 40 MB.  Of more words than that, some share an entry.
MOST_WORDS = 1 << 23
#: Places of the words that predict, relative to the predicted one.
PLACES = (-2, -1, 1, 2)
HIDDEN, BATCH, RATE, ROUNDS = 16, 4096, 0.1, 1

_LOWER = lower_ascii_table()
Parameters = dict[str, np.ndarray]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in word_slices(batch.column(0)):
            found, number = np.unique(words.hashes(_LOWER).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(number)], ["word", "number"])


class Vocabulary:
    """Class of each word and log-probability of the word within it, from corpus counts.

    A word's entry is given by the low bits of its hash; ``counts`` has a power of two of them.
    """

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        rest = counts[order[SINGLE:]]
        # Classes of equal weight, from frequent to rare words.
        share = (np.cumsum(rest) - rest / 2) / max(1, rest.sum())
        self.classes = np.empty(len(counts), np.uint8)
        self.classes[order[:SINGLE]] = np.arange(SINGLE)
        self.classes[order[SINGLE:]] = np.minimum(SINGLE + share * (CLASSES - SINGLE), CLASSES - 1)
        self.sizes = np.bincount(self.classes, weights=counts, minlength=CLASSES)
        self.within = (np.log(np.maximum(counts, 1)) - np.log(np.maximum(self.sizes, 1))[self.classes]).astype(np.float32)

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.classes) - 1)).astype(np.int64)


def count_words(texts: DataFrame, most: int = MOST_WORDS) -> np.ndarray:
    """How often the words of each vocabulary entry occur, with at least four entries for each distinct word up to ``most``."""
    words = store(texts.mapInArrow(_count, "word long, number long").groupBy("word").agg(F.sum("number").alias("number")))
    counts = np.zeros(min(most, max(2 * CLASSES, 1 << (4 * words.count()).bit_length())))
    entry = F.col("word").bitwiseAND(F.lit(len(counts) - 1)).cast("int").alias("entry")
    found = words.groupBy(entry).agg(F.sum("number").alias("number")).toArrow()
    counts[found.column("entry").to_numpy()] = found.column("number").to_numpy()
    return counts


def start_parameters(vocabulary: Vocabulary) -> Parameters:
    draw = np.random.default_rng(0).normal
    return {
        "context": draw(0, 0.1, (len(PLACES), CLASSES + 1, HIDDEN)).astype(np.float32),
        "output": draw(0, 0.1, (HIDDEN, CLASSES)).astype(np.float32),
        "bias": np.log((vocabulary.sizes + 1) / (vocabulary.sizes.sum() + CLASSES)).astype(np.float32),
    }


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Classes around each word; places outside its document have a class of their own."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.arange(len(classes))[:, None] + np.array(PLACES)
    inside = np.clip(at, 0, max(0, len(classes) - 1))
    return np.where((at == inside) & (owner[inside] == owner[:, None]), classes[inside], CLASSES)


def _predict(p: Parameters, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hidden values, class scores, their exponentials and the sums of those."""
    hidden = np.tanh(sum(p["context"][k][context[:, k]] for k in range(len(PLACES))))
    scores = hidden @ p["output"] + p["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    weights = np.exp(scores)
    return hidden, scores, weights, weights.sum(axis=1)


def learn(p: Parameters, squares: Parameters, context: np.ndarray, target: np.ndarray) -> None:
    """One step with a rate that falls for parameters that have moved much."""
    hidden, _, error, total = _predict(p, context)
    error /= (total * len(target))[:, None]
    error[np.arange(len(target)), target] -= np.float32(1 / len(target))
    back = (error @ p["output"].T) * (1 - hidden * hidden)
    grad = {"output": hidden.T @ error, "bias": error.sum(axis=0), "context": np.zeros_like(p["context"])}
    for k in range(len(PLACES)):
        order = np.argsort(context[:, k], kind="stable")
        heads = np.flatnonzero(np.r_[True, np.diff(context[order, k]) != 0])
        grad["context"][k][context[order[heads], k]] = np.add.reduceat(back[order], heads)
    for name, g in grad.items():
        squares[name] += g * g
        p[name] -= RATE * g / (np.sqrt(squares[name]) + 1e-6)


def _train(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, parameters: Parameters) -> Iterator[pa.RecordBatch]:
    p = {k: v.copy() for k, v in parameters.items()}
    squares, seen = {k: np.zeros_like(v) for k, v in p.items()}, 0
    for batch in batches:
        for _, _, words in word_slices(batch.column(0)):
            classes = vocabulary.classes[vocabulary.entries(words.hashes(_LOWER))].astype(np.int64)
            context = _contexts(classes, words.bounds)
            for first in range(0, len(classes), BATCH):
                learn(p, squares, context[first : first + BATCH], classes[first : first + BATCH])
            seen += len(classes)
    values = np.concatenate([v.ravel() for v in p.values()]).astype(np.float64)
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), seen))], ["place", "value", "words"])


def _score(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, parameters: Parameters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, words in word_slices(batch.column(1)):
            entries = vocabulary.entries(words.hashes(_LOWER))
            classes = vocabulary.classes[entries].astype(np.int64)
            context, found = _contexts(classes, words.bounds), vocabulary.within[entries].astype(np.float64)
            for i in range(0, len(classes), BATCH):
                part = classes[i : i + BATCH]
                _, scores, _, total = _predict(parameters, context[i : i + BATCH])
                found[i : i + BATCH] += scores[np.arange(len(part)), part] - np.log(total)
            sums = np.r_[0, np.cumsum(found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(np.diff(words.bounds)), pa.array(sums[words.bounds[1:]] - sums[words.bounds[:-1]])],
                ["id", "n_words", "log_likelihood"],
            )


def masked_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, log_likelihood, per_word) for every row of ``docs``.

    ``log_likelihood`` sums the log-probability of each word given those around it;
    it is 0, and ``per_word`` null, for texts without words, null ones included.  Repeated rows
    are each returned and each count in training.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    vocabulary = Vocabulary(count_words(texts))
    parameters = start_parameters(vocabulary)
    for _ in range(ROUNDS):
        trained = texts.mapInArrow(partial(_train, vocabulary=vocabulary, parameters=parameters), "place long, value double, words long")
        rows = trained.groupBy("place").agg((F.sum("value") / F.sum("words")).alias("value")).collect()
        if rows:
            values = np.zeros(len(rows), np.float32)
            values[[r["place"] for r in rows]] = [r["value"] for r in rows]
            cuts = np.cumsum([v.size for v in parameters.values()])[:-1]
            parameters = {k: part.reshape(v.shape) for (k, v), part in zip(parameters.items(), np.split(values, cuts), strict=True)}
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(partial(_score, vocabulary=vocabulary, parameters=parameters), f"id {kind}, n_words long, log_likelihood double")
        .select(F.col("id").alias(id_col), "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word"))
    )
