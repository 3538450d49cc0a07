"""Quality scores learnt from invented texts."""

from __future__ import annotations

import numpy as np
import pytest

from forecast_panel.llm.labelled import labelled_sample
from forecast_panel.llm.quality_classifier import BUCKETS, descend, fit_quality


def _texts(number):
    """Odd rows are good; even ones are full of symbols, or repeat a few words."""
    draw = np.random.default_rng(4)
    words = lambda kinds, n: [f"w{i}" for i in draw.integers(0, kinds, n)]
    make = [lambda: " ".join(w + "$$$" for w in words(900, 40)), lambda: " ".join(words(900, 60)), lambda: " ".join(words(3, 60)), lambda: " ".join(words(900, 30))]
    return [make[i % 4]() for i in range(number)]


def test_held_out_texts_are_told_apart(spark):
    texts = _texts(800)
    rows = [*enumerate(texts), (800, None), (801, ""), (802, " \n\t"), (803, "w1 " * 1_200_000), (1, texts[1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(500)], "doc_id long, quality int")
    score = fit_quality(docs, labels)
    found = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(500, 800)]) > 0.97
    assert found[800] == found[801] == found[802] == 0 and found[803] < 0.5


def test_one_class_alone_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r[0] for r in docs.select(fit_quality(docs, labels)("text")).collect()} == {0.5}
    assert docs.where("false").select(fit_quality(docs.where("false"), labels)("text")).collect() == []


def test_sample_is_bounded_and_leaves_doubtful_ids_out(spark):
    rows = [(i, f"text {i}") for i in range(40)] + [(0, "text 0")] * 30 + [(50, "x" * 200), (51, ""), (52, None), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(60)), (3, 0), (5, None), (5, 1), (None, 1)], "doc_id long, toxic int")
    texts, answers = labelled_sample(docs, labels, "toxic", 100, 100)
    assert sorted(texts) == sorted(f"text {i}" for i in range(40) if i != 3)
    assert all(int(t.split()[1]) % 2 == y for t, y in zip(texts, answers))
    assert np.bincount(labelled_sample(docs, labels, "toxic", 7, 100)[1]).tolist() == [7, 7]


@pytest.mark.parametrize("seed", [0, 1])
def test_dual_solution_is_optimal(seed):
    """No other weights have a smaller loss: small changes in any direction raise it."""
    draw = np.random.default_rng(seed)
    x, sign = draw.normal(size=(40, 5)), draw.choice([-1, 1], 40)
    rows, columns = (a.ravel() for a in np.indices(x.shape))
    found = descend(rows, columns, x.ravel(), sign, np.full(40, 0.5), passes=500)
    assert found.shape == (BUCKETS,) and not found[5:].any()
    loss = lambda w: w @ w / 2 + 0.5 * np.maximum(0, 1 - sign * (x @ w)).sum()
    assert all(loss(found[:5]) <= loss(found[:5] + step) + 1e-3 for step in draw.normal(scale=0.05, size=(200, 5)))
