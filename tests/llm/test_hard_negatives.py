"""Hard negatives against all scores; the curve and the bounds that the search rests on."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecast_panel.llm import hard_negatives
from forecast_panel.llm.hard_negatives import mine_hard_negatives, score_bounds, scores
from forecast_panel.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<double>, label string, score string, block int"


def _expected(rows, anchor, positives=5, negatives=5):
    """All scores, row by row, in Python integers."""
    whole = {}
    for i, vector, label, *_ in sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None), key=lambda r: r[0]):
        if all(x is not None and np.isfinite(x) for x in vector):
            whole.setdefault(i, (label, [int(np.floor(256 * x)) for x in vector]))
    found = []
    for a in filter(anchor, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if whole[i][0] == whole[a][0]][:positives]:
            fitting = [i for i in best if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def _rows(number=600, dims=6):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, dims))
    vectors = centres[draw.integers(12, size=number)] + draw.normal(scale=0.2, size=(number, dims))
    return [(i, v.tolist(), f"l{draw.integers(4)}", "x", 1) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block_rows", [7, 512])
def test_equal_to_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rows = _rows()
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0], rows[0][1], rows[0][1], rows[0][1]]
    rows += [(600 + i, v, "l0", None, None) for i, v in enumerate(odd)]
    rows += [(700, rows[3][1], None, None, None), (None, rows[3][1], "l1", None, None), rows[10], rows[10], (701, [0.5] * 6, "alone", None, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, lambda i: i % 10 == 0)


def test_many_packs_and_pages(spark, monkeypatch):
    for name, size in {"BLOCK_ROWS": 16, "PAGE_ROWS": 64, "PACK_ROWS": 50, "CHOICE_PAGES": 3, "SLICE_ROWS": 20}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = _rows()
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True))
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, lambda i: True)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    assert mine_hard_negatives(spark.createDataFrame(_rows(20), SCHEMA), F.lit(None).cast("boolean")).collect() == []


def test_curve_visits_every_cell_in_single_steps():
    for axes, bits in ((2, 4), (3, 3), (5, 2), (8, 1)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = hilbert_keys(cells, bits).astype(int)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_and_leave_far_blocks_out():
    draw = np.random.default_rng(1)
    block = draw.integers(90, 110, (50, 8))
    anchors = draw.integers(-100, 100, (40, 8))
    low, high = score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    exact = scores(anchors, block)
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low < 0.3 * np.abs(anchors).sum(axis=1)[:, None] * 100).all()


def test_scores_are_exact_for_large_numbers():
    a = np.array([[2**31 + 1, -(2**30)], [2**62, 2**62]])
    exact = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in a] for p in a]
    assert scores(a, a).tolist() == [[max(-(2**63), min(2**63 - 1, x)) for x in row] for row in exact]
