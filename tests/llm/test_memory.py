"""Memory that steps over whole texts need at once, whatever the size of the batch."""

from __future__ import annotations

import re
import tracemalloc
from collections.abc import Callable, Iterator
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from forecast_panel.llm.frames import on_batches
from forecast_panel.llm.ngram_join import ngram_sets
from forecast_panel.llm.text import word_slices
from forecast_panel.llm.toxicity import word_inputs


def _peak_mb(step: Callable[[], None]) -> float:
    tracemalloc.start()
    try:
        step()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    numbers = np.random.default_rng(0).integers(0, 50_000, (2000, 300))
    return pa.array([" ".join(f"word{n}" for n in row) for row in numbers])


def test_ngram_sets_hash_little_text_at_once(texts):
    def step():
        assert sum(len(keys) for _, _, _, keys in ngram_sets(texts, 5)) == len(texts)

    assert _peak_mb(step) < 30


def test_network_inputs_hash_little_text_at_once(texts):
    def step():
        assert sum(len(word_inputs(words)) - 1 for _, _, words in word_slices(texts)) == 300 * len(texts)

    assert _peak_mb(step) < 30


def _own_mb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024


def _kept_mb() -> int:
    """What this process still has of 120 MB that a step took and freed, all but the newest part."""
    newest = []

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.ones(8000) for _ in range(2000)]
        newest.append(parts[-1])
        yield from batches

    before = _own_mb()
    assert list(on_batches(step)(iter([]))) == []
    return _own_mb() - before


def test_workers_give_freed_memory_back_after_a_step():
    with get_context("spawn").Pool(1) as pool:
        assert pool.apply(_kept_mb) < 30
