"""Rearranged texts against plain Python, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from forecast_panel.llm import fill_in_middle as module
from forecast_panel.llm.fill_in_middle import compress_texts, fill_in_middle, frame_texts, text_digests

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
PARTS = ["a", "é", "日本", " ", "  ", "\n", "\x0b", "x" * 30, "<P", "🙂", "\x1c", "\xa0"]


def _expected(doc_id, text, rate):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("frame_bytes", "rate"), [(40, 100), (64 << 10, 50)])
def test_equals_plain_python(spark, monkeypatch, frame_bytes, rate):
    monkeypatch.setattr(module, "FRAME_BYTES", frame_bytes)
    draw = random.Random(3)
    texts = [None, "", " \n", "a", "b ", "with <S> inside", "word " * 600_000, "x" * 3_000_000]
    texts += ["".join(draw.choices(PARTS, k=draw.randint(0, 150))) for _ in range(400)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, texts[10], None, None)]
    # "compress_texts" runs in workers, which see the changed frame size only through this wrapper.
    monkeypatch.setattr(module, "compress_texts", _with_frames(frame_bytes))
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, frames string").drop("frames")
    cut = fill_in_middle(frame_texts(docs.drop("cut")), rate=rate).withColumn("digest", text_digests("cut.output", "cut.form"))
    found = sorted((tuple(r) for r in cut.select("doc_id", "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars", "digest.*").collect()), key=str)
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    expected = [(i, *e[:4], sha(e[4]), sha(t)) for i, t, *_ in rows for e in [_expected(i, t, rate)]]
    assert found == sorted(expected, key=str)


def _with_frames(size):
    def run(column):
        module.FRAME_BYTES = size
        return compress_texts(column)

    return run


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(frame_texts(empty)).select("cut.*").collect() == []
