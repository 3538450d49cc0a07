"""Quantiles answered from stored monthly summaries, against the values themselves."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from forecast_panel.operators.distribution import monthly_summaries, value_quantiles
from forecast_panel.plans import inputs, insights
from tests.conftest import data_root


def _expected(panel, first, last):
    values = {}
    for r in panel.filter("kind = 'forecast' AND value IS NOT NULL").collect():
        if first <= r["vintage"] <= last:
            key = (r["institution"], r["vintage"], r["target_year"], r["indicator"])
            values[key] = max(r["value"], values.get(key, r["value"]))
    slices = defaultdict(list)
    for (_, _, year, indicator), value in values.items():
        slices[indicator, year].append(value)
    return slices


def test_any_range_is_answered_from_the_stored_table(spark, tmp_path):
    folder, table = os.path.join(data_root(), "sf0.01"), str(tmp_path / "summaries")
    insights.store_value_distribution(spark, folder, table)
    for first, last in ((dt.date(2000, 1, 1), dt.date(2030, 12, 31)), (dt.date(2010, 3, 1), dt.date(2012, 5, 31))):
        found = insights.value_distribution(spark, table, first, last.replace(day=1)).collect()
        expected = _expected(inputs.panel(spark, folder), first, last)
        assert {(r["indicator"], r["target_year"]): r["n"] for r in found} == {k: len(v) for k, v in expected.items()}
        for r in found:
            values = expected[r["indicator"], r["target_year"]]
            for p in (10, 50, 90):
                q = r[f"p{p}"]
                assert q in values
                assert sum(v < q for v in values) / len(values) <= p / 100 + 0.01
                assert sum(v <= q for v in values) / len(values) >= p / 100 - 0.01
    assert insights.value_distribution(spark, table, dt.date(1990, 1, 1), dt.date(1991, 1, 1)).collect() == []


def test_no_values_no_summaries(spark):
    from tests.panel_cases import clean_panel

    assert value_quantiles(monthly_summaries(clean_panel(spark).filter("false"))).collect() == []
