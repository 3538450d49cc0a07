"""Consensus intervals against all possible draws, and quarterly paths against their definition."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import numpy as np
import pytest
from forecast_panel.operators.paths import quarterly_paths
from forecast_panel.operators.uncertainty import _close_together, mean_interval
from forecast_panel.sources.panel import panel_load
from tests.panel_cases import raw_frame


@pytest.mark.parametrize("values", [[1.0, 2.0], [1.0, 1.0, 5.0], [0.5, 2.0, 2.25, 3.0], [1.0, 1.5, 2.0, 2.5, 45000.0], [3.0, 3.0, 3.0, 3.0, 3.0, 4.0]])
def test_interval_fits_all_possible_draws(values):
    n = len(values)
    means = np.array([sum(draw) / n for draw in itertools.product(values, repeat=n)])
    counts = Counter(values)
    low, high = mean_interval(np.array(sorted(counts)), np.array([counts[v] for v in sorted(counts)]))
    assert (means <= low + 1e-9).mean() >= 0.01 and (means < low - 1e-9).mean() <= 0.04
    assert (means >= high - 1e-9).mean() >= 0.01 and (means > high + 1e-9).mean() <= 0.04


def test_many_equal_values_are_drawn_by_count():
    low, high = mean_interval(np.array([0.0, 1.0]), np.array([5000, 5000]))
    assert abs(low - (0.5 - 1.96 * 0.005)) < 1e-3 and abs(high - (0.5 + 1.96 * 0.005)) < 1e-3


def _quarter(number: int) -> dt.date:
    return dt.date(number // 4, number % 4 * 3 + 1, 1)


@pytest.mark.parametrize("last", [4 * 2024 + 1, 4 * 2023 + 3])
def test_paths_are_the_smoothest_with_the_forecast_totals(spark, last):
    # Made-up levels and forecasts; B lacks the year after next, C the first year.
    known = {q: 100 + 0.7 * (q - 4 * 2022) + (3, -1, 0, 2)[q % 4] for q in range(4 * 2022, last + 1)}
    growth = {"A": {2024: 2.5, 2025: -1.0, 2026: 3.0}, "B": {2024: 40.0, 2026: 1.0}, "C": {2025: 2.0}}
    rows = [(who, None, "2024-04-01", None, str(year), None, "gdp_growth", str(value), None, None, None) for who, years in growth.items() for year, value in years.items()]
    outturns = spark.createDataFrame([("gdp_growth", _quarter(q), float(level)) for q, level in known.items()], "indicator string, period date, value double")
    found = quarterly_paths(panel_load(raw_frame(spark, rows)), outturns).collect()
    paths = {who: {r["quarter"].year * 4 + r["quarter"].month // 3: r for r in found if r["institution"] == who} for who in growth}
    assert [sorted(paths[who]) for who in "ABC"] == [list(range(last + 1, 4 * 2027)), list(range(last + 1, 4 * 2025)), []]
    for who in "AB":
        levels = known | {q: r["level"] for q, r in paths[who].items()}
        for year in {q // 4 for q in paths[who]}:
            total, before = (sum(levels[4 * y + i] for i in range(4)) for y in (year, year - 1))
            assert total == pytest.approx(before * (1 + growth[who][year] / 100))

        def roughness(x):
            change = {q: x[q] - x[q - 4] for q in range(last, max(x) + 1)}
            return sum((change[q] - change[q - 1]) ** 2 for q in paths[who])

        for q, other in itertools.permutations(paths[who], 2):
            if q // 4 == other // 4:
                assert roughness(levels | {q: levels[q] + 0.01, other: levels[other] - 0.01}) >= roughness(levels)
        assert all(r["growth"] == pytest.approx(100 * (r["level"] / levels[q - 4] - 1)) for q, r in paths[who].items())
    gap = outturns.filter(outturns["period"] != _quarter(last - 1))
    assert quarterly_paths(panel_load(raw_frame(spark, rows)), gap).count() == 0


def test_interval_of_very_many_values():
    # Made-up values: a wide bulk, whose sum is as good as normal, and a few that were typed without their decimal point.
    values = np.unique(np.r_[np.linspace(0, 10, 300_001), 5000.0])
    counts = np.full(len(values), 3)
    assert (~_close_together(values, counts)).sum() <= 1
    low, high = mean_interval(values, counts)
    mean, spread = np.average(values), np.std(values) / np.sqrt(counts.sum())
    assert mean - 3 * spread < low < mean - spread and mean + spread < high < mean + 3 * spread
