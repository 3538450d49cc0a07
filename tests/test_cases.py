"""Hand-worked cases: a small clean panel whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecast_panel.operators import insights, latest, realised, scoring
from tests.panel_cases import catalog, clean_panel, roster

D = dt.date


def by_key(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_scoring_with_a_gap_year(spark):
    quarters = []
    for year, n, value in [(2021, 4, 100.0), (2022, 3, 110.0), (2023, 4, 125.0), (2024, 4, 128.125), (2025, 4, 133.25), (2026, 2, 140.0)]:
        quarters += [("gdp_growth", D(year, 1 + 3 * q, 1), value) for q in range(n)]
    outturns = spark.createDataFrame(quarters, "indicator string, period date, value double")
    growth = {r["year"]: (r["prev_year"], round(r["growth"], 9)) for r in scoring.annual_growth(outturns).collect()}
    assert growth == {2023: (2021, 25.0), 2024: (2023, 2.5), 2025: (2024, 4.0)}
    scored = scoring.outturn_scoring(latest.latest_vintage(clean_panel(spark)), scoring.annual_growth(outturns))
    acc = by_key(scoring.forecast_accuracy(scored).collect(), "institution")
    assert (round(acc["A"]["mean_error"], 9), round(acc["A"]["mean_abs_error"], 9)) == (-0.75, 0.75)
    assert (round(acc["B"]["mean_error"], 9), round(acc["B"]["mean_abs_error"], 9)) == (-0.75, 1.75)
    assert "Z" not in acc
    grades = by_key(scored.collect(), "institution", "target_year")
    assert grades[("B", 2024)]["grade"] == "optimistic"
    assert grades[("A", 2025)]["grade"] == "pessimistic"
    assert grades[("Z", 2024)]["grade"] is None


@pytest.mark.parametrize(
    "error, severity, grade",
    [(None, None, None), (0.03, 0.00825, None), (-0.1, 0.0275, "pessimistic"), (5.0, 0.55, "optimistic")],
)
def test_error_grade(spark, error, severity, grade):
    df = spark.createDataFrame([("A", 2024, error)], "institution string, target_year int, error double")
    row = scoring.error_grade(df).first()
    assert (None if row["severity"] is None else round(row["severity"], 6)) == severity
    assert row["grade"] == grade


def test_snapshot_slice(spark):
    rows = latest.snapshot_slice(latest.latest_vintage(clean_panel(spark)), [2025], "gdp_growth").collect()
    assert sorted((r["institution"], r["value"]) for r in rows) == [("A", 3.0), ("B", 1.5)]


def test_briefing_of_a_picked_slice(spark):
    found = insights.slice_briefing(clean_panel(spark), catalog(spark), "gdp_growth", 2024).collect()
    assert [tuple(r) for r in found] == [("gdp_growth", 2024, "Output growth", 3, 2.75, 2.75, 1.5, "A", "B", 0, 2, -0.25)]
    assert insights.slice_briefing(clean_panel(spark), catalog(spark), "unknown").count() == 0


def test_weights_are_worked_out_once_a_year(spark):
    rows = spark.createDataFrame([("2020-02-01", "2022-04-01")], "month string, until string").select(*(F.col(c).cast("date") for c in ("month", "until")))
    parts = realised._by_known_year(rows).select("known", F.col("month").cast("string"), F.col("until").cast("string"))
    assert sorted(map(tuple, parts.collect())) == [
        (2018, "2020-02-01", "2020-03-01"),
        (2019, "2020-04-01", "2021-03-01"),
        (2020, "2021-04-01", "2022-03-01"),
        (2021, "2022-04-01", "2022-04-01"),
    ]
