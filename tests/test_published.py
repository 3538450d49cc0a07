"""Printed projection tables read into panel rows."""

from __future__ import annotations

import datetime as dt

from forecast_panel.sources.published import read_published_tables
from tests.panel_cases import catalog

#: Two tables made up for the test, then a page without a date.
PAGES = (
    "B&amp;C &#9;Institut für 年 \t2024-04-20\n"
    "Indicator\tUnit\t2023\t2024\t2025\n"
    "Output growth\t%\t2.5\t-1.0E-4 (-2.0 to 3.0)\t2.0 to 3.0\n"
    "Policy rate\t%\t\tn/a\n"
    "Output growth\tpct\t1.0\t1.0\t1.0\n"
    "Twice\t%\t1.0\t1.0\t1.0\n"
    "\f\r\nD\t2023-01-01\r\nIndicator\tUnit\t2024.0\tnext\r\nPolicy rate\t%\t4\t5\r\n"
    "\fE\tsoon\nIndicator\tUnit\t2024\nPolicy rate\t%\t4\n\f\n"
)


def test_every_filled_cell_is_a_row(spark, tmp_path):
    (tmp_path / "round.txt").write_bytes(PAGES.encode())
    known = catalog(spark, [("a", 2, "Twice", "%", 1, False, None), ("b", 3, "Twice", "%", 1, False, None)])
    found = read_published_tables(spark, str(tmp_path), known)
    name, day = "B&C \tInstitut für 年 ", dt.date(2024, 4, 20)
    assert {tuple(r) for r in found.collect()} == {
        (name, day, 2023, "gdp_growth", "actual", 2.5, None, None),
        (name, day, 2024, "gdp_growth", "forecast", -1e-4, -2.0, 3.0),
        (name, day, 2025, "gdp_growth", "forecast", 2.5, 2.0, 3.0),
        ("D", dt.date(2023, 1, 1), 2024, "policy_rate", "forecast", 4.0, None, None),
    }
    assert read_published_tables(spark, str(tmp_path / "none"), known).collect() == []
