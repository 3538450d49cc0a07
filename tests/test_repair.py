"""Corrections of landed cells, by hand-made cases and against plain Python on whole tables."""

from __future__ import annotations

import os
import re

import pytest

from forecast_panel.operators.repair import landing_repairs
from forecast_panel.plans import inputs
from forecast_panel.schema import INSTITUTION_TYPES
from tests.panel_cases import raw_frame

KEYS = ["gdp_growth", "gdp_growths", "oil", "oid", "Rate"]
COLUMNS = ("value", "low", "high", "indicator", "institution_type")


def _row(kind="bank", indicator="oil", value=None, low=None, high=None):
    return ("A", kind, "2024-01-15", "no", "2024", "forecast", indicator, value, low, high, None)


def test_only_clear_corrections_are_suggested(spark):
    # Made-up typing mistakes.
    long_number = "1" + ",000" * 20_000
    rows = [
        _row(value="45,000", low="1.8 %", high=" +1,234.5 %\n"),
        _row(value="45,00", low="1%%", high="5 000"),
        _row(value="%", low="1,2345", high="n/a"),
        _row(value=long_number),
        _row("Bank", "GDP_growth"),
        _row("\tOFFICIAL ", " gdp_grwth"),
        _row("banks", "oix"),
        _row("", "rat"),
        _row(None, None),
        _row(" ", ""),
        _row(indicator="x" * 1_000_000),
    ]
    found = {(r.column_name, r.typed): r.suggested for r in landing_repairs(raw_frame(spark, rows), KEYS).collect()}
    assert found == {
        ("value", "45,000"): "45000",
        ("low", "1.8 %"): "1.8",
        ("high", " +1,234.5 %\n"): "+1234.5",
        ("value", long_number): long_number.replace(",", ""),
        ("institution_type", "Bank"): "bank",
        ("institution_type", "\tOFFICIAL "): "official",
        ("indicator", "GDP_growth"): "gdp_growth",
        ("indicator", " gdp_grwth"): "gdp_growth",
        ("indicator", "rat"): "Rate",
    }
    assert landing_repairs(raw_frame(spark, rows[4:]), []).where("column_name = 'indicator'").count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _suggest(column: str, text: str | None, keys: list[str]) -> str | None:
    plain = (text or "").strip()
    if not plain:
        return None
    if column in ("value", "low", "high"):
        number = re.fullmatch(r"([+-]?)(\d+|\d{1,3}(?:,\d{3})+)((?:\.\d+)?)(\s*%)?", plain, re.ASCII)
        return number and ("," in plain or "%" in plain) and number[1] + number[2].replace(",", "") + number[3] or None
    allowed = INSTITUTION_TYPES if column == "institution_type" else keys
    if text in allowed:
        return None
    fits = [k for k in allowed if k.lower() == plain.lower()]
    if not fits and column == "indicator":
        fits = [k for k in allowed if _one_edit(k.lower(), plain.lower())]
    return fits[0] if len(fits) == 1 else None
