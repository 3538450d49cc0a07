"""Jobs without reference SQL, checked against brute-force pandas versions or their defining properties."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from forecast_panel.plans import cadence, inputs, scoring
from tests.conftest import data_root

FOLDERS = ("sf0.001", "odd")


def folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def sort_key(df: pd.DataFrame, cols, descending=()):
    """Ascending NULLs-first keys except ``descending`` columns (descending, NULLs last)."""
    parts = []
    for c in cols:
        if c in descending:
            parts.append(df[c].isna().astype(int))
            parts.append(-df[c].fillna(0))
        else:
            parts.append(df[c].isna().map(lambda x: 0 if x else 1))
            parts.append(df[c].fillna(pd.NA).astype(object).where(df[c].notna(), None))
    return parts


def check_positions(pdf, group, order, desc, pos_col):
    """Positions are 1..n per group and never decrease along the ordering."""
    for _, g in (pdf.groupby(group, dropna=False) if group else [(None, pdf)]):
        assert sorted(g[pos_col]) == list(range(1, len(g) + 1))
        g = g.sort_values(pos_col)
        prev = None
        for _, row in g.iterrows():
            key = []
            for c in order:
                v = row[c]
                missing = v is None or (isinstance(v, float) and math.isnan(v))
                if c in desc:
                    key.append((1, 0) if missing else (0, -v))
                else:
                    key.append((0, "") if missing else (1, v))
            if prev is not None:
                assert prev <= key
            prev = key


@pytest.mark.parametrize("name", FOLDERS)
def test_error_matrix_pivots_scored_errors(spark, name):
    path = folder(name)
    scored = scoring.outturn_scoring(spark, path).toPandas()
    scored = scored[scored["error"].notna()]
    wide = scoring.error_matrix(spark, path).toPandas().set_index("institution")
    assert set(wide.index) == set(scored["institution"])
    for r in scored.itertuples():
        assert wide.loc[r.institution, str(r.target_year)] == pytest.approx(r.error)
    for inst, g in scored.groupby("institution"):
        assert wide.loc[inst, "mean_error"] == pytest.approx(g["error"].mean())
        assert wide.loc[inst, "mean_abs_error"] == pytest.approx(g["error"].abs().mean())


@pytest.mark.parametrize("name", FOLDERS)
def test_period_labels_follow_cadence(spark, name):
    path = folder(name)
    prof = cadence.cadence_profile(spark, path).toPandas().set_index("institution")
    labels = cadence.period_labels(spark, path).toPandas()
    for r in labels.itertuples():
        p = prof.loc[r.institution]
        if p["is_quarterly"]:
            q = (r.period.month - 1) // 3 + 1
            assert r.label == f"Q{q}-{r.period.year % 100:02d}"
            assert {3: True, 6: q in (1, 3), 12: q == 1}[p["step_months"]]
        else:
            assert r.label == r.period.strftime("%b-%y")
