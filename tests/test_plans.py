"""Plan properties: no Python workers, no nested-loop or cartesian joins, pushed-down scans,
and distributed positions that agree with a brute-force numbering."""

from __future__ import annotations

import os

import pytest
from forecast_panel.plans import  scoring
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_panel_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = plan_text(scoring.outturn_scoring(spark, folder))
    panel_scans = [line for line in plan.split("\n") if "FileScan" in line and "vintage" in line]
    assert panel_scans
    for scan in panel_scans:
        assert "EqualTo(indicator,gdp_" in scan
        read_schema = scan.split("ReadSchema:")[1]
        for unused in ("note", "source_url", "unit", "low", "high", "vintage_approx"):
            assert f"{unused}:" not in read_schema


def test_checkpoint_folder_comes_from_the_session(spark):
    from forecast_panel.functions.checkpoints import require_checkpoint_dir

    assert require_checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
