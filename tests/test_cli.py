"""The command-line runner: the gate fails on dirty data and passes on clean data."""

from __future__ import annotations

import os

from forecast_panel.plans import cli
from tests.conftest import data_root


def test_gate_fails_on_dirty_panel(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    assert cli.check(spark, folder, str(tmp_path / "gate")) == 1
    assert spark.read.parquet(str(tmp_path / "gate" / "report")).count() > 0


def test_jobs_see_rows_that_land_after_a_load(spark, tmp_path):
    from tests.panel_cases import CLEAN_ROWS, catalog, raw_frame

    folder = str(tmp_path / "data")
    landed = f"{folder}/forecast_rows.parquet"
    raw_frame(spark, CLEAN_ROWS[:5]).write.parquet(landed)
    catalog(spark).write.parquet(f"{folder}/indicator_catalog.parquet")
    cli.load(spark, folder, folder)
    assert any(p.startswith("target_year=") for p in os.listdir(f"{folder}/typed_panel.parquet"))
    raw_frame(spark, CLEAN_ROWS[5:]).write.mode("append").parquet(landed)
    assert cli.loading.panel_profile(spark, folder).first()["rows"] == len(CLEAN_ROWS)
    assert cli.inputs.panel(spark, folder).count() == len(CLEAN_ROWS)


def test_landed_csv_files_load(spark, tmp_path):
    from tests.panel_cases import CLEAN_ROWS, raw_frame

    folder = str(tmp_path / "data")
    raw_frame(spark, CLEAN_ROWS).drop("received_at").write.option("header", True).csv(f"{folder}/forecast_rows.csv")
    assert cli.inputs.panel(spark, folder).count() == len(CLEAN_ROWS)
    merged = cli.streams.panel_incremental_merge(spark, folder)
    assert merged.count() == len(CLEAN_ROWS)


def test_gate_passes_clean_panel_with_profile(spark, tmp_path, capsys):
    from tests.panel_cases import CLEAN_ROWS, catalog, raw_frame

    clean = tmp_path / "clean"
    raw_frame(spark, CLEAN_ROWS).write.parquet(str(clean / "forecast_rows.parquet"))
    catalog(spark).write.parquet(str(clean / "indicator_catalog.parquet"))
    assert cli.check(spark, str(clean), None) == 0
    assert '"rows": "13"' in capsys.readouterr().out
