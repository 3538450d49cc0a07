"""Rows that land as CSV count like those of Parquet tables, and the wide table as it is printed."""

from __future__ import annotations

import datetime as dt

import pytest

from forecast_panel.plans import cli, inputs
from tests.panel_cases import CLEAN_ROWS, catalog, raw_frame, roster


def _write(path, text):
    path.parent.mkdir(exist_ok=True, parents=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_both_formats_side_by_side_are_loaded(spark, tmp_path):
    folder = str(tmp_path)
    raw_frame(spark, CLEAN_ROWS[:9]).write.parquet(f"{folder}/forecast_rows.parquet")
    raw_frame(spark, CLEAN_ROWS[9:]).drop("received_at").write.option("header", True).csv(f"{folder}/forecast_rows.csv")
    assert inputs.panel(spark, folder).count() == len(CLEAN_ROWS)


@pytest.fixture
def folder(spark, tmp_path):
    for name, table in (("forecast_rows", raw_frame(spark, CLEAN_ROWS)), ("indicator_catalog", catalog(spark)), ("forecaster_roster", roster(spark))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_detail_command_writes_the_printed_table(spark, folder, tmp_path):
    out = str(tmp_path / "detail")
    assert cli.main(["detail", "--data-dir", folder, "--out", out, "--year", "2024"]) == 0
    found = spark.read.option("header", True).csv(out)
    assert found.columns == ["pos", "indicator", "label", "share_of_output", "2023_actual", *(f"{y} {a}" for y in (2024, 2025) for a in "ABCZ")]
    growth = found.filter("indicator = 'gdp_growth'").first().asDict()
    assert (growth["2023_actual"], growth["2024 A"], growth["2024 B"], growth["2025 B"]) == ("1.8", "2.0", "3.5*", "1.5*")
    assert growth["2024 C"] is None and growth["2024 Z"] is None
    assert cli.main(["detail", "--data-dir", folder, "--out", out, "--year", "2024", "--hide-empty", "--institution", "C", "--institution", "B"]) == 0
    assert spark.read.option("header", True).csv(out).columns[5:] == ["2024 B", "2025 B"]
